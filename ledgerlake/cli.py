"""Command-line entry points, for ``spark-submit`` or ``python -m ledgerlake``.

    refresh       land both sources under a batch id, build silver, then gold
    refresh-files the same, from a folder of delivered CSV files
    silver        rerun one silver job from a folder of landed line tables
    gold          rerun the gold jobs from the stored silver tables
    stream        keep the silver transaction or profile table (and the transaction totals)
                  current from a folder of delivered files
    land-stream   land delivered files of both sources into the raw area as they arrive
"""

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlake.plans import daily, delivered, layers, refresh
from ledgerlake.streaming import files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("refresh", help="run the daily refresh once")
    run.add_argument("--source", required=True, help="folder holding profile_lines and txn_lines")
    run.add_argument("--lake", required=True, help="folder of the raw, silver and gold tables")
    run.add_argument("--batch-id", required=True, help="id of this run's raw landing")

    files_run = commands.add_parser("refresh-files", help="run the daily refresh on delivered CSV files")
    files_run.add_argument("--delivery", required=True, help="folder holding profiles/ and transactions/")
    files_run.add_argument("--lake", required=True)
    files_run.add_argument("--batch-id", required=True)

    silver = commands.add_parser("silver", help="rerun one silver job")
    silver.add_argument("--kind", choices=["transactions", "profiles"], required=True)
    silver.add_argument("--source", required=True)
    silver.add_argument("--lake", required=True)

    gold = commands.add_parser("gold", help="rerun the gold jobs from the stored silver tables")
    gold.add_argument("--lake", required=True)

    stream = commands.add_parser("stream", help="keep silver (and totals) current")
    stream.add_argument("--kind", choices=["transactions", "profiles"], required=True)
    stream.add_argument("--delivery", required=True, help="folder that delivered files arrive in")
    stream.add_argument("--lake", required=True, help="folder of the kept tables")
    stream.add_argument("--checkpoint", required=True, help="the stream's progress folder")
    stream.add_argument("--totals", action="store_true", help="also keep customer and category totals")
    stream.add_argument("--first-batch", type=int, default=0)
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")

    land = commands.add_parser("land-stream", help="land arriving files in the raw area")
    land.add_argument("--delivery", required=True)
    land.add_argument("--raw", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--once", action="store_true")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerlake-{args.command}").getOrCreate()
    if args.command == "refresh":
        counts = refresh.full_refresh(spark, args.source, lake_dir=args.lake, batch_id=args.batch_id)
        for row in counts.collect():
            print(f"{row['table_name']}\t{row['row_count']}")
        return
    if args.command == "refresh-files":
        delivered.refresh_from_files(spark, args.delivery, args.lake, args.batch_id)
        return
    if args.command == "silver":
        if args.kind == "profiles":
            layers.run_silver_profiles(daily.profile_lines(spark, args.source), args.lake)
        else:
            layers.run_silver_transactions(daily.transaction_lines(spark, args.source), args.lake)
        return
    if args.command == "gold":
        layers.run_gold(spark, args.lake)
        return
    if args.command == "stream":
        if args.kind == "transactions":
            store = files.transaction_store(spark, args.lake, customer=args.totals, category=args.totals)
            scan = files.transaction_scan
        else:
            store = files.profile_store(spark, args.lake)
            scan = files.profile_scan
        query = files.start_store(
            spark, args.delivery, args.checkpoint, store, scan, args.once, args.first_batch
        )
    else:
        query = files.start_landing(spark, args.delivery, args.raw, args.checkpoint, args.once)
    files.run_to_end(query)


if __name__ == "__main__":
    main(sys.argv[1:])
