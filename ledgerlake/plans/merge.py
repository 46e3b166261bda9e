"""Incremental silver and gold tables: apply a batch of raw records to stored state.

The kept record of a key is the greatest by a fixed order, and "greatest" is associative, so the
winner over all records ever seen is the greatest of the winners of all batches.  A store keeps
those: each batch adds the winners among its own records, passing or not (a failing winner still
hides older records), and the silver table is the greatest winner per key, checked and enriched.

Totals are kept as changes.  A batch adds, per group, what its records take from and give to the
silver rows that the batches before it had left.  All amounts are exact decimals, so the sum of all
changes equals the total of the silver table.

A batch may hold several landed files, told apart by the column ``landed``.  They update the tables one
after the other, in that order: each file's winners and changes are rows of their own, so the tables can
also be read as they stood after any of the files.

No batch changes what another has written, and one that runs again replaces only its own rows, with
the same ones.  So a stop at any moment, an empty batch or a restart leaves the tables right.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import exact_sum, round_money
from ledgerlake.operators.dedup import (
    PROFILE_ORDER,
    TRANSACTION_ORDER_BY_CATEGORY,
    keep_greatest,
)
from ledgerlake.operators.checks import profile_ok, transaction_ok
from ledgerlake.operators.enrich import profile_silver_columns, transaction_silver_columns
from ledgerlake.plans import daily, history
from ledgerlake.schema import SILVER_PROFILE_COLUMNS, SILVER_TRANSACTION_COLUMNS
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.tables import new_run_dir


@dataclass(frozen=True)
class Rules:
    """How one source becomes silver rows: the key, the winner order, the check a winner
    must pass and the silver columns built from it."""

    key: str
    order: Sequence[str]
    check: Callable[[], Column]
    silver: Callable[[], list]
    columns: Sequence[str]

    def finish(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Silver rows of the records that pass the check, with the ``keep`` columns."""
        return records.where(self.check()).select(*self.silver(), *keep)


TRANSACTION_RULES = Rules(
    "transaction_id",
    TRANSACTION_ORDER_BY_CATEGORY,
    transaction_ok,
    partial(transaction_silver_columns, checked=True),
    SILVER_TRANSACTION_COLUMNS,
)
PROFILE_RULES = Rules(
    "customer_id", PROFILE_ORDER, profile_ok, profile_silver_columns, SILVER_PROFILE_COLUMNS
)


@dataclass(frozen=True)
class Rollup:
    """A rounded total of ``value`` by ``keys`` over the silver rows, kept at ``path``."""

    path: str
    keys: Sequence[str]
    value: str = "amount"


#: When a row's file landed; null for a batch that is one step, and in merged folders.
LANDED = T.StructField("landed", T.TimestampType())


def _in_one_step(rows: DataFrame) -> DataFrame:
    return rows.withColumn("landed", F.lit(None).cast(LANDED.dataType))


class Store:
    """One source's incrementally kept silver table and its rollups.

    Readers see the tables after all batches or, with ``after=(batch, landed)``, as the file of that
    batch and landing time left them."""

    def __init__(self, spark: SparkSession, rules: Rules, silver_path: str, rollups: Sequence[Rollup] = ()):
        self.rules = rules
        self.rollups = list(rollups)
        text = T.StringType()
        self.winners = BatchTable(spark, silver_path, T.StructType([T.StructField(c, text) for c in [rules.key, *rules.order]] + [LANDED]))
        change = [T.StructField("total", T.DecimalType(38, 18)), T.StructField("n", T.LongType()), LANDED]
        self.changes = {
            r.path: BatchTable(spark, r.path, T.StructType([T.StructField(k, text) for k in r.keys] + change)) for r in self.rollups
        }

    def _greatest(self, records: DataFrame) -> DataFrame:
        return keep_greatest(records, self.rules.key, self.rules.order)

    def silver(self, after: tuple[int, datetime] | None = None) -> DataFrame:
        """The silver table."""
        return self.rules.finish(self._greatest(self._rows(self.winners, after)))

    def rollup(self, rollup: Rollup, total: str = "total_amount", after: tuple[int, datetime] | None = None) -> DataFrame:
        """The rounded totals of all groups that have silver rows."""
        summed = self._sum_changes(rollup, self._rows(self.changes[rollup.path], after))
        return summed.where("n > 0").select(*rollup.keys, round_money(F.col("total")).alias(total))

    @staticmethod
    def _rows(table: BatchTable, after: tuple[int, datetime] | None) -> DataFrame:
        if after is None:
            return table.read()
        batch, landed = after
        return table.read(before=batch).unionByName(table.read_batch(batch).where(F.col("landed") <= F.lit(landed)))

    @staticmethod
    def _sum_changes(rollup: Rollup, changes: DataFrame, *steps: str) -> DataFrame:
        return changes.groupBy(*rollup.keys, *steps).agg(exact_sum(F.col("total")).alias("total"), F.sum("n").alias("n"))

    def apply(self, records: DataFrame, batch: int) -> None:
        """Apply a batch of raw records (the key and the order columns, and ``landed`` if it holds several
        files) as batch ``batch``; batch numbers must grow from one batch to the next."""
        self.winners.merge(batch, lambda rows: _in_one_step(self._greatest(rows)))
        for rollup in self.rollups:
            self.changes[rollup.path].merge(batch, lambda changes, r=rollup: _in_one_step(self._sum_changes(r, changes)))
        records = records if "landed" in records.columns else _in_one_step(records)
        self.winners.write(keep_greatest(records, [self.rules.key, "landed"], self.rules.order), batch)
        if self.rollups:
            moved = self._moved(batch)
            for rollup in self.rollups:
                value = (F.col("n") * F.col(rollup.value).cast("decimal(38,18)")).cast("decimal(38,18)")
                changes = moved.select(*rollup.keys, value.alias("total"), "n", "landed")
                self.changes[rollup.path].write(self._sum_changes(rollup, changes, "landed"), batch)

    def _moved(self, batch: int) -> DataFrame:
        """The silver rows that each file of a batch brings (``n`` is 1) and takes away (-1)."""
        key, order, own = self.rules.key, self.rules.order, self.winners.read_batch(batch)
        before = self._greatest(self.winners.read(before=batch).join(own.select(key), key, "left_semi"))
        steps = own.withColumn("own", F.lit(True)).unionByName(before.withColumn("own", F.lit(False)), allowMissingColumns=True)
        files = Window.partitionBy(key).orderBy("own", "landed")
        kept = steps.select(key, "own", "landed", F.max(F.struct(*order)).over(files.rowsBetween(Window.unboundedPreceding, 0)).alias("here"))
        changed = kept.withColumn("gone", F.lag("here").over(files)).where(F.col("own") & ~F.col("here").eqNullSafe(F.col("gone")))
        sides = F.array(*(F.struct(F.lit(n).alias("n"), F.col(side).alias("record")) for n, side in ((1, "here"), (-1, "gone"))))
        records = changed.select(key, "landed", F.inline(sides)).where(F.col("record").isNotNull())
        return self.rules.finish(records.select(key, "record.*", "n", "landed"), ["n", "landed"])

    def compact(self) -> None:
        """Sum up older batches, so that reading the tables stays cheap."""
        self.winners.compact(lambda rows: _in_one_step(self._greatest(rows)))
        for rollup in self.rollups:
            self.changes[rollup.path].compact(lambda changes, r=rollup: _in_one_step(self._sum_changes(r, changes)))


def merge_batch(store: Store, records: DataFrame, batch: int) -> DataFrame:
    """Upsert a batch into an existing silver table and return the table."""
    store.apply(records.select(store.rules.key, *store.rules.order), batch)
    return store.silver()


def transactions_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the silver transaction table from the delivered records, then upsert the
    landed transaction lines into it."""
    run = out_dir or new_run_dir(spark, "transactions_merge")
    store = Store(spark, TRANSACTION_RULES, f"{run}/silver_transactions")
    merge_batch(store, history.transaction_records(spark, source_dir), 0)
    return merge_batch(store, daily.transaction_scan(spark, source_dir), 1)


def profile_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the silver profile table from the delivered records, then upsert the landed
    profile lines into it."""
    run = out_dir or new_run_dir(spark, "profile_merge")
    store = Store(spark, PROFILE_RULES, f"{run}/silver_profile")
    merge_batch(store, history.profile_records(spark, source_dir), 0)
    return merge_batch(store, daily.profile_scan(spark, source_dir), 1)
