from ledgerlake import cli
from ledgerlake.plans import daily
from tests.conftest import data_dir


def test_refresh_command_prints_table_counts(spark, scratch_dir, capsys):
    source = data_dir("sf0.001")
    cli.main(["refresh", "--source", source, "--lake", f"{scratch_dir}/lake", "--batch-id", "b1"], spark)
    counts = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert int(counts["silver_profile"]) == daily.silver_profile_rows(spark, source).count()
    assert int(counts["silver_transactions"]) == daily.silver_transaction_rows(spark, source).count()
    assert len(counts) == 6
    cli.main(["refresh", "--source", source, "--lake", f"{scratch_dir}/lake", "--batch-id", "b1"], spark)
    again = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert again == counts
