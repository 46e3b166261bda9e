"""The plans stay on the JVM, prune and push down at the scan, and aggregate map-side."""

from ledgerlake.plans import daily, history
from tests.conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    d = data_dir("sf0.001")
    for df in [
        daily.silver_transaction_rows(spark, d),
        daily.silver_profile_rows(spark, d),
        daily.spending_rows(spark, d),
        history.latest_transaction(spark, d),
        history.approx_amount_quantiles(spark, d),
    ]:
        plan = physical(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns_and_pushes_header_filter(spark):
    plan = physical(daily.transaction_scan(spark, data_dir("sf0.001")))
    assert "GreaterThan(line_no,1)" in plan
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dedup_and_totals_aggregate_before_the_shuffle(spark):
    d = data_dir("sf0.001")
    assert "partial_max" in physical(history.dedup_transactions(spark, d))
    spending = physical(daily.spending_rows(spark, d))
    assert "partial_sum" in spending
    assert "partial_max" in spending


def test_profile_transaction_pairs_join_inner_not_outer(spark):
    plan = physical(history.profile_transaction_join(spark, data_dir("sf0.001")))
    assert "LeftOuter" not in plan
    assert "LeftAnti" in plan
