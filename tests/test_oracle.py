"""Every query with reference SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from ledgerlake.plans import changes, cohorts, daily, database, history, merge, reconciliation, refresh, spending_sql, storage
from ledgerlake.plans.reference_sql import ORACLE_SQL
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir

MODULES = [history, daily, storage, refresh, merge, spending_sql, changes, cohorts, database, reconciliation]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


NAMES = sorted(n for n in ORACLE_SQL if job(n) is not None)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name):
    source = data_dir("sf0.01")
    columns, rows = spark_rows(job(name)(spark, source))
    want_columns, want_rows = duckdb_rows(source, ORACLE_SQL[name])
    assert columns == want_columns
    assert diff(rows, want_rows) == ""


def test_ordered_queries_keep_their_order(spark):
    source = data_dir("sf0.01")
    got = [tuple(r) for r in daily.customer_spending(spark, source).collect()]
    _, want = duckdb_rows(source, ORACLE_SQL["customer_spending"])
    assert [r[0] for r in got] == [r[0] for r in want]
    top = [r["customer_id"] for r in daily.top_spenders(spark, source).orderBy("spend_rank").collect()]
    _, want_top = duckdb_rows(source, ORACLE_SQL["top_spenders"])
    assert top == [r[0] for r in want_top]


def test_sql_report_equals_dataframe_report_in_order(spark):
    source = data_dir("sf0.01")
    by_sql = [tuple(r) for r in spending_sql.customer_spending_sql(spark, source).collect()]
    by_frames = [tuple(r) for r in daily.customer_spending(spark, source).collect()]
    assert by_sql == by_frames
