"""Approximate rollups against exact values computed from the same clean rows."""

import math

from ledgerlake.plans import history
from tests.conftest import data_dir


def test_customer_estimates_within_five_percent(spark):
    source = data_dir("sf0.01")
    clean = history.clean_transactions(spark, source).toPandas()
    exact = clean.groupby("category", dropna=False)["customer_id"].nunique()
    got = history.approx_customers_per_category(spark, source).toPandas()
    assert len(got) == clean["category"].nunique(dropna=False)
    for row in got.itertuples():
        key = row.category
        want = exact[key] if key is not None else clean[clean.category.isna()].customer_id.nunique()
        assert abs(row.customers_estimate - want) <= 0.05 * want


def test_quantiles_within_one_percent_of_rank(spark):
    source = data_dir("sf0.01")
    clean = history.clean_transactions(spark, source).toPandas()
    got = history.approx_amount_quantiles(spark, source).toPandas()
    for row in got.itertuples():
        group = clean[clean.category.isna()] if row.category is None else clean[clean.category == row.category]
        amounts = sorted(group.amount)
        n = len(amounts)
        assert row.n == n
        for p, value in [(0.5, row.p50), (0.9, row.p90)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, (row.category, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
