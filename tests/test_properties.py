"""Dedup and rollups against brute-force Python over generated records."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators import rollups
from ledgerlake.operators.dedup import latest_profiles, transaction_winners
from ledgerlake.plans import silver
from tests.helpers import profile_records, transaction_records

text = st.one_of(st.none(), st.sampled_from(["", "a", "B", "b ", " b", "\u00e9", "10", "9", "2024-01-02", "null"]))
key = st.sampled_from(["k1", "k2", " k1", "0k1", "k3"])
profiles = st.lists(st.tuples(key, text, text, text, text), max_size=25)
txns = st.lists(
    st.tuples(
        key,
        text,
        st.one_of(st.none(), st.sampled_from(["2024-01-02 03:04:05", "2024-1-2", "2024/01/02", " 2024-01-02", ""])),
        st.one_of(st.none(), st.sampled_from(["1", "1000", "1000.01", "-1", "nan", "abc", " 5 ", "1_0"])),
        text,
    ),
    max_size=25,
)

SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_greatest(rows, order):
    """Per key, the row whose order fields are greatest, NULL lowest (code point order)."""

    def rank(row):
        return tuple((0, "") if row[i] is None else (1, row[i]) for i in order)

    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    return sorted(best.values(), key=lambda r: r[0])


def as_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


@settings(**SETTINGS)
@given(profiles)
def test_latest_profile_is_brute_force_winner(spark, rows):
    got = as_sorted(latest_profiles(profile_records(spark, rows)))
    assert got == brute_greatest(rows, [4, 1, 2, 3])


@settings(**SETTINGS)
@given(txns)
def test_transaction_winner_is_brute_force_winner(spark, rows):
    got = as_sorted(transaction_winners(transaction_records(spark, rows), "category"))
    assert got == brute_greatest(rows, [4, 1, 2, 3])
    by_date = as_sorted(transaction_winners(transaction_records(spark, rows), "transaction_date"))
    assert by_date == brute_greatest(rows, [2, 1, 3, 4])


@settings(**SETTINGS)
@given(txns)
def test_dedup_is_idempotent_and_ignores_order_and_partitioning(spark, rows):
    df = transaction_records(spark, rows)
    once = transaction_winners(df)
    assert as_sorted(transaction_winners(once)) == as_sorted(once)
    shuffled = transaction_records(spark, list(reversed(rows))).repartition(3)
    assert as_sorted(transaction_winners(shuffled)) == as_sorted(once)


@settings(**SETTINGS)
@given(txns)
def test_totals_add_up_to_silver_total(spark, rows):
    clean = silver.silver_transactions(transaction_records(spark, rows))
    total = sum(r["amount"] for r in clean.collect())
    by_customer = sum(r["total_amount"] for r in rollups.customer_totals(clean).collect())
    by_category = sum(r["total_amount"] for r in rollups.category_totals(clean).collect())
    assert abs(by_customer - total) < 0.01 * (1 + clean.count())
    assert abs(by_category - total) < 0.01 * (1 + clean.count())
