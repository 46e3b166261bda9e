"""Small hand-made deliveries whose silver and gold results are worked out by hand."""

import pytest

from ledgerlake.operators import rollups
from ledgerlake.plans import quality, silver
from ledgerlake.sources.lines import profile_scan, transaction_scan
from tests.helpers import lines_df

# Made-up customers and transactions, chosen to pin the rules' edge cases.
PROFILE_FILE = [
    "customer_id,first_name,last_name,email,signup_date",
    "1,Ada,Ng,ada@example.com,2023-01-15",
    "1,Ada,Ng,ada.new@example.com,2024-03-02",
    "2,Bo,Li,bo@example.com,2022-05-01",
    "2,Bo,Li,null,2023-05-01",
    "3,Cy,Oz,,2021-12-31",
    "4,Di,Po,NULL,2020-02-29",
    "5,Ed,Qi,ed@example.com,2020/01/01",
    "6,Fa,Ro,fa@example.com,15-01-2023",
    "7,Gi,Su,gi.sep@example.com,2023-9-01",
    "7,Gi,Su,gi.oct@example.com,2023-10-01",
    "8,Ha,Tu,a@example.com,2022-02-02",
    "8,Ha,Tu,b@example.com,2022-02-02",
    "9,Io,Uv,io@example.com,2021-07-04,extra",
    "",
    "10,Jo,Wu",
]

TXN_FILE = [
    "transaction_id,customer_id,transaction_date,amount,category",
    "t01,1,2024-01-05 10:00:00,10.10,Books",
    "t02,1,2024-01-06 11:00:00,1000,  Home & Garden",
    "t03,3,2024-01-07 12:00:00,1000.01,Food !",
    "t04,3,2024-02-01 09:00:00,20,Toys",
    "t04,3,2024-02-09 09:00:00,30,Books",
    "t05,4,2024-02-01 08:00:00,-5,Toys",
    "t05,4,2024-02-02 08:00:00,5,Books",
    "t06,6,2024-03-01 00:00:00,0,Caf\u00e9",
    "t07,7,2024-03-02,1000000,@#$",
    "t08,7,2024-03-03 00:00:00,1000000.01,Books",
    "t09,99,2024-03-04 00:00:00,1e2,Books",
    "t10,2,2024-03-05T06:07:08,7.25,Toys",
    "t11,8,2024-03-06 00:00:00,nan,Books",
    "t12,1,2024-03-07 00:00:00,abc,Books",
    't13,1,2024-03-08 00:00:00,5,"Toys,Games"',
    "transaction_id,customer_id,transaction_date,amount,category",
]


def silver_profiles(spark):
    return silver.silver_profiles(profile_scan(lines_df(spark, {"p.csv": PROFILE_FILE})))


def silver_transactions(spark, order_by="category"):
    return silver.silver_transactions(transaction_scan(lines_df(spark, {"t.csv": TXN_FILE})), order_by)


def test_silver_profiles(spark):
    got = sorted(tuple(r) for r in silver_profiles(spark).collect())
    assert got == [
        ("1", "Ada", "Ng", "ada.new@example.com", "2024-03-02", "2024", "03", "02"),
        ("3", "Cy", "Oz", "", "2021-12-31", "2021", "12", "31"),
        ("4", "Di", "Po", "NULL", "2020-02-29", "2020", "02", "29"),
        ("6", "Fa", "Ro", "fa@example.com", "15-01-2023", "15", "01", "2023"),
        ("7", "Gi", "Su", "gi.sep@example.com", "2023-9-01", "2023", "9", "01"),
        ("8", "Ha", "Tu", "b@example.com", "2022-02-02", "2022", "02", "02"),
        ("9", "Io", "Uv", "io@example.com", "2021-07-04", "2021", "07", "04"),
    ]


def test_silver_transactions(spark):
    got = sorted(tuple(r) for r in silver_transactions(spark).collect())
    assert got == [
        ("t01", "1", "2024-01-05 10:00:00", 10.1, "Books", False, "2024", "01", "05"),
        ("t02", "1", "2024-01-06 11:00:00", 1000.0, "Home  Garden", False, "2024", "01", "06"),
        ("t03", "3", "2024-01-07 12:00:00", 1000.01, "Food ", True, "2024", "01", "07"),
        ("t04", "3", "2024-02-01 09:00:00", 20.0, "Toys", False, "2024", "02", "01"),
        ("t06", "6", "2024-03-01 00:00:00", 0.0, "Caf", False, "2024", "03", "01"),
        ("t07", "7", "2024-03-02", 1000000.0, "", True, "2024", "03", "02"),
        ("t09", "99", "2024-03-04 00:00:00", 100.0, "Books", False, "2024", "03", "04"),
        ("t10", "2", "2024-03-05T06:07:08", 7.25, "Toys", False, "2024", "03", "05T06:07:08"),
        ("t13", "1", "2024-03-08 00:00:00", 5.0, "Toys", False, "2024", "03", "08"),
    ]


def test_dedup_by_date_keeps_other_rows(spark):
    got = {r["transaction_id"]: r["amount"] for r in silver_transactions(spark, "transaction_date").collect()}
    assert got["t04"] == 30.0
    assert got["t05"] == 5.0


def test_gold_results(spark):
    txns = silver_transactions(spark)
    assert sorted(tuple(r) for r in rollups.customer_totals(txns).collect()) == [
        ("1", 1015.1), ("2", 7.25), ("3", 1020.01), ("6", 0.0), ("7", 1000000.0), ("99", 100.0)
    ]
    assert sorted(tuple(r) for r in rollups.category_totals(txns).collect()) == [
        ("", 1000000.0), ("Books", 110.1), ("Caf", 0.0), ("Food ", 1000.01),
        ("Home  Garden", 1000.0), ("Toys", 32.25),
    ]
    report = rollups.order_spending(rollups.spending_report(silver_profiles(spark), txns))
    assert [(r["customer_id"], r["total_spending"]) for r in report.collect()] == [
        ("7", 1000000.0), ("3", 1020.01), ("1", 1015.1), ("6", 0.0), ("4", None), ("8", None), ("9", None)
    ]


def test_repeated_profile_rows_multiply_totals(spark):
    profiles = silver_profiles(spark)
    twice = profiles.unionByName(profiles)
    report = rollups.spending_report(twice, silver_transactions(spark), profiles_distinct=False)
    got = {r["customer_id"]: r["total_spending"] for r in report.collect()}
    assert got == {"7": 2000000.0, "3": 2040.02, "1": 2030.2, "6": 0.0, "4": None, "8": None, "9": None}


def test_transaction_quarantine(spark):
    got = sorted(
        (r["line_no"], r["reason"])
        for r in quality.transaction_quarantine(lines_df(spark, {"t.csv": TXN_FILE})).collect()
    )
    # t05 keeps its out-of-range 'Toys' row, t08 and t11 (nan) are out of range, t12 and
    # the repeated header line inside the file are not numbers.
    assert got == [(7, "out_of_range"), (11, "out_of_range"), (14, "out_of_range"),
                   (15, "bad_amount"), (17, "bad_amount")]


def test_profile_quarantine(spark):
    got = sorted(
        (r["line_no"], r["reason"])
        for r in quality.profile_quarantine(lines_df(spark, {"p.csv": PROFILE_FILE})).collect()
    )
    assert got == [(5, "null_email"), (8, "bad_date"), (15, "short_row"), (16, "short_row")]


def test_strict_mode_fails_on_malformed_input(spark):
    lines = lines_df(spark, {"t.csv": TXN_FILE})
    with pytest.raises(Exception, match="unreadable transaction (t12|transaction_id)"):
        silver.silver_transactions(transaction_scan(lines), on_malformed="fail").collect()
    with pytest.raises(Exception, match="short line p.csv:15"):
        profile_scan(lines_df(spark, {"p.csv": PROFILE_FILE}), on_malformed="fail").collect()
    clean = [TXN_FILE[0], TXN_FILE[1], "t08,7,2024-03-03 00:00:00,1000000.01,Books"]
    got = silver.silver_transactions(transaction_scan(lines_df(spark, {"c.csv": clean})), on_malformed="fail")
    assert [r["transaction_id"] for r in got.collect()] == ["t01"]


def test_sql_report_matches_frames_with_repeated_profiles(spark):
    from ledgerlake.plans.spending_sql import spending_report_sql

    profiles = silver_profiles(spark)
    twice = profiles.unionByName(profiles)
    txns = silver_transactions(spark)
    by_sql = [tuple(r) for r in spending_report_sql(spark, twice, txns).collect()]
    by_frames = [
        tuple(r)
        for r in rollups.order_spending(rollups.spending_report(twice, txns, profiles_distinct=False)).collect()
    ]
    assert by_sql == by_frames
    assert dict((r[0], r[-1]) for r in by_sql)["7"] == 2000000.0
