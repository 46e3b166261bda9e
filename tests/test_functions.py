import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import amount_in_range
from ledgerlake.functions.numbers import amount_text_in_range, checked_amount
from ledgerlake.functions import (
    clean_category,
    parse_amount,
    parse_timestamp,
    strip_whitespace,
    transaction_date_ok,
    transaction_date_parts,
)

# Python's own float() and str.strip() are the behaviour these expressions reproduce.
AMOUNTS = [
    "12", "12.", "12.50", ".5", "-3", "+4.25", "1e2", "1E-2", "1.5e+3", "1_250.50", "1e1_0",
    " 7 ", "\t8\n", "\u00a09\u3000", "nan", "NaN", "-nan", "+inf", "-Infinity", "INF",
    "", "abc", "12d", "0x1p3", "$19.99", "1,5", "1__0", "--3", "_1", "1_", "1._5", ".", "e5",
    "N/A", "1 000", "\u0661\u0662",
]


def python_float(text):
    """Python's float(), except that non-ASCII digits do not count as digits."""
    if any(ch.isdigit() and not ch.isascii() for ch in text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def test_parse_amount_matches_python_float(spark):
    df = spark.createDataFrame([(a,) for a in AMOUNTS] + [(None,)], "a string")
    got = dict(df.select("a", parse_amount(F.col("a")).alias("v")).collect())
    assert got[None] is None
    for text in AMOUNTS:
        want = python_float(text)
        if want is None:
            assert got[text] is None, text
        elif math.isnan(want):
            assert math.isnan(got[text]), text
        else:
            assert got[text] == want, text


def test_text_range_check_equals_parse_then_compare(spark):
    bounds = ["0", "-0", "1000000", "1000000.01", "-0.01", "1e6", "1_000_000", " 999999.99 ", "inf", "-inf"]
    df = spark.createDataFrame([(a,) for a in AMOUNTS + bounds] + [(None,)], "a string")
    rows = df.select(
        "a",
        amount_text_in_range(F.col("a")).alias("fast"),
        amount_in_range(parse_amount(F.col("a"))).alias("slow"),
        parse_amount(F.col("a")).alias("value"),
        checked_amount(F.col("a")).alias("checked"),
    ).collect()
    for r in rows:
        assert bool(r["fast"]) == bool(r["slow"]), r["a"]
        if r["fast"]:
            assert r["checked"] == r["value"], r["a"]


def test_clean_category_examples(spark):
    cases = {
        "  Food ! ": "Food ",
        "Caf\u00e9 & Bakery": "Caf  Bakery",
        "\u00c9lectronique": "lectronique",
        "\u3000Books\u00a0": "Books",
        "Home  &  Garden": "Home    Garden",
        "@#$": "",
        "toys\U0001f9f8": "toys",
        "a\tb": "a\tb",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = dict(df.select("c", clean_category(F.col("c")).alias("x")).collect())
    for raw, want in cases.items():
        assert got[raw] == want, raw
    assert got[None] is None


def test_strip_whitespace_uses_python_set(spark):
    spaces = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())
    df = spark.createDataFrame([(spaces + "x" + spaces,)], "s string")
    assert df.select(strip_whitespace(F.col("s"))).first()[0] == "x"


@pytest.mark.parametrize(
    "text, parts",
    [
        ("2024-03-05 06:07:08", ["2024", "03", "05"]),
        ("2024-03-05T06:07:08", ["2024", "03", "05T06:07:08"]),
        ("2024-3-5 7:8:9", ["2024", "3", "5"]),
        ("2024/03/05 06:07:08", ["2024/03/05"]),
        (" 2024-03-05", [""]),
        ("2024-03-05-01 00:00:00", ["2024", "03", "05", "01"]),
    ],
)
def test_transaction_date_parts(spark, text, parts):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(transaction_date_parts(F.col("d"))).first()[0] == parts


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2024-01-05 10:00:00", True),
        ("2024-1-5 1:2:3", True),
        ("2024-01-05 \t 10:00:00", True),
        ("2024-02-29 00:00:00", True),
        ("2023-02-29 00:00:00", False),
        ("2024-13-01 00:00:00", False),
        ("2024-01-01 24:00:00", False),
        ("2024-01-01 00:60:00", False),
        ("2024-01-05T10:00:00", False),
        ("2024-01-05 10:00:00.123456", False),
        ("2024/01/05 10:00:00", False),
        (" 2024-01-05 10:00:00", False),
        ("2024-01-05", False),
        ("", False),
    ],
)
def test_parse_timestamp(spark, text, ok):
    df = spark.createDataFrame([(text,)], "d string")
    ts = df.select(parse_timestamp(F.col("d"))).first()[0]
    assert (ts is not None) == ok


def test_transaction_date_needs_two_dashes_before_the_first_space(spark):
    texts = ["2024-01-02", "2024-01-02 03:04:05", "2024-01 -02", " 2024-01-02", "--", "-", "", "2024/01/02", "a\nb-c-d", "2024-01-02-03", "é- -x"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = dict(df.select("t", transaction_date_ok(F.col("t"))).collect())
    assert got == {t: t.split(" ")[0].count("-") >= 2 for t in texts} | {None: False}


def test_clean_category_leaves_only_plain_words_untouched(spark):
    texts = ["Books", "Home 2 Go", "a  b", " a", "a ", "a\n", "a\tb", "", " ", "Toys & Games", "a -", "é", " a b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", clean_category(F.col("t"))).collect())
    assert got == {t: re.sub(r"[^a-zA-Z0-9\s]", "", t.strip()) for t in texts}
