"""Column expressions: whitespace, text cleaning, number and date parsing, rounding."""

from ledgerlake.functions.dates import (
    dash_parts,
    parse_timestamp,
    path_date,
    profile_date_ok,
    strict_iso_date,
    transaction_date_ok,
    transaction_date_parts,
)
from ledgerlake.functions.numbers import (
    AMOUNT_MAX,
    AMOUNT_MIN,
    LARGE_AMOUNT,
    amount_in_range,
    exact_sum,
    is_amount_text,
    is_large,
    parse_amount,
    round_money,
)
from ledgerlake.functions.text import (
    WHITESPACE,
    clean_category,
    field_count,
    split_fields,
    strip_whitespace,
)

__all__ = [
    "AMOUNT_MAX",
    "AMOUNT_MIN",
    "LARGE_AMOUNT",
    "WHITESPACE",
    "amount_in_range",
    "clean_category",
    "dash_parts",
    "exact_sum",
    "field_count",
    "is_amount_text",
    "is_large",
    "parse_amount",
    "parse_timestamp",
    "path_date",
    "profile_date_ok",
    "round_money",
    "split_fields",
    "strict_iso_date",
    "strip_whitespace",
    "transaction_date_ok",
    "transaction_date_parts",
]
