"""Date-like text handling.  Dates stay text: parts are substrings, not parsed numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import WHITESPACE

# The date a profile takes for its checks and parts when its signup date is missing.
DEFAULT_SIGNUP_DATE = "2099-12-01"

_TIMESTAMP_PATTERN = (
    rf"\A([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})[{WHITESPACE}]+"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"
)


def dash_parts(col: Column) -> Column:
    """Cut a text at every '-', keeping empty pieces."""
    return F.split(col, "-", -1)


def profile_date_ok(signup_date: Column) -> Column:
    """A signup date passes when it cuts into exactly three '-' parts; NULL counts as the
    default date and passes."""
    return F.size(dash_parts(F.coalesce(signup_date, F.lit(DEFAULT_SIGNUP_DATE)))) == 3


def transaction_date_parts(transaction_date: Column) -> Column:
    """The '-' parts of the text before the first U+0020 space (all of it if none)."""
    return dash_parts(F.substring_index(transaction_date, " ", 1))


def transaction_date_ok(transaction_date: Column) -> Column:
    """A transaction date passes when it is non-NULL and its date part has at least three
    '-' parts, which takes two dashes before the first space."""
    return F.coalesce(transaction_date.rlike(r"\A[^ -]*+-[^ -]*+-"), F.lit(False))


def parse_timestamp(col: Column) -> Column:
    """Timestamp (no time zone) of 'yyyy-M-d H:m:s' text with one- or two-digit fields and
    any run of white space between date and time, or NULL when the text has another shape
    or names no real time.

    Once the shape is checked the text holds exactly six digit runs, cut out with one
    replace and a split.  The shape check gates only the year argument, so the split sits
    outside any conditional branch and Spark computes it once per row."""
    numbers = F.split(F.regexp_replace(col, "[^0-9]+", "-"), "-", -1)

    def part(i: int) -> Column:
        return F.get(numbers, i).cast("int")

    valid = col.rlike(_TIMESTAMP_PATTERN) & (part(0) >= 1)
    return F.try_make_timestamp_ntz(
        F.when(valid, part(0)), part(1), part(2), part(3), part(4), part(5)
    )


def strict_iso_date(col: Column) -> Column:
    """Date of the first ten characters when they are a real date written yyyy-MM-dd."""
    head = F.substring(col, 1, 10)
    return F.when(
        head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd")
    )


def path_date(file_path: Column, position: int = 2) -> Column:
    """Date named by the '/'-separated piece at ``position`` (0-based) of a path."""
    return strict_iso_date(F.get(F.split(file_path, "/", -1), position))
