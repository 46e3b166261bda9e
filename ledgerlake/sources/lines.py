"""Positional scans of landed delimited files.

Landed files are held one row per line (``file_path``, ``line_no``, ``line``).  Line 1 of
every file is its header and is dropped by position, never by comparing text, so a header
line repeated inside a file stays an ordinary data line.  Lines are cut at every comma with
no quoting convention, exactly as a plain ``split(',')`` does.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import field_count, split_fields
from ledgerlake.schema import PROFILE_FIELDS, TRANSACTION_FIELDS


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but line 1 (the header) of each file."""
    return lines.where(F.col("line_no") > 1)


def scan_fields(
    lines: DataFrame, fields: Sequence[str], keep: Sequence[str] = (), on_malformed: str = "drop"
) -> DataFrame:
    """Cut each data line into ``len(fields)`` named text fields.

    Lines with fewer fields (blank lines included) are left out, or with
    ``on_malformed="fail"`` stop the job with the file and line named; fields after the last
    name are ignored.  Output: ``file_path``, ``line_no``, ``keep`` columns, then the
    fields."""
    parts = split_fields(F.col("line"))
    short = F.size("_fields") < len(fields)
    if on_malformed == "fail":
        message = F.concat(F.lit("short line "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))
        keep_line = F.when(short, F.raise_error(message)).isNull()
    elif on_malformed == "drop":
        keep_line = ~short
    else:
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    return (
        data_lines(lines)
        .select("file_path", "line_no", *keep, parts.alias("_fields"))
        .where(keep_line)
        .select(
            "file_path",
            "line_no",
            *keep,
            *[F.col("_fields")[i].alias(name) for i, name in enumerate(fields)],
        )
    )


def profile_scan(lines: DataFrame, keep: Sequence[str] = (), on_malformed: str = "drop") -> DataFrame:
    """Landed profile lines as ``customer_id, first_name, last_name, email, signup_date``."""
    return scan_fields(lines, PROFILE_FIELDS, keep, on_malformed)


def transaction_scan(lines: DataFrame, keep: Sequence[str] = (), on_malformed: str = "drop") -> DataFrame:
    """Landed transaction lines as ``transaction_id, customer_id, transaction_date, amount,
    category``."""
    return scan_fields(lines, TRANSACTION_FIELDS, keep, on_malformed)


def landing_audit(lines: DataFrame, source: str, expected_fields: int = 5) -> DataFrame:
    """Per landed file: its landing time, all lines, data lines (all but line 1), and among
    data lines the blank ones (exactly ''), those with fewer fields than expected (blank
    included) and those with more."""
    n = field_count(F.col("line"))
    data = F.col("line_no") > 1

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return lines.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        count_if(data).alias("data_lines"),
        count_if(data & (F.col("line") == "")).alias("blank_lines"),
        count_if(data & (n < expected_fields)).alias("short_lines"),
        count_if(data & (n > expected_fields)).alias("long_lines"),
    ).select(
        F.lit(source).alias("source"),
        "file_path",
        "arrived_at",
        "line_count",
        "data_lines",
        "blank_lines",
        "short_lines",
        "long_lines",
    )
