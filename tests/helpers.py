"""Builders of small landed-line and record tables for tests."""

import datetime

from ledgerlake.schema import LINES_SCHEMA, PROFILE_FIELDS, TRANSACTION_FIELDS

ARRIVED = datetime.datetime(2024, 7, 1, 3, 0, 0)


def lines_df(spark, files: dict[str, list[str]], arrived=ARRIVED):
    """One row per line of each named file, numbered from 1."""
    rows, line_id = [], 0
    for i, (path, lines) in enumerate(files.items()):
        for n, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, path, n, line, arrived + datetime.timedelta(hours=i)))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def profile_records(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PROFILE_FIELDS))


def transaction_records(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRANSACTION_FIELDS))
