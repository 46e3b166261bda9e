"""Column layouts of the raw, silver and gold tables."""

from pyspark.sql import types as T

# Positional field names of the two delimited inputs, in file order.
PROFILE_FIELDS = ["customer_id", "first_name", "last_name", "email", "signup_date"]
TRANSACTION_FIELDS = ["transaction_id", "customer_id", "transaction_date", "amount", "category"]

DATE_PARTS = ["year", "month", "day"]

SILVER_PROFILE_COLUMNS = PROFILE_FIELDS + DATE_PARTS
SILVER_TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "category",
    "is_large_transaction",
] + DATE_PARTS

# Landed lines: one row per line of a delivered file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SILVER_PROFILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SILVER_PROFILE_COLUMNS]
)

SILVER_TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_large_transaction", T.BooleanType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

# Source labels used when both inputs share one table.
PROFILES = "profiles"
TRANSACTIONS = "transactions"
