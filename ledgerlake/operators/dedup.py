"""Keep one record per key: the greatest by an ordered list of columns.

The winner is ``max(struct(order columns...))`` per key.  Struct comparison is field by
field with NULL below every value, which is exactly "greatest first column, ties to the
next, NULL lowest".  Because ``max`` is associative the aggregate runs partially before the
shuffle, so a hot key (one customer holding a large share of all rows) reaches the reducer
as one row per map task, never as its whole group.  Extra aggregates over the same group
(row counts, "does any row pass") ride along in the same single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schema import PROFILE_FIELDS, TRANSACTION_FIELDS

# Tie-break orders: the first column decides, the rest break ties, all descending.
PROFILE_ORDER = ["signup_date", "first_name", "last_name", "email"]
TRANSACTION_ORDER_BY_CATEGORY = ["category", "customer_id", "transaction_date", "amount"]
TRANSACTION_ORDER_BY_DATE = ["transaction_date", "customer_id", "amount", "category"]

WINNER = "_winner"


def winner_struct(order: Sequence[str]) -> Column:
    """Greatest ``struct(order...)`` of a group."""
    return F.max(F.struct(*[F.col(c) for c in order]))


def keep_greatest(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    ``order`` must hold every non-key column the output needs, so that the winning struct
    determines the whole row (exact repeats are then interchangeable).  ``columns`` gives
    the output order (default: key then order); ``extra`` are further named aggregates over
    each key's rows, kept as columns."""
    keys = [key] if isinstance(key, str) else list(key)
    agg = df.groupBy(*keys).agg(winner_struct(order).alias(WINNER), *extra)
    extra_names = [c for c in agg.columns if c not in keys and c != WINNER]
    out = agg.select(*keys, *[F.col(f"{WINNER}.{c}").alias(c) for c in order], *extra_names)
    if columns is not None:
        out = out.select(*columns, *extra_names)
    return out


def latest_profiles(profiles: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Latest record per ``customer_id``: greatest signup date (text order), ties to the
    greatest first name, last name, then email."""
    return keep_greatest(profiles, "customer_id", PROFILE_ORDER, PROFILE_FIELDS, extra)


def transaction_winners(
    transactions: DataFrame, order_by: str = "category", extra: Sequence[Column] = ()
) -> DataFrame:
    """One record per ``transaction_id``.

    ``order_by="category"`` is the rule the daily job applies: the greatest raw, unstripped
    category wins, ties to customer id, date, then amount.  ``order_by="transaction_date"``
    is the documented intent: the latest date text wins, ties to customer id, amount, then
    category."""
    order = {
        "category": TRANSACTION_ORDER_BY_CATEGORY,
        "transaction_date": TRANSACTION_ORDER_BY_DATE,
    }[order_by]
    return keep_greatest(transactions, "transaction_id", order, TRANSACTION_FIELDS, extra)
