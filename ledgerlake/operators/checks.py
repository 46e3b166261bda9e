"""Record checks of the silver jobs, as boolean and reason expressions.

Missing values follow the daily job: a profile with no email counts as the text 'null'
(missing), a profile with no signup date counts as the default date (passes), and a
transaction with a NULL amount or date fails.  Each function reads the named columns of
the record it is applied to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions import is_amount_text, profile_date_ok, transaction_date_ok
from ledgerlake.functions.numbers import amount_text_in_range

MISSING_EMAIL = "null"

# Reasons a record cannot reach silver, in the order they are checked.
SHORT_ROW = "short_row"
NULL_EMAIL = "null_email"
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"
OUT_OF_RANGE = "out_of_range"


def email_ok(email: Column) -> Column:
    """False only when the email is exactly 'null' (or NULL); 'NULL', ' null', '' pass."""
    return F.coalesce(email, F.lit(MISSING_EMAIL)) != F.lit(MISSING_EMAIL)


def profile_ok() -> Column:
    return email_ok(F.col("email")) & profile_date_ok(F.col("signup_date"))


def profile_failure() -> Column:
    """First failing profile check, or NULL when the record passes."""
    return F.when(~email_ok(F.col("email")), F.lit(NULL_EMAIL)).when(
        ~profile_date_ok(F.col("signup_date")), F.lit(BAD_DATE)
    )


def transaction_ok() -> Column:
    return F.coalesce(amount_text_in_range(F.col("amount")), F.lit(False)) & transaction_date_ok(
        F.col("transaction_date")
    )


def transaction_failure() -> Column:
    """First failing transaction check, or NULL when the record passes."""
    amount = F.col("amount")
    return (
        F.when(~F.coalesce(is_amount_text(amount), F.lit(False)), F.lit(BAD_AMOUNT))
        .when(~amount_text_in_range(amount), F.lit(OUT_OF_RANGE))
        .when(~transaction_date_ok(F.col("transaction_date")), F.lit(BAD_DATE))
    )
