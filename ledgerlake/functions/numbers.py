"""Amount parsing, range checks and money rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import WHITESPACE

# Bounds of a valid amount (both inclusive) and the threshold above which it is large.
AMOUNT_MIN = 0.0
AMOUNT_MAX = 1_000_000.0
LARGE_AMOUNT = 1000.0

# Decimal digits where one underscore may stand between two digits.  The possessive repeats never
# step back, so the length of a text does not deepen the matcher's stack.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_SPECIAL = r"[+-]?(?i:nan|inf|infinity)"
# Plain decimals, by far the most, are tried first.
AMOUNT_PATTERN = rf"\A(?:[0-9]++(?:\.[0-9]++)?+\z|[{WHITESPACE}]*(?:{_DECIMAL}|{_SPECIAL})[{WHITESPACE}]*\z)"


def is_amount_text(col: Column) -> Column:
    """True when the text is a number in Python's ``float()`` syntax (ASCII digits only).

    Spark's own cast is more lenient (it takes '12d' and '0x1p3') and stricter elsewhere
    (underscores), so the shape is checked first.  NULL gives NULL."""
    return col.rlike(AMOUNT_PATTERN)


def _bare_number(col: Column) -> Column:
    """The cast of a checked amount text.  Only texts that the plain cast cannot read have their white
    space and digit separators removed."""
    return F.coalesce(col.try_cast("double"), F.regexp_replace(col, f"[{WHITESPACE}_]", "").try_cast("double"))


def amount_text_in_range(col: Column) -> Column:
    """True when the text is a number (see ``is_amount_text``) from 0 to 1,000,000
    inclusive; NaN and infinities fail, NULL gives NULL.

    Equal to ``amount_in_range(parse_amount(col))``, but the shape check appears once: the
    two bound comparisons read the plain cast, which is cheap, rather than the whole parse.
    The cast of a NaN text is NaN or NULL, and neither lies in the range."""
    return is_amount_text(col) & F.coalesce(amount_in_range(_bare_number(col)), F.lit(False))


def checked_amount(col: Column) -> Column:
    """The number of an amount text already known to be a number other than NaN (it passed
    ``amount_text_in_range``): the plain cast, without the shape check."""
    return _bare_number(col)


def parse_amount(col: Column) -> Column:
    """The double nearest the number the text denotes, or NULL when it is not a number.

    Once the shape is checked, white space can only pad the ends and underscores only
    separate digits, so one character-class replace leaves text Spark's cast reads exactly
    (it knows 'inf', 'infinity' and 'nan' in any case, signed or not, but not a signed
    'nan', which is why NaN is recognised first)."""
    value = F.when(F.lower(col).contains("nan"), F.lit(float("nan"))).otherwise(
        _bare_number(col)
    )
    return F.when(is_amount_text(col), value)


def amount_in_range(value: Column) -> Column:
    """True for 0 <= value <= 1,000,000; NaN and both infinities fail, NULL gives NULL."""
    return value.between(F.lit(AMOUNT_MIN), F.lit(AMOUNT_MAX))


def is_large(value: Column) -> Column:
    """True when the amount is strictly above 1000.  Apply after the range check: NaN
    compares above every number in Spark."""
    return value > F.lit(LARGE_AMOUNT)


def exact_sum(col: Column) -> Column:
    """The sum of amounts as a decimal, the same whatever order tasks add them in."""
    return F.sum(col.cast("decimal(38,18)"))


def round_money(col: Column) -> Column:
    """Round to two decimals, halves away from zero, as a double."""
    return F.round(col, 2).cast("double")
