"""Text expressions that follow Python's notion of white space, evaluated on the JVM.

``F.trim`` removes only U+0020 and Java's ``\\s`` misses most Unicode spaces, so both are
wrong for data cleaned by Python's ``str.strip`` and ``re``'s ``\\s``.  The class below is
the full set of characters Python treats as white space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white-space characters, as a Java regex character-class body:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

# The look-behind tries each run of white space once, not from every character in it.
_EDGE_WHITESPACE = rf"\A[{WHITESPACE}]++|(?<![{WHITESPACE}])[{WHITESPACE}]++\z"
# Edge white space of the original text, or any character that is not kept.  Stripping the
# ends first and then dropping characters removes exactly these, so one pass does both.
# Letters and digits always stay, so the look-ahead passes over them at once.
_EDGES_OR_NOT_KEPT = rf"(?![a-zA-Z0-9])(?:{_EDGE_WHITESPACE}|[^a-zA-Z0-9{WHITESPACE}])"

# Words of letters and digits with single spaces between them, which cleaning leaves as they are.
_CLEAN = r"\A[a-zA-Z0-9]++(?: [a-zA-Z0-9]++)*+\z"


def strip_whitespace(col: Column) -> Column:
    """Remove white space from both ends, like Python's ``str.strip()``."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def clean_category(col: Column) -> Column:
    """Strip white space from both ends, then drop every character that is not an ASCII
    letter, an ASCII digit or white space.  Inner spaces stay, nothing is re-trimmed and
    case is kept, so the result may be ''.  NULL stays NULL.

    Most texts have nothing to remove, which one quick match tells."""
    return F.when(col.rlike(_CLEAN), col).otherwise(F.regexp_replace(col, _EDGES_OR_NOT_KEPT, ""))


def split_fields(line: Column) -> Column:
    """Cut a line at every comma; quotes are ordinary characters and empty fields stay ''."""
    return F.split(line, ",", -1)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields in a line ('' has one)."""
    return F.size(split_fields(line))
