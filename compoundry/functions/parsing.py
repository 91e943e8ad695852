"""Column expressions that type landed CSV text.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from compoundry.schemas import MISSING_TOKENS

# Unicode White_Space plus the four information separators U+001C..U+001F: the
# characters Python's str.strip() removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular expression; (?U) makes Java's \s follow Unicode.
BLANK_PATTERN = r"(?U)^[\s\x{1C}-\x{1F}]*$"
# A decimal number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent. ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (Unicode, as str.strip does).

    Most cells have none, so the trim only runs when the first or last
    character is white space.
    """
    c = _col(c)
    ws = list(WHITESPACE_CHARS)
    edge = F.substring(c, 1, 1).isin(*ws) | F.substring(c, -1, 1).isin(*ws)
    return F.when(edge, F.trim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def is_missing_token(c: str | Column) -> Column:
    """True when the whole cell is one of the missing-value tokens."""
    return _col(c).isin(*MISSING_TOKENS)


def is_blank(c: str | Column) -> Column:
    """True for null or for text made only of white space (the empty string included)."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def parse_text(c: str | Column) -> Column:
    """A token or null becomes null; any other text is kept unchanged."""
    c = _col(c)
    return F.when(c.isNull() | is_missing_token(c), F.lit(None).cast("string")).otherwise(c)


def is_number_text(c: str | Column) -> Column:
    """True when the stripped text is a decimal number."""
    return strip_ws(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Strict text-to-double: stripped decimal numbers parse, everything else is null.

    Missing tokens, '<5', '7,6', '1.2.3' and the like all give null; a value too
    large for a double (infinite) is null as well, so NaN and infinities never
    appear downstream.
    """
    s = strip_ws(c)
    d = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def is_missing_number(c: str | Column) -> Column:
    """Null, or (after stripping white space) empty or a missing token."""
    c = _col(c)
    s = strip_ws(c)
    return c.isNull() | is_missing_token(s)


def is_unparseable_number(c: str | Column) -> Column:
    """Present text that is neither a missing token nor a decimal number."""
    c = _col(c)
    return c.isNotNull() & ~is_missing_number(c) & ~is_number_text(c)
