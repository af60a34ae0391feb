"""Numeric column helpers: missing values, safe division, strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal or exponent number, as accepted in raw sensor fields.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_LONG_MIN = -9.223372036854775808e18
_LONG_MAX = 9.223372036854775808e18


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """The value, with NaN turned into null (missing)."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True for null or NaN."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def zero_if_missing(c: str | Column) -> Column:
    """Null and NaN become 0.0."""
    return F.coalesce(clean_double(c), F.lit(0.0))


def gt(c: str | Column, threshold: float) -> Column:
    """Strict comparison where null and NaN give false."""
    return F.coalesce(clean_double(c) > F.lit(threshold), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, 0.0 when the denominator is 0 or null."""
    num, den = col_(num), col_(den)
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def parse_number(s: str | Column) -> Column:
    """Strict parse of a text field: the value when, trimmed of spaces, it is a
    finite decimal or exponent number; otherwise null ('NaN', 'x', '1,25', '')."""
    t = F.trim(col_(s))
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_epoch_ms(s: str | Column) -> Column:
    """Strict parse of a timestamp field into whole epoch milliseconds.

    Integers are read exactly; other numbers (``1.7E+12``, ``...0.0``) are
    truncated toward zero. Values outside the 64-bit range are null.
    """
    t = F.trim(col_(s))
    v = parse_number(s)
    as_int = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    in_range = (v >= F.lit(_LONG_MIN)) & (v < F.lit(_LONG_MAX))
    truncated = F.when(in_range, v.cast("bigint"))
    return F.when(t.rlike(INTEGER_PATTERN), as_int).otherwise(truncated)
