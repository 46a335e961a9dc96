"""Numeric helpers: lenient integer reads, half-up rounding, number-like text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters dropped from both ends of a text before it is read as an integer.
PADDING = "".join(map(chr, range(33))) + "\x7f"

# Text that reads as a lenient integer: optional sign, ASCII digits, and an optional dot
# with more digits, which are truncated away.  Digits may be missing on either side of a dot.
LENIENT_INT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)\z"

# Text that reads as a number for profiling: optional sign, digits with an optional
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def lenient_int(column: Column | str) -> Column:
    """Read text as a 32-bit integer; NULL for any other form, never an error.

    ``' 7 '`` is 7, ``'007'`` is 7, ``'1.9'`` is 1, ``'5.'`` is 5 and ``'.5'`` is 0;
    ``'n/a'``, ``'1e2'``, ``''``, a lone sign and out-of-range values are NULL.  Safe under
    ANSI mode.
    """
    trimmed = F.btrim(_col(column), F.lit(PADDING))
    whole = F.regexp_extract(trimmed, "^[+-]?[0-9]*", 0)
    digits = F.when(whole.isin("", "+", "-"), "0").otherwise(whole)
    return F.when(trimmed.rlike(LENIENT_INT_PATTERN), digits).try_cast("int")


def round_half_up(column: Column | str, scale: int = 2) -> Column:
    """Round a double half-up to ``scale`` decimal places (NaN stays NaN)."""
    return F.round(_col(column), scale)


def flag_null(column: Column | str) -> Column:
    """1 when the column is NULL, else 0; never NULL."""
    return F.when(_col(column).isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int")


def float_bound(value: float) -> Column:
    """A threshold literal typed like the 32-bit rating column it is compared with."""
    return F.lit(value).cast("float")


def above(column: Column | str, bound: float) -> Column:
    """Whether a rating is above ``bound``, NaN included.

    The test for NaN is spelt out because Parquet statistics do not cover NaN: a scan
    given the comparison alone may skip the rows that hold it.
    """
    return (_col(column) > float_bound(bound)) | F.isnan(_col(column))


def is_number(column: Column | str) -> Column:
    """True for a non-NULL, non-NaN floating value."""
    col = _col(column)
    return col.isNotNull() & ~F.isnan(col)


def utc_date(column: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(column)) / F.lit(86_400_000_000)).cast("int"))
