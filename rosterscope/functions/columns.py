"""Small column expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_even(col, digits: int) -> Column:
    """Round for display: scale by 10^digits, round half to even, scale back.

    This matches NumPy/pandas ``round`` (0.125 -> 0.12, 0.575 -> 0.57); ``bround(x, d)``
    rounds the exact binary value instead and disagrees on some inputs.  Infinity and
    null pass through.
    """
    c = F.col(col) if isinstance(col, str) else col
    factor = float(10 ** digits)
    return F.rint(c * F.lit(factor)) / F.lit(factor)


def nan_to_null(col) -> Column:
    """Turn NaN into NULL, so it never sorts above infinity or enters an aggregate."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def is_blank(col) -> Column:
    """True for a null or empty name; other names, even all spaces, are not blank."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def safe_ratio(num, den) -> Column:
    """``num / den`` with the pandas rules for a zero denominator.

    x / 0 is +Infinity for x > 0, -Infinity for x < 0 and NULL for 0 / 0; a null on
    either side gives NULL.  Spark's ANSI division would raise instead.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n.cast("double") / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
    )


def null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    """Join condition ``left.c <=> right.c`` for every column, so null keys match."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
