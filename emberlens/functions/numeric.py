"""Numeric helpers that keep exact, reproducible semantics under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Scale, round half to even, scale back: 0.125 -> 0.12, 1.015 -> 1.01.

    This is the binary-float rounding of array libraries (``rint(x * 10^p) /
    10^p``), which differs from Spark's decimal ``round``/``bround`` on
    values such as 0.125 and 1.015.
    """
    scale = float(10 ** places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL so aggregates skip it and comparisons see no value."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in that order; NULL when ``whole`` is 0."""
    return F.try_divide(_c(part).cast("double"), _c(whole)) * F.lit(100.0)


def erfc(x: Column) -> Column:
    """Complementary error function through the JVM's commons-math; NULL stays NULL."""
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"),
                           F.lit("erfc"), F.coalesce(x.cast("double"), F.lit(0.0)))
    return F.when(x.isNotNull(), call.cast("double"))
