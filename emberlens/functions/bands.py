"""FRP intensity bands.

Bands are right-closed intervals on fire radiative power (MW).  FRP that is
missing, not above the first edge or above the last edge has no band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Band edges in MW and the label of each interval (lo, hi], lowest first.
FRP_BAND_EDGES = (0.0, 5.0, 10.0, 20.0, 100.0)
FRP_BAND_LABELS = ("Weakly Favorable", "Moderately Favorable", "Favorable", "Highly Favorable")

# The two strongest bands, reported together as the favourable share.
FAVORABLE_BANDS = ("Favorable", "Highly Favorable")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def frp_band(frp: Column | str, edges=FRP_BAND_EDGES, labels=FRP_BAND_LABELS) -> Column:
    """Band label, or NULL outside every band."""
    v = _c(frp)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def band_domain(spark: SparkSession, labels=FRP_BAND_LABELS) -> DataFrame:
    """The bands as a small literal table: ``band``, ``band_order`` (1 = weakest)."""
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)],
                                 "band string, band_order int")


def explode_bands(labels=FRP_BAND_LABELS) -> Column:
    """One output row per band label (a generator over a literal array)."""
    return F.explode(F.array(*[F.lit(lab) for lab in labels]))


def band_column_name(label: str) -> str:
    """Column name for a band label: 'Weakly Favorable' -> 'weakly_favorable'."""
    return label.lower().replace(" ", "_")
