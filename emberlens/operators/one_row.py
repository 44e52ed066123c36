"""Attaching the result of a global aggregate to every row.

A global aggregate (a mean, a threshold, a fitted model) is one row.  It is
attached as a scalar subquery: Spark computes the row once, with partial
aggregation on every executor, and every task reads the value as a
constant.  No join and no exchange of the large side is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOT = "_one_row"


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` added to each row.

    ``one_row`` must hold exactly one row, as a global aggregation does.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*[F.col(c) for c in cols]).alias(_SLOT)).scalar()
    return (df.withColumn(_SLOT, packed)
            .select(*[F.col(c) for c in df.columns], *[F.col(_SLOT)[c].alias(c) for c in cols]))
