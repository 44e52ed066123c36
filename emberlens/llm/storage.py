"""Cutting lineage at results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberlens.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it from there.

    A lost executor then costs only the tasks that were running on it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
