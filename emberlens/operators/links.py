"""Which ids hang together through links between them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.session import shared_dir


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ids 0..n-1 and links between ``a`` and ``b``: the smallest id reachable."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(label, shorter := label[label]):
            label = shorter
    return label


def connected_sets(links: DataFrame) -> DataFrame:
    """``id`` and ``smallest``: the smallest id that a chain of links reaches, itself included.

    ``links`` has two columns of ids.  Ids without a link to another are absent.
    In every turn each id hands the smallest id it knows to its larger neighbours,
    then to the smaller ones, until nothing changes.  Turns grow with the logarithm
    of the longest chain.  Both halves are grouped minima and equality joins, so an
    id with very many links is pre-aggregated and its partition can be split.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("smallest")).distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "smallest").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.union(pairs.select("smallest", "id"))
        known = both.groupBy("id").agg(F.least("id", F.min("smallest")).alias("low"))
        up = both.join(known, "id").where("smallest > id").select(F.col("smallest").alias("id"), F.col("low").alias("smallest")).distinct()
        lowest = up.groupBy("id").agg(F.min("smallest").alias("low"))
        rest = up.join(lowest, "id").where("smallest != low").select(F.col("smallest").alias("id"), F.col("low").alias("smallest"))
        pairs = rest.union(lowest.toDF("id", "smallest")).distinct().checkpoint()
    ends = pairs.select("smallest").distinct()
    return pairs.union(ends.select("smallest", "smallest"))
