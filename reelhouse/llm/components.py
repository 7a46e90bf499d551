"""Connected components: the groups that links between rows form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b, the smallest node that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round hangs every id's larger neighbours, then every id's smaller ones,
    on its smallest neighbour, until all are stars (large-star, small-star). The
    smallest neighbour comes from an aggregate and returns by a join, so an id with
    very many links never has to fit into one task.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(down.toDF("a", "b"))
        edges = materialize(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.toDF("id", "component_id").union(roots)
