"""Joins by small differences between texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_distance_join(left: DataFrame, right: DataFrame, left_col: str, right_col: str, most: int = 2) -> DataFrame:
    """Distinct pairs of texts with at most ``most`` insertions, deletions and replacements between them.

    A right text is cut into ``most`` + 1 parts. Edits spoil at most ``most`` of them, so one
    part occurs unchanged in every left text within the distance, moved by no more than
    ``most`` places. The parts are the join key; only pairs that share one are measured.
    NULL texts match nothing. Output: ``left_col``, ``right_col`` and ``distance``.
    """
    parts = most + 1

    def bounds(part, length):
        """Where a part of a text starts, from 1, and how long it is."""
        start = F.floor(part * length / parts)
        return (start + 1).cast("int"), (F.floor((part + 1) * length / parts) - start).cast("int")

    part = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("part")
    kept = right.select(F.col(right_col).alias("_right")).where("_right is not null").distinct()
    kept = kept.select("_right", F.length("_right").alias("length"), part)
    start, size = bounds(F.col("part"), F.col("length"))
    kept = kept.select("_right", "length", "part", F.substring("_right", start, size).alias("piece"))

    asked = left.select(F.col(left_col).alias("_left")).where("_left is not null").distinct()
    own = F.length("_left")
    asked = asked.select("_left", F.explode(F.sequence(F.greatest(own - most, F.lit(0)), own + most)).alias("length")).select("*", part)
    start, size = bounds(F.col("part"), F.col("length"))
    moved = F.explode(F.sequence(F.greatest(start - most, F.lit(1)), F.greatest(start + most, F.lit(1))))
    asked = asked.withColumn("size", size).withColumn("start", moved).where(F.col("start") + F.col("size") <= F.length("_left") + 1)
    asked = asked.select("_left", "length", "part", F.substring("_left", F.col("start"), F.col("size")).alias("piece")).distinct()

    distance = F.levenshtein("_left", "_right", most)
    found = asked.join(kept, ["length", "part", "piece"]).select("_left", "_right", distance.alias("distance")).where("distance >= 0")
    return found.distinct().withColumnsRenamed({"_left": left_col, "_right": right_col})
