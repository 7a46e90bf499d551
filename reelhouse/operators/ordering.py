"""Sorts, previews, top-k and global row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def sort_rows(df: DataFrame, col: str, ascending: bool = True) -> DataFrame:
    """One-key sort; NULL sorts first when ascending and last when descending."""
    return df.orderBy(F.asc_nulls_first(col) if ascending else F.desc_nulls_last(col))


def head(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """``n`` rows: any ``n`` (the scan stops early), or the first ``n`` in ``order_by``
    order, planned as a distributed top-k rather than a full sort."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def top_k(df: DataFrame, by: str, k: int, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by the given columns ascending."""
    return df.orderBy(F.desc(by), *[F.asc(c) for c in tie_breakers]).limit(k)


def with_positions(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based position in the total order ``order_by``.

    The sort is range-partitioned, so it runs on all executors. It is
    checkpointed to the shared checkpoint folder, which fixes the order of rows
    and partitions; positions are then the row index within a partition plus
    the number of rows in earlier partitions. Only one count per partition
    reaches a single task. ``order_by`` should break all ties for a repeatable
    numbering.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    mask = (1 << 33) - 1
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_rid", 33).alias("_part"),
        F.col("_rid").bitwiseAND(F.lit(mask)).alias("_idx"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window and the broadcast are bounded by the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long")).drop(
        "_rid", "_part", "_idx", "_offset"
    )
