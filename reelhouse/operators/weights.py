"""Weighted rows: one row standing for ``weight`` identical rows, and back again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most rows one input row expands into inside a task.
DEFAULT_CHUNK_ROWS = 10_000


def expand_weighted_rows(df: DataFrame, weight: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``weight`` times, without the weight column.

    Rows with a weight of at most ``chunk_rows`` expand where they are. A
    heavier row is first cut into chunks of at most ``chunk_rows`` repeats,
    which are spread round-robin over the cluster before expanding, so a row
    standing for a large share of the output never lands in one task.
    """
    cols = [c for c in df.columns if c != weight]
    w = F.col(weight).cast("long")
    light = df.where((w > 0) & (w <= chunk_rows)).select(
        *cols, F.explode(F.array_repeat(F.lit(0), w.cast("int"))).alias("_r")
    )
    heavy = df.where(w > chunk_rows).select(
        *cols, w.alias("_w"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((w - 1) / chunk_rows))).alias("_chunk")
    )
    size = F.least(F.lit(chunk_rows).cast("long"), F.col("_w") - F.col("_chunk") * chunk_rows).cast("int")
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    heavy = heavy.repartition(spread).select(
        *cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_r")
    )
    return light.select(*cols).unionByName(heavy.select(*cols))
