"""The history of a keyed table: every version of every row with the dates it was valid.

The stored history has three parts: the versions that have ended, one folder per end
date; the current versions, in two places used by turns; and the list of deliveries,
to which a delivery is added last. A load that fails before that changes nothing that
readers see, and repeating it, or loading the last delivery again, gives the same history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.files import sink_parquet, sink_partitions


class RowHistory:
    """Versions of the rows of a table whose rows are told apart by ``key``, stored under ``uri``."""

    def __init__(self, spark: SparkSession, uri: str, key: str):
        self.spark, self.uri, self.key = spark, uri.rstrip("/"), key

    def deliveries(self) -> dict[dt.date, int]:
        """The dates loaded so far and which place holds each one's current versions."""
        try:
            rows = self.spark.read.schema("day date, place int").parquet(f"{self.uri}/deliveries").distinct().collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        return {r["day"]: r["place"] for r in rows}

    def load(self, delivery: DataFrame, day: dt.date) -> None:
        """Compare a delivery with the one before it and store what has changed.

        Rows that are new or differ in any column start a version; rows that differ or
        are missing end one. Keys are unique in a delivery; rows without one are left out.
        """
        known = self.deliveries()
        if known and day < max(known):
            raise ValueError(f"deliveries are loaded in order; {max(known)} is already there")
        before = max((d for d in known if d < day), default=None)
        place = 0 if before is None else 1 - known[before]
        new = delivery.where(F.col(self.key).isNotNull())
        versions = new.withColumn("valid_from", F.lit(day))
        if before is not None:
            old = self.spark.read.parquet(f"{self.uri}/current-{known[before]}")
            row = F.struct(*delivery.columns)
            both = new.select(self.key, row.alias("new")).join(old.select(self.key, row.alias("old"), "valid_from"), self.key, "full")
            same = F.col("new").eqNullSafe(F.col("old"))
            ended = both.where(F.col("old").isNotNull() & ~same).select("old.*", "valid_from", F.lit(day).alias("valid_to"))
            sink_partitions(ended, f"{self.uri}/ended", "valid_to")
            versions = both.where("new is not null").select("new.*", F.when(same, F.col("valid_from")).otherwise(F.lit(day)).alias("valid_from"))
        sink_parquet(versions, f"{self.uri}/current-{place}")
        entry = self.spark.range(1).select(F.lit(day).alias("day"), F.lit(place).alias("place"))
        entry.write.mode("append").parquet(f"{self.uri}/deliveries")

    def read(self) -> DataFrame:
        """All versions; ``valid_to`` is NULL for the current ones."""
        known = self.deliveries()
        if not known:
            raise LookupError(f"no delivery has been loaded at {self.uri}")
        last = max(known)
        current = self.spark.read.parquet(f"{self.uri}/current-{known[last]}")
        versions = current.withColumn("valid_to", F.lit(None).cast("date"))
        try:
            ended = self.spark.read.schema(versions.schema).parquet(f"{self.uri}/ended")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return versions
            raise
        return versions.unionByName(ended.where(F.col("valid_to") <= F.lit(last)))
