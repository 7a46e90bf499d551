"""Structured Streaming jobs over files: ingest landing dumps and stage lake files.

Both read a folder as a stream of files with a fixed schema, process what is
available and stop (``availableNow``). The checkpoint records which files were
taken, so a stopped run resumes without reading a file twice or skipping one.
A file stream tracks files, not rows: it suits folders that only grow by new
files, not datasets rewritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.plans.fact import LAKE_COLUMNS, LAKE_SCHEMA
from reelhouse.plans.lake import Layout, read_lake, write_lake
from reelhouse.sources.dumps import Dumps, dump_schema, normalize_nulls
from reelhouse.sources.files import split_lines


def ingest_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append newly landed tab-separated files to a cleaned Parquet dataset.

    Files are read with ``schema`` (no inference) and a header line; the missing
    token becomes NULL. Runs until the files present at start are processed.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = normalize_nulls(split_lines(reader.text(landing), schema.fieldNames()))
    query = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_credits_stream(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Ingest credit files landed so far and return the cleaned dataset."""
    ingest_stream(spark, landing, target, checkpoint, dump_schema("title_principals"))
    return spark.read.schema(dump_schema("title_principals")).parquet(target)


def stage_lake_stream(spark: SparkSession, lake: str, staging: str, checkpoint: str, bytes_per_batch: int = 256 << 20) -> None:
    """Copy lake files not yet seen into staging, partitioned by year.

    Files are taken in batches of about ``bytes_per_batch``, so that the rows that a
    task sorts by year fit in memory however large the lake is.
    """
    reader = spark.readStream.schema(LAKE_SCHEMA).option("basePath", lake).option("maxBytesPerTrigger", bytes_per_batch)
    stream = reader.parquet(lake)
    query = (
        stream.select(*LAKE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", staging)
        .option("checkpointLocation", checkpoint)
        .partitionBy("startYear")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stage_lake(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake, stream it into staging, run again from the checkpoint
    (which finds nothing new), and return the staged rows."""
    layout = Layout.fresh(spark, "stream")
    write_lake(Dumps.from_root(spark, root), layout.lake)
    checkpoint = f"{layout.staging}_checkpoint"
    stage_lake_stream(spark, layout.lake, layout.staging, checkpoint)
    stage_lake_stream(spark, layout.lake, layout.staging, checkpoint)
    return read_lake(spark, layout.staging)
