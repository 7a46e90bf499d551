"""File streams: landed files are taken once each, across a stop and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from reelhouse.plans.fact import LAKE_SCHEMA
from reelhouse.sources.files import sink_partitioned
from reelhouse.streaming.files import ingest_credits_stream, stage_lake_stream


def _land(folder: str, name: str, rows: list[str]) -> None:
    # Made-up credit lines in the dump's tab-separated layout.
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("tconst\tordering\tnconst\tcategory\tjob\tcharacters\n")
        fh.write("".join(r + "\n" for r in rows))


def test_credit_files_are_ingested_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    target, checkpoint = os.path.join(base, "clean"), os.path.join(base, "ckpt")
    _land(landing, "a.tsv", ["tt1\t1\tnm1\tactor\t\\N\t[\"A\"]", "tt1\t1\tnm1\tactor\t\\N\t[\"A\"]"])
    first = ingest_credits_stream(spark, landing, target, checkpoint)
    assert first.count() == 2
    _land(landing, "b.tsv", ["tt2\t1\t\\N\tself\tlead\t\\N"])
    second = ingest_credits_stream(spark, landing, target, checkpoint)
    rows = sorted(map(tuple, second.collect()), key=repr)
    assert rows == sorted(
        [("tt1", "1", "nm1", "actor", None, '["A"]')] * 2 + [("tt2", "1", None, "self", "lead", None)], key=repr
    )


def test_lake_files_are_staged_once(spark):
    base = tempfile.mkdtemp(prefix="stage-stream-")
    lake, staging, checkpoint = (os.path.join(base, n) for n in ("lake", "staging", "ckpt"))
    # Made-up lake rows for two years.
    rows = [tuple([f"tt{i}"] + [None] * 13 + [2000 + i % 2]) for i in range(6)]
    sink_partitioned(spark.createDataFrame(rows, LAKE_SCHEMA), lake, "startYear")
    stage_lake_stream(spark, lake, staging, checkpoint)
    more = [tuple([f"tt{i}"] + [None] * 13 + [2002]) for i in range(6, 9)]
    spark.createDataFrame(more, LAKE_SCHEMA).write.mode("append").partitionBy("startYear").parquet(lake)
    stage_lake_stream(spark, lake, staging, checkpoint)
    stage_lake_stream(spark, lake, staging, checkpoint)
    staged = spark.read.schema(LAKE_SCHEMA).parquet(staging)
    counts = {r[0]: r[1] for r in staged.groupBy("startYear").count().collect()}
    assert counts == {2000: 3, 2001: 3, 2002: 3}
    assert staged.where(F.col("tconst").isNull()).count() == 0


def test_large_lake_is_staged_in_batches(spark):
    base = tempfile.mkdtemp(prefix="stage-stream-")
    lake, staging, checkpoint = (os.path.join(base, n) for n in ("lake", "staging", "ckpt"))
    # Made-up lake rows, one file for each of five years.
    rows = [tuple([f"tt{i}"] + [None] * 13 + [2000 + i % 5]) for i in range(20)]
    sink_partitioned(spark.createDataFrame(rows, LAKE_SCHEMA), lake, "startYear")
    stage_lake_stream(spark, lake, staging, checkpoint, bytes_per_batch=1)
    assert len([f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()]) == 5
    staged = spark.read.schema(LAKE_SCHEMA).parquet(staging)
    assert sorted(map(tuple, staged.collect())) == sorted(rows)
