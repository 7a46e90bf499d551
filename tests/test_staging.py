"""Staging runs, the ledger, the staging tree and warehouse loads, on a small lake built here."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.fact import LAKE_COLUMNS, LAKE_SCHEMA
from reelhouse.plans.loading import FACT_TABLE, new_warehouse
from reelhouse.sources.files import scan_parquet_tree, sink_partitioned


def _rows(spark, year: int, n: int, tag: str = "a"):
    # Made-up titles: one row per credit of an invented title.
    data = [tuple([f"tt{year}{i:03d}{tag}"] + [None] * 13 + [year]) for i in range(n)]
    return spark.createDataFrame(data, LAKE_SCHEMA)


@pytest.fixture()
def lake(spark):
    base = tempfile.mkdtemp(prefix="lake-")
    uri = os.path.join(base, "lake")
    df = _rows(spark, 2001, 3).unionByName(_rows(spark, 2002, 2)).unionByName(_rows(spark, 2003, 4))
    sink_partitioned(df, uri, "startYear")
    return base, uri


def test_staging_tree_reads_any_depth_and_skips_bad_files(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    _rows(spark, 2001, 3).write.partitionBy("startYear").parquet(os.path.join(root, "a"))
    _rows(spark, 2002, 2).drop("startYear").withColumn("extra", F.lit(1)).write.parquet(
        os.path.join(root, "b", "startYear=2002", "deeper")
    )
    with open(os.path.join(root, "bad.parquet"), "wb") as fh:
        fh.write(b"not parquet")  # deliberately corrupt, made up for this test
    with open(os.path.join(root, "notes.json"), "w") as fh:
        fh.write("{}\n")
    rows = scan_parquet_tree(spark, root, LAKE_SCHEMA, by="startYear")
    assert rows.columns == LAKE_COLUMNS
    assert {r[0]: r[1] for r in rows.groupBy("startYear").count().collect()} == {2001: 3, 2002: 2}
    assert scan_parquet_tree(spark, os.path.join(root, "none"), LAKE_SCHEMA, by="startYear").count() == 0


def test_staging_tree_reads_every_kind_of_year(spark, tmp_path, capsys):
    """Years stored as text, as numbers or not at all; only a corrupt file is left out, and reported."""
    rows = spark.range(3).selectExpr("concat('tt', id) tconst")
    rows.selectExpr("*", "'2001' startYear").write.parquet(f"{tmp_path}/a")
    rows.selectExpr("*", "2002 startYear").write.parquet(f"{tmp_path}/b")
    rows.write.parquet(f"{tmp_path}/startYear=2003")
    (tmp_path / "broken.parquet").write_bytes(b"deliberately corrupt, made up for this test")
    found = scan_parquet_tree(spark, str(tmp_path), LAKE_SCHEMA, by="startYear").groupBy("startYear").count().collect()
    assert sorted(map(tuple, found)) == [(2001, 3), (2002, 3), (2003, 3)]
    assert capsys.readouterr().out.count("skipped") == 1


def test_a_failed_load_keeps_the_old_table(spark, tmp_path):
    from reelhouse.plans.loading import new_warehouse

    wh = new_warehouse(spark, str(tmp_path / "wh"))
    wh.load(spark.range(3), "t")
    with pytest.raises(Exception, match="made up"):
        wh.load(spark.range(5).selectExpr("if(id = 4, raise_error('made up'), id) id"), "t")
    assert wh.read("t").count() == 3 and wh.tables() == ["t"]
    assert wh.load(spark.range(4), "t") and wh.read("t").count() == 4
