"""Stored charts updated year by year against charts computed from all rows."""

import os
import tempfile

import pytest
from reelhouse.plans import charts as module
from reelhouse.plans import dashboard, loading
from reelhouse.plans.fact import LAKE_SCHEMA

CHARTS = [*module.CHART_VALUES, "rating_outliers_by_genre", "votes_rating_points", "name_word_collocations"]


def _files(folder: str) -> dict[str, int]:
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(folder) for f in files}


def test_dashboard_charts_read_counted_rows(spark, monkeypatch):
    """Credits alike in what the charts show reach them as one row; the stored charts still count each (values made up)."""
    work = tempfile.mkdtemp(prefix="dashboard-")
    row = {"tconst": "t1", "genres": "Drama", "averageRating": "7.0", "numVotes": "9", "runtimeMinutes": "x", "primaryName": "Ann Lee", "startYear": 1990}
    rows = spark.createDataFrame([tuple(row.get(c) for c in LAKE_SCHEMA.names)] * 5, LAKE_SCHEMA)
    wh = loading.new_warehouse(spark, f"{work}/warehouse")
    wh.load(rows, loading.FACT_TABLE)
    seen, chart = [], loading.CHARTS["credits_by_year"]
    monkeypatch.setitem(loading.CHARTS, "credits_by_year", lambda w, *weight: (seen.append(w.count()), chart(w, *weight))[1])
    written = {r["chart"]: r["row_count"] for r in loading.refresh_dashboard_tables(spark, wh, f"{work}/charts").collect()}
    assert seen == [1]
    assert written["votes_rating_points"] == 5 and written["profile"] == len(LAKE_SCHEMA)
    assert spark.read.parquet(f"{work}/charts/credits_by_year").first()["row_count"] == 5
    profile = {r["column_name"]: r for r in spark.read.parquet(f"{work}/charts/profile").collect()}
    assert profile["averageRating"]["count"] == 5 and profile["runtimeMinutes"]["missing_pct"] == profile["category"]["missing_pct"] == 100
