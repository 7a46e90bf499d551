"""Each job against SQL stating the same result, run by DuckDB over the same tables."""

import pytest

from reelhouse.plans import dashboard, lake, tables

from compare import assert_same_rows, duckdb_rows


def test_fact_without_broadcast(spark, odd_dir):
    """The plan of tables too large to broadcast: the same rows, with credits scanned at most twice."""
    from reelhouse.plans.fact import FACT_COLUMNS, fact_rows
    from reelhouse.sources.dumps import Dumps

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = fact_rows(Dumps.from_root(spark, odd_dir), FACT_COLUMNS)
        plan = fact._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("title_principals.parquet") <= 2 and "Broadcast" not in plan
        assert_same_rows(fact.collect(), duckdb_rows(odd_dir, lake.BUILD_FACT_TABLE_SQL), "fact")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_profile_agrees_with_its_parts(spark, small_dir):
    from compare import normalized

    profile = {r["column_name"]: r for r in dashboard.dashboard_profile(spark, small_dir).collect()}
    missing = duckdb_rows(small_dir, dashboard.MISSING_PERCENT_SQL)
    described = duckdb_rows(small_dir, dashboard.DESCRIBE_NUMERIC_SQL)
    assert normalized([(c, profile[c]["missing_pct"]) for c, _ in missing]) == normalized(missing)
    got = [(c, *[profile[c][k] for k in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")]) for c, *_ in described]
    assert normalized(got) == normalized(described)
    assert [profile[c]["data_type"] for c in ("startYear", "genres")] == ["double", "string"]


def test_counting_laws(spark, odd_dir):
    """Group counts add up to the table they split, and each stage keeps or drops rows as it should."""
    fact_rows = duckdb_rows(odd_dir, lake.FACT_SQL_CTE + " SELECT count(*) FROM fact")[0][0]
    warehouse_rows = duckdb_rows(odd_dir, lake.FACT_SQL_CTE + " SELECT count(*) FROM wh")[0][0]
    assert sum(r["row_count"] for r in lake.title_type_counts(spark, odd_dir).collect()) == fact_rows
    assert sum(r["row_count"] for r in lake.year_text_frequencies(spark, odd_dir).collect()) == fact_rows
    assert sum(r["row_count"] for r in dashboard.credits_by_year(spark, odd_dir).collect()) == warehouse_rows
    assert lake.check_fact_invariants(spark, odd_dir).collect()[0]["holds"] is True
    stages = {r["stage"]: r for r in lake.reconcile_stages(spark, odd_dir).collect()}
    assert stages["published"]["row_count"] == stages["fact"]["row_count"] == fact_rows
    assert stages["partitioned"]["dropped_rows"] == fact_rows - warehouse_rows


def _rank_ok(sorted_values, p, q, slack=0.01):
    """q is a value of the list whose rank lies within slack*n of p*n."""
    n = len(sorted_values)
    ranks = [i for i, v in enumerate(sorted_values) if v == q]
    return bool(ranks) and any(abs(r - p * n) <= slack * n + 1 for r in ranks)


def test_approximate_quantiles_are_close_in_rank(spark, odd_dir):
    described = {r["column_name"]: r for r in dashboard.approx_describe_numeric(spark, odd_dir).collect()}
    exact = {r[0]: r for r in duckdb_rows(odd_dir, dashboard.DESCRIBE_NUMERIC_SQL)}
    for name, expr in dashboard._NUMERIC_SQL.items():
        vals = sorted(v for (v,) in duckdb_rows(odd_dir, lake.FACT_SQL_CTE + f" SELECT {expr} FROM wh WHERE {expr} IS NOT NULL"))
        row = described[name]
        assert (row["count"], row["min"], row["max"]) == (exact[name][1], exact[name][4], exact[name][8])
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(vals, p, row[col]), (name, col)
    boxes = dashboard.approx_rating_box_by_genre(spark, odd_dir).collect()
    by_genre = {}
    for g, x in duckdb_rows(odd_dir, lake.FACT_SQL_CTE + " SELECT genre, x FROM (SELECT split_part(genres, ',', 1) AS genre, "
                            + dashboard._RATING + " AS x FROM wh WHERE genres IS NOT NULL) WHERE x IS NOT NULL"):
        by_genre.setdefault(g, []).append(x)
    for r in boxes:
        vals = sorted(by_genre[r["genre"]])
        assert r["row_count"] == len(vals)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, p, r[col]), (r["genre"], col)
