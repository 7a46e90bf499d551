"""Edge cases of the operators, on small frames built here (all values are made up)."""

import contextlib
import io
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_int, parse_number
from reelhouse.functions.text import explode_tokens, first_token, null_token_to_null, tokenize_words
from reelhouse.operators import aggregates as agg
from reelhouse.operators.joins import expand_to_credits
from reelhouse.operators.ordering import with_positions
from reelhouse.plans import dashboard, lake
from reelhouse.sources.dumps import DUMP_COLUMNS, dump_schema, normalize_nulls
from reelhouse.sources.files import scan_tsv, scan_tsv_gz


def _tsv(text: str) -> str:
    d = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(d, "dump.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_tsv_missing_tokens(spark):
    df = normalize_nulls(scan_tsv(spark, _tsv("a\tb\tc\n\\N\t\t\\Nx\n"), quote=""))
    assert df.collect()[0] == (None, None, "\\Nx")


def test_tsv_quoting_switch(spark):
    path = _tsv('a\tb\tc\n3\t"open\tx\n')
    quoted = tuple(scan_tsv(spark, path).collect()[0])
    assert quoted[0] == "3" and quoted[1].startswith("open\tx") and quoted[2] is None
    assert tuple(scan_tsv(spark, path, quote="").collect()[0]) == ("3", '"open', "x")


def test_tsv_ragged_rows(spark):
    rows = scan_tsv(spark, _tsv("a\tb\tc\n1\t2\n1\t2\t3\t4\n"), quote="").collect()
    assert [tuple(r) for r in rows] == [("1", "2", None), ("1", "2", "3")]


def test_tsv_unicode_round_trip(spark):
    # Made-up names in several scripts.
    names = ["Μαρία Παπαδοπούλου", "Иван Петров", "山田太郎", "José Müller"]
    rows = scan_tsv(spark, _tsv("name\n" + "\n".join(names) + "\n"), quote="").collect()
    assert [r[0] for r in rows] == names


def test_null_token_is_exact(spark):
    df = spark.createDataFrame([("\\N",), (" \\N",), ("\\n",), ("N",), (None,)], "v string")
    out = [r[0] for r in df.select(null_token_to_null("v")).collect()]
    assert out == [None, " \\N", "\\n", "N", None]
    twice = df.select(null_token_to_null(null_token_to_null("v")).alias("v")).collect()
    assert [r[0] for r in twice] == out


def test_year_parsing(spark):
    df = spark.createDataFrame([("1999",), (" 1999 ",), ("1999.0",), ("abc",), (None,), ("????",), ("99999999999",), ("+5",)], "y string")
    assert [r[0] for r in df.select(parse_int("y")).collect()] == [1999, 1999, None, None, None, None, None, 5]


def test_number_parsing(spark):
    vals = ["1e3", ".5", "+5", "1d", "NaN", "1,000", "", " 7 ", "inf", "1."]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    assert [r[0] for r in df.select(parse_number("x")).collect()] == [1000.0, 0.5, 5.0, None, None, None, None, 7.0, None, 1.0]


def test_first_and_explode_tokens(spark):
    df = spark.createDataFrame([("A,,B",), (",A",), ("A",), (None,)], "g string")
    assert [r[0] for r in df.select(first_token("g")).collect()] == ["A", "", "A", None]
    assert [r[0] for r in df.select(explode_tokens("g")).collect()] == ["A", "", "B", "", "A", "A"]


def test_tokenize_words(spark):
    # Made-up names.
    df = spark.createDataFrame([("Anna's Ölund 42 of the D'Arvy",), (None,)], "n string")
    out = [r[0] for r in df.select(tokenize_words("n", ["of", "the"])).collect()]
    assert out == [["Anna", "Ölund", "D'Arvy"], []]


def test_text_order_puts_null_first(spark):
    df = spark.createDataFrame([("2.0",), (None,), ("10.0",), ("1.9",)], "r string")
    out = [r[0] for r in agg.frequency_by_key(df, "r").collect()]
    assert out == [None, "1.9", "10.0", "2.0"]


def test_missing_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None,)] + [("x",)] * 31, "c string")
    assert agg.missing_percent(df).collect()[0]["missing_pct"] == pytest.approx(3.12)


def test_quartiles_and_whiskers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 10)], "g string, v double")
    box = agg.box_stats(df, "g", "v").collect()[0]
    assert (box["q1"], box["median"], box["q3"]) == (1.75, 2.5, 4.75)
    assert (box["whisker_low"], box["whisker_high"]) == (1.0, 4.75)
    out = agg.box_outliers(df, "g", "v", agg.box_stats(df, "g", "v")).collect()
    assert [r["v"] for r in out] == [10.0]
    described = agg.describe_numeric(df, ["v"]).collect()[0]
    assert (described["q25"], described["q50"], described["q75"]) == (1.75, 2.5, 4.75)
    assert described["std"] == pytest.approx(np.std([1, 2, 3, 10], ddof=1))


def test_weighted_quartiles_equal_repeated_rows(spark):
    vals = [(1.0, 3), (2.0, 1), (5.0, 2), (7.5, 4)]
    weighted = spark.createDataFrame([("g", v, w) for v, w in vals], "g string, v double, w long")
    expanded = spark.createDataFrame([("g", v) for v, w in vals for _ in range(w)], "g string, v double")
    a = agg.box_stats(weighted, "g", "v", weight="w").collect()[0]
    b = agg.box_stats(expanded, "g", "v").collect()[0]
    assert a == b
    da = agg.describe_numeric(weighted, ["v"], weight="w").collect()[0]
    db = agg.describe_numeric(expanded, ["v"]).collect()[0]
    for k in ("count", "q25", "q50", "q75", "min", "max"):
        assert da[k] == db[k]
    assert da["mean"] == pytest.approx(db["mean"]) and da["std"] == pytest.approx(db["std"])


def test_histogram_matches_numpy(spark):
    vals = [round(1.0 + 0.1 * i, 1) for i in range(91)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = agg.histogram(df, "x").collect()
    counts, edges = np.histogram(vals, bins=20)
    assert [r["row_count"] for r in got] == list(counts)
    assert [r["lower"] for r in got] == pytest.approx(list(edges[:-1]))


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    got = agg.histogram(df, "x").collect()
    assert got[0]["lower"] == 4.5 and got[-1]["upper"] == 5.5 and sum(r["row_count"] for r in got) == 2
    assert agg.histogram(df.where("x > 10"), "x").count() == 0


def test_correlation_constant_and_incomplete_rows(spark):
    rows = [(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0), (4.0, None, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in agg.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0


def test_top_genres_tie_broken_by_name(spark):
    genres = [f"G{i}" for i in range(10)]
    counts = {g: 10 - i for i, g in enumerate(genres)}
    counts["G8"] = counts["G7"]  # a tie at rank eight
    rows = [(g,) for g, n in counts.items() for _ in range(n)]
    out = agg.top_token_share(spark.createDataFrame(rows, "genres string"), "genres").collect()
    assert [r["genre"] for r in out] == genres[:8]
    assert sum(r["share_pct"] for r in out) == pytest.approx(100.0)


def test_expand_to_credits_keeps_titles_and_repeats(spark):
    titles = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "tconst string")
    credits = spark.createDataFrame(
        [("t1", "p1"), ("t1", "p1"), ("t1", "p2"), ("t9", "p3")], "tconst string, nconst string"
    )
    out = sorted(map(tuple, expand_to_credits(titles, credits).collect()), key=repr)
    assert out == sorted([("t1", "p1"), ("t1", "p1"), ("t1", "p2"), ("t2", None), ("t3", None)], key=repr)


def test_expand_to_credits_keeps_repeated_titles_and_those_without_a_key(spark):
    titles = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "c"), ("t2", "c"), (None, "d")], "tconst string, name string")
    credits = spark.createDataFrame([("t1", "p1"), (None, "p2")], "tconst string, nconst string")
    out = expand_to_credits(titles, credits)
    expected = [("t1", "a", "p1"), ("t1", "b", "p1"), ("t2", "c", None), ("t2", "c", None), (None, "d", None)]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(expected, key=repr)


def test_expand_to_credits_joins_titles_once(spark):
    titles = spark.createDataFrame([("t1", "a")], "tconst string, name string")
    credits = spark.createDataFrame([("t1", "p1")], "tconst string, nconst string")
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        expand_to_credits(titles, credits).explain(mode="extended")
    optimized = printed.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("Join ") == 1


def test_positions_follow_total_order(spark):
    vals = [("b", 2), (None, 1), ("a", 3), ("a", 1)] * 50
    df = spark.createDataFrame(vals, "k string, n int").repartition(7)
    out = with_positions(df, [F.asc_nulls_first("k"), F.asc("n")]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, len(vals) + 1))
    keys = [(r["k"] is not None, r["k"] or "", r["n"]) for r in out]
    assert keys == sorted(keys)


def test_no_python_in_chart_plans(spark, small_dir):
    from reelhouse.plans import dashboard

    for job in (dashboard.rating_box_by_genre, dashboard.describe_numeric, dashboard.name_word_frequencies):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, small_dir).explain()
        plan = out.getvalue()
        assert "Scan" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_nan_free_parsing(spark):
    df = spark.createDataFrame([("NaN",), ("Infinity",), ("-inf",)], "x string")
    assert all(r[0] is None for r in df.select(parse_number("x")).collect())
    assert not any(isinstance(r[0], float) and math.isnan(r[0]) for r in df.select(parse_number("x")).collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_warehouse_read_pushes_columns_and_predicate(spark, small_dir):
    from reelhouse.plans.loading import read_warehouse_columns

    plan = _plan(read_warehouse_columns(spark, small_dir))
    assert "PushedFilters: [IsNotNull(startYear), IsNotNull(averageRating)]" in plan
    assert "ReadSchema: struct<averageRating:string,startYear:int>" in plan


def test_one_year_read_prunes_partitions(spark, small_dir):
    from reelhouse.plans.lake import Layout, read_lake, write_lake
    from reelhouse.sources.dumps import Dumps

    layout = Layout.fresh(spark, "prune")
    write_lake(Dumps.from_root(spark, small_dir), layout.lake)
    plan = _plan(read_lake(spark, layout.lake).where(F.col("startYear") == 2001).select("tconst"))
    assert "PartitionFilters: [isnotnull(startYear" in plan and "(startYear#" in plan
    assert "ReadSchema: struct<tconst:string>" in plan


def test_small_operators(spark):
    from reelhouse.operators.cleaning import cast_and_filter, filter_not_null, project
    from reelhouse.operators.ordering import head, sort_rows, top_k

    df = spark.createDataFrame([("a", " 1999 ", "x"), ("b", "1999.0", None), ("b", "2001", "y")], "k string, y string, z string")
    assert [tuple(r) for r in cast_and_filter(df, "y").select("k", "y").collect()] == [("a", 1999), ("b", 2001)]
    assert filter_not_null(df, ["z", "k"]).count() == 2
    assert project(df, ["z", "k"]).columns == ["z", "k"] and project(df, ["k"]).count() == 3
    assert [r[0] for r in sort_rows(df.select("z"), "z").collect()] == [None, "x", "y"]
    assert [r[0] for r in sort_rows(df.select("z"), "z", ascending=False).collect()] == ["y", "x", None]
    assert [r["k"] for r in head(df, 2, [F.desc("k"), F.asc("y")]).collect()] == ["b", "b"]
    counts = df.groupBy("k").count()
    assert [tuple(r) for r in top_k(counts, "count", 1, ["k"]).collect()] == [("b", 2)]


def test_exact_quantiles_per_group(spark):
    rows = [("g", float(v)) for v in (1, 2, 3, 10)] + [("h", 5.0)]
    q = {r["grp"]: r for r in agg.exact_quantiles(
        spark.createDataFrame(rows, "grp string, v double"), "v", {"p10": 0.1, "p90": 0.9}, ["grp"]
    ).collect()}
    assert q["g"]["p10"] == pytest.approx(np.percentile([1, 2, 3, 10], 10))
    assert q["g"]["p90"] == pytest.approx(np.percentile([1, 2, 3, 10], 90))
    assert (q["h"]["p10"], q["h"]["row_count"]) == (5.0, 1)


def test_parquet_round_trip_and_publish(spark):
    from reelhouse.sources.files import publish_datasets, scan_parquet, sink_parquet

    src, dst = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dst-")
    df = spark.createDataFrame([("é", None), ("b", "\u0002x")], "a string, b string")
    sink_parquet(df, f"{src}/one.parquet")
    sink_parquet(df.limit(1), f"{dst}/one.parquet")
    report = publish_datasets(spark, src, dst, ["one"]).collect()
    assert [tuple(r) for r in report] == [("one", 2)]
    assert sorted(map(tuple, scan_parquet(spark, f"{dst}/one.parquet").collect()), key=repr) == sorted(
        map(tuple, df.collect()), key=repr
    )


def test_expand_weighted_rows(spark):
    from reelhouse.operators.weights import expand_weighted_rows

    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 0), ("d", 25)], "k string, w long")
    out = expand_weighted_rows(df, "w", chunk_rows=4)
    assert out.columns == ["k"]
    assert sorted(r[0] for r in out.collect()) == ["a"] + ["b"] * 3 + ["d"] * 25


def test_tsv_keeps_carriage_returns_and_empty_lines(spark):
    rows = scan_tsv(spark, _tsv("a\tb\n1\tx\ry\n\t\n2\tz\n"), quote="").collect()
    assert [tuple(r) for r in rows] == [("1", "x\ry"), (None, None), ("2", "z")]


@pytest.mark.parametrize("approx", [False, True])
def test_a_column_without_numbers_is_described(spark, approx):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "v double, none double")
    rows = {r["column_name"]: r for r in agg.describe_numeric(df, ["v", "none"], approx=approx).collect()}
    assert (rows["v"]["count"], rows["v"]["mean"]) == (2, 2.0)
    assert tuple(rows["none"])[1:] == (0, None, None, None, None, None, None, None)


def test_compressed_dumps_are_spread_by_size(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="gz-"), "dump")
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    rows.coalesce(1).write.csv(path, sep="\t", header=True, compression="gzip")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        files = os.path.join(tempfile.mkdtemp(prefix="gz-"), "parts")
        scan_tsv_gz(spark, path).write.parquet(files)
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert spark.read.parquet(files).count() == 20_000
    assert len([f for f in os.listdir(files) if f.startswith("part-")]) > spark.sparkContext.defaultParallelism


def _dump_root(spark, **rows):
    """A folder with all dumps; each row gives its first values, the others are NULL."""
    root = tempfile.mkdtemp(prefix="dumps-")
    for name, columns in DUMP_COLUMNS.items():
        filled = [tuple(r) + (None,) * (len(columns) - len(r)) for r in rows.get(name, [])]
        spark.createDataFrame(filled, dump_schema(name)).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job, missing", [(dashboard.missing_percent, pytest.approx(33.33)), (lake.fact_quality_report, 1)])
def test_missing_values_are_counted_without_their_texts(spark, job, missing):
    root = _dump_root(
        spark,
        title_basics=[("t1", "movie", "A", "A", "0", "1990"), ("t2", "movie", None, "B", "0", "1991")],
        title_principals=[("t1", "1", "n1", "actor"), ("t1", "2", "n1", None)],
        name_basics=[("n1", "Ann", None, None, "actor")],
    )
    report = job(spark, root)
    counted = {r[-2]: r[-1] for r in report.collect()}
    assert counted["primaryTitle"] == counted["primaryName"] == missing and counted["tconst"] == 0
    plan = dashboard._title_and_credit_sides(spark, root)
    assert dict(plan[0].dtypes)["primaryTitle"] == dict(plan[1].dtypes)["primaryName"] == "boolean"
