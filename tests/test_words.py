"""Word-cloud counts against a plain-Python count of the same rules."""

from collections import Counter, defaultdict

import pytest
import regex

from reelhouse.functions.text import english_stopwords
from reelhouse.operators.words import collocation_score, word_collocations, word_frequencies
from reelhouse.plans import dashboard
from reelhouse.plans.fact import FACT_SQL_CTE

from compare import duckdb_rows

WORD = regex.compile(r"[\p{L}\p{N}_][\p{L}\p{N}_']*")
DIGITS = regex.compile(r"^\p{Nd}+$")


def python_words(names, stopwords, max_words=200):
    stop = {w.lower() for w in stopwords}
    spellings = Counter()
    for name in names:
        if name is None:
            continue
        for w in WORD.findall(name):
            if w.lower().endswith("'s"):
                w = w[:-2]
            if DIGITS.match(w) or w.lower() in stop:
                continue
            spellings[w] += 1
    by_key = defaultdict(Counter)
    for w, n in spellings.items():
        by_key[w.lower()][w] += n
    for key in list(by_key):
        if key.endswith("s") and not key.endswith("ss") and key[:-1] in by_key:
            for w, n in by_key.pop(key).items():
                by_key[key[:-1]][w[:-1]] += n
    merged = []
    for cases in by_key.values():
        best = min(cases.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        merged.append((best, sum(cases.values())))
    merged.sort(key=lambda kv: (-kv[1], kv[0]))
    top = merged[:max_words]
    return [(w, n, n / top[0][1]) for w, n in top]


def test_word_frequencies_on_names(spark, odd_dir):
    names = spark.read.parquet(f"{odd_dir}/name_basics.parquet").select("primaryName")
    stop = english_stopwords()
    got = [tuple(r) for r in word_frequencies(names, "primaryName", stop).collect()]
    want = python_words([r[0] for r in names.collect()], stop)
    assert got == want


def test_plurals_and_cases_merge(spark):
    # Made-up names exercising case variants, plurals and possessives.
    names = ["Ann Smiths", "ann smith", "ANN Smith's", "Bess Ross", "Bess Ros", "Kid 007", "the Kids"]
    df = spark.createDataFrame([(n,) for n in names], "primaryName string")
    stop = ["the"]
    got = [tuple(r) for r in word_frequencies(df, "primaryName", stop).collect()]
    assert got == python_words(names, stop)


def test_name_word_frequencies_job(spark, small_dir):
    names = [r[0] for r in duckdb_rows(small_dir, FACT_SQL_CTE + " SELECT primaryName FROM wh")]
    got = [tuple(r) for r in dashboard.name_word_frequencies(spark, small_dir).collect()]
    stop = [r["word"] for r in spark.read.parquet(f"{small_dir}/stop_words.parquet").collect()]
    assert got == python_words(names, stop) and "don" not in stop


def test_collocations_count_pairs_once(spark):
    # Made-up names: one pair that always occurs together, among other words.
    names = ["Mara Quist"] * 40 + [f"Name{i} Other{i}" for i in range(60)] + ["Mara Lind"]
    df = spark.createDataFrame([(n,) for n in names], "primaryName string")
    terms = {r["term"]: r for r in word_collocations(df, "primaryName", [], threshold=30).collect()}
    assert terms["Mara Quist"]["is_collocation"] and terms["Mara Quist"]["term_count"] == 40
    assert terms["Mara"]["term_count"] == 1 and "Quist" not in terms


def test_collocation_score_by_hand(spark):
    """Observed 10, 10, 20, 60 against expected 6, 14, 24, 56; independent words score nothing."""
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(10, 20, 30, 100), (6, 20, 30, 100), (2, 2, 2, 2)], "both long, first long, second long, total long")
    got = [r[0] for r in rows.select(collocation_score(*map(F.col, rows.columns))).collect()]
    assert got[0] == pytest.approx(4.4734, abs=1e-3) and got[1] == pytest.approx(0, abs=1e-9) and got[2] == 0


def test_tokenize_names_job(spark, odd_dir):
    from reelhouse.plans.tables import tokenize_names

    stop = {w.lower() for w in english_stopwords()}
    names = duckdb_rows(odd_dir, "SELECT nconst, nullif(primaryName, '\\N') FROM name_basics")

    def words(name):
        out = []
        for w in WORD.findall(name or ""):
            if w.lower().endswith("'s"):
                w = w[:-2]
            if not DIGITS.match(w) and w.lower() not in stop:
                out.append(w)
        return out

    want = sorted((k, tuple(words(n))) for k, n in names)
    got = sorted((r["nconst"], tuple(r["words"])) for r in tokenize_names(spark, odd_dir).collect())
    assert got == want
