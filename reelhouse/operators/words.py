"""Word-cloud frequencies over names, computed with Spark aggregations.

Counting follows the usual word-cloud conventions: case variants of a word are
merged and shown in their most frequent spelling, and a plural ending in a
single ``s`` folds into its singular when the singular also occurs. Optionally,
adjacent word pairs that are strong collocations (Dunning's log-likelihood
ratio, 1993) are counted as single terms, and their count is taken off both words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import WORD_PATTERN
from reelhouse.session import materialize


def _weight(weight: str | None) -> Column:
    return F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")


def _raw_words(c: Column) -> Column:
    """Words in order with a trailing 's cut and all-digit words dropped; stop words kept."""
    words = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD_PATTERN), 0)
    words = F.transform(words, lambda w: F.regexp_replace(w, r"(?i)'s$", ""))
    return F.filter(words, lambda w: ~w.rlike(r"^\p{Nd}+$"))


def _stop_array(stopwords: Sequence[str]) -> Column:
    stop = sorted({w.lower() for w in stopwords})
    return F.array(*[F.lit(s) for s in stop]) if stop else F.array().cast("array<string>")


def merge_spellings(spellings: DataFrame, term: str = "word", count: str = "n") -> DataFrame:
    """Fold case variants and simple plurals of ``spellings`` (term, count).

    Returns key (lower-case, singular), the shown spelling and its total count.
    Ties between spellings go to the smallest by code points.
    """
    keyed = spellings.select(F.col(term).alias("_term"), F.col(count).alias("_n"), F.lower(term).alias("key"))
    keys = keyed.select("key").distinct()
    plurals = (
        keys.where(F.col("key").endswith("s") & ~F.col("key").endswith("ss"))
        .withColumn("_sing", F.expr("substring(key, 1, length(key) - 1)"))
        .join(keys.select(F.col("key").alias("_sing")), "_sing", "left_semi")
    )
    mapped = keyed.join(plurals, "key", "left").select(
        F.coalesce("_sing", "key").alias("key"),
        F.when(F.col("_sing").isNotNull(), F.expr("substring(_term, 1, length(_term) - 1)"))
        .otherwise(F.col("_term"))
        .alias("_spelling"),
        "_n",
    )
    per_spelling = mapped.groupBy("key", "_spelling").agg(F.sum("_n").alias("_n"))
    return per_spelling.groupBy("key").agg(
        F.min_by("_spelling", F.struct(-F.col("_n"), F.col("_spelling"))).alias(term),
        F.sum("_n").alias(count),
    )


def plural_keys(spellings: DataFrame, term: str = "word") -> DataFrame:
    """Map from every lower-case key to the key it is counted under (itself, or its singular)."""
    keys = spellings.select(F.lower(term).alias("key")).distinct()
    plurals = (
        keys.where(F.col("key").endswith("s") & ~F.col("key").endswith("ss"))
        .withColumn("_sing", F.expr("substring(key, 1, length(key) - 1)"))
        .join(keys.select(F.col("key").alias("_sing")), "_sing", "left_semi")
    )
    return keys.join(plurals, "key", "left").select("key", F.coalesce("_sing", "key").alias("target"))


def _scaled_top(terms: DataFrame, term: str, count: str, max_words: int) -> DataFrame:
    top = terms.orderBy(F.desc(count), F.asc(term)).limit(max_words)
    # The window spans at most max_words rows.
    return top.withColumn("weight", F.col(count) / F.max(count).over(Window.partitionBy())).orderBy(
        F.desc(count), F.asc(term)
    )


def word_frequencies(
    df: DataFrame,
    col: str,
    stopwords: Sequence[str],
    max_words: int = 200,
    weight: str | None = None,
) -> DataFrame:
    """The ``max_words`` commonest words of ``col``: word, word_count and weight
    (count over the top count). Ties go to the smaller word."""
    stop = _stop_array(stopwords)
    words = df.select(F.explode(_raw_words(F.col(col))).alias("word"), _weight(weight).alias("_w")).where(
        ~F.array_contains(stop, F.lower("word"))
    )
    spellings = materialize(words.groupBy("word").agg(F.sum("_w").alias("n")))
    merged = merge_spellings(spellings).select("word", F.col("n").alias("word_count"))
    return _scaled_top(merged, "word", "word_count", max_words)


def collocation_score(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio: how far two words are from occurring independently.

    The counts of the pair, of each word and of all words give a 2 x 2 table of
    observed counts; the score is twice the sum of observed * ln(observed / expected).
    """
    table = [
        (both, first, second),
        (first - both, first, total - second),
        (second - both, total - first, second),
        (total - first - second + both, total - first, total - second),
    ]
    score = F.lit(0.0)
    for observed, row, column in table:
        expected = row * column / total
        score += F.when((observed > 0) & (expected > 0), observed * F.ln(observed / expected)).otherwise(0.0)
    return 2 * score


def word_collocations(
    df: DataFrame,
    col: str,
    stopwords: Sequence[str],
    threshold: float = 30.0,
    max_words: int = 200,
    weight: str | None = None,
) -> DataFrame:
    """Word-cloud terms where strong collocations count as one term.

    Pairs are adjacent words of one value, neither a stop word. A pair whose
    score exceeds ``threshold`` becomes a term with the pair's count, which is
    taken off both of its words; terms left with no count are dropped. Output:
    term, term_count, is_collocation, score (NULL for single words), weight.
    """
    stop = _stop_array(stopwords)

    def kept(w: Column) -> Column:
        return ~F.array_contains(stop, F.lower(w))

    base = df.select(_raw_words(F.col(col)).alias("_ws"), _weight(weight).alias("_w"))
    n_pairs = F.greatest(F.size("_ws") - 1, F.lit(0))
    pairs = F.filter(
        F.zip_with(F.slice("_ws", 1, n_pairs), F.slice("_ws", 2, n_pairs), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda p: kept(p["a"]) & kept(p["b"]),
    )
    # Single words (kind 1) and adjacent pairs (kind 2) are counted in one pass over the input.
    items = F.concat(
        F.transform(F.filter("_ws", kept), lambda w: F.struct(F.lit(1).alias("kind"), w.alias("term"))),
        F.transform(pairs, lambda p: F.struct(F.lit(2).alias("kind"), F.concat_ws(" ", p["a"], p["b"]).alias("term"))),
    )
    counted = materialize(
        base.select(F.inline(items), "_w").groupBy("kind", F.col("term").alias("word")).agg(F.sum("_w").alias("n"))
    )
    uni_spellings = counted.where(F.col("kind") == 1).select("word", "n")
    pair_spellings = counted.where(F.col("kind") == 2).select("word", "n")
    unigrams = merge_spellings(uni_spellings)  # key, word, n
    to_key = plural_keys(uni_spellings)  # key, target
    total = uni_spellings.agg(F.sum("n")).first()[0] or 0

    bigrams = merge_spellings(pair_spellings).select(
        F.col("word").alias("pair"), F.col("n").alias("c12"),
        F.lower(F.split("word", " ")[0]).alias("k1"), F.lower(F.split("word", " ")[1]).alias("k2"),
    )
    k1 = to_key.select(F.col("key").alias("k1"), F.col("target").alias("t1"))
    k2 = to_key.select(F.col("key").alias("k2"), F.col("target").alias("t2"))
    u1 = unigrams.select(F.col("key").alias("t1"), F.col("n").alias("c1"))
    u2 = unigrams.select(F.col("key").alias("t2"), F.col("n").alias("c2"))
    scored = (
        bigrams.join(k1, "k1").join(k2, "k2").join(u1, "t1").join(u2, "t2")
        .withColumn("score", collocation_score(F.col("c12"), F.col("c1"), F.col("c2"), F.lit(float(total))))
        .where(F.col("score") > threshold)
    )
    taken = scored.select(F.col("t1").alias("key"), "c12").unionByName(scored.select(F.col("t2").alias("key"), "c12"))
    taken = taken.groupBy("key").agg(F.sum("c12").alias("_taken"))
    singles = unigrams.join(taken, "key", "left").select(
        F.col("word").alias("term"),
        (F.col("n") - F.coalesce("_taken", F.lit(0))).alias("term_count"),
        F.lit(False).alias("is_collocation"),
        F.lit(None).cast("double").alias("score"),
    )
    doubles = scored.select(
        F.col("pair").alias("term"), F.col("c12").alias("term_count"), F.lit(True).alias("is_collocation"), "score"
    )
    terms = singles.unionByName(doubles).where(F.col("term_count") > 0)
    return _scaled_top(terms, "term", "term_count", max_words)
