"""Joins of the catalogue: left equi-joins from titles and credits to their dimensions.

Credits are the large side and are skewed: one person can hold a large share of
all credits, one title can be linked from everywhere, and many credits may carry
no person key. Credits are therefore always the left side of a left or inner join,
where adaptive execution can split a large key over several tasks. Small
dimensions are broadcast by Spark's own size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles with their rating and vote count; unrated titles keep NULLs."""
    return titles.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")


def join_crew(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Titles with their directors and writers key lists, unsplit; NULL without a crew row."""
    return titles.join(crew.select("tconst", "directors", "writers"), "tconst", "left")


def titles_without_credits(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Titles that no credit names. Credit keys are made distinct first, so a
    title with very many credits sends one row per partition to the shuffle."""
    return titles.join(credits.select("tconst").distinct(), "tconst", "left_anti")


def expand_to_credits(titles: DataFrame, credits: DataFrame, credit_keys: DataFrame | None = None) -> DataFrame:
    """One row per credit of a known title plus one row per title without credits.

    The same rows as ``titles LEFT JOIN credits`` on ``tconst``, with credit
    columns NULL on the rows of titles without credits. ``credit_keys`` (the
    credits' ``tconst`` alone, before any join) saves recomputing ``credits``
    where only keys are needed.

    Titles without credits are found by key and get an empty credit, so the wide
    titles are shuffled for one join only.
    """
    keys = credit_keys if credit_keys is not None else credits.select("tconst")
    credit_cols = [c for c in credits.columns if c != "tconst"]
    missing = [F.lit(None).cast(credits.schema[c].dataType).alias(c) for c in credit_cols]
    # Spark leaves out the joins behind ``titles`` where only distinct keys are asked for.
    known = titles.select("tconst").distinct().withColumn("_credited", F.lit(False))
    marked = known.unionByName(keys.select("tconst", F.lit(True).alias("_credited")))
    lonely = marked.groupBy("tconst").agg(F.max("_credited").alias("_credited")).where(~F.col("_credited"))
    entries = credits.select("tconst", *credit_cols).unionByName(lonely.select("tconst", *missing))
    matched = entries.join(titles, "tconst").select(*titles.columns, *credit_cols)
    # No join finds a title without a key.
    return matched.unionByName(titles.where(F.col("tconst").isNull()).select(*titles.columns, *missing))


def join_principals(titles: DataFrame, principals: DataFrame) -> DataFrame:
    """Titles expanded to credit grain: tconst, nconst, category."""
    return expand_to_credits(titles.select("tconst"), principals.select("tconst", "nconst", "category"))


def join_names(credits: DataFrame, names: DataFrame) -> DataFrame:
    """Credits with the person's name and professions; unknown or NULL keys give NULLs."""
    people = names.select("nconst", "primaryName", "primaryProfession")
    return credits.join(people, "nconst", "left").select(*credits.columns, "primaryName", "primaryProfession")
