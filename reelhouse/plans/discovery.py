"""Jobs that help to find titles and people: search by misspelt name, best titles, shared work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_int, parse_number
from reelhouse.functions.text import split_tokens
from reelhouse.operators.graphs import shared_group_distances
from reelhouse.operators.matching import edit_distance_join
from reelhouse.plans.fact import sql_clean, sql_number
from reelhouse.session import materialize
from reelhouse.sources.dumps import normalize_nulls, read_table


def comparable(name: str | Column) -> Column:
    """A name in lower case, without outer spaces, runs of spaces as one."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def search_titles_by_name(searches: DataFrame, names: DataFrame, votes: DataFrame, most: int = 2, top: int = 10) -> DataFrame:
    """The ``top`` titles whose nearest name lies within ``most`` edits of each search.

    ``searches`` holds ``search_text``; ``names`` holds ``tconst`` and ``name``, both in
    comparable form; ``votes`` holds ``tconst`` and ``num_votes``. Better known titles come
    first among equally near ones.

    Very many titles can share one name. Of those only the ``top`` best known can be
    among a search's best, as they are all as near, so the others never meet the searches.
    """
    order = [F.col("num_votes").desc_nulls_last(), F.col("tconst")]
    named = names.dropna().distinct().join(votes, "tconst", "left")
    place = F.row_number().over(Window.partitionBy("name").orderBy(*order))
    named = materialize(named.withColumn("place", place).where(F.col("place") <= top).drop("place"))
    near = edit_distance_join(searches, named, "search_text", "name", most)
    found = near.join(named, "name").groupBy("search_text", "tconst", "num_votes").agg(F.min(F.struct("distance", "name")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("search_text").orderBy("best.distance", *order))
    found = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return found.select("search_text", "rank", "tconst", F.col("best.name").alias("matched_name"), "best.distance")


def search_titles(spark: SparkSession, root: str, least_votes: int = 1000) -> DataFrame:
    """Look up the names of well-known titles, each typed without its second character.

    These searches stand in for typing errors. Original and alternative titles are searched too.
    """
    basics, ratings, akas = (normalize_nulls(read_table(spark, root, t)) for t in ("title_basics", "title_ratings", "title_akas"))
    votes = ratings.select("tconst", parse_int("numVotes", "long").alias("num_votes"))
    others = akas.select(F.col("titleId").alias("tconst"), "title").join(basics, "tconst", "left_semi")
    names = basics.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("title")).union(others)
    names = names.select("tconst", comparable("title").alias("name"))
    typed = basics.join(votes.where(F.col("num_votes") >= least_votes), "tconst", "left_semi").select(comparable("primaryTitle").alias("name"))
    typed = typed.select(F.concat(F.substring("name", 1, 1), F.expr("substring(name, 3)")).alias("search_text"))
    return search_titles_by_name(typed, names, votes)


def best_titles_by_genre(spark: SparkSession, root: str, prior_votes: int = 1000, top: int = 25) -> DataFrame:
    """Each genre's best-rated titles, their ratings drawn towards the mean as if by ``prior_votes`` more votes."""
    basics, ratings = (normalize_nulls(read_table(spark, root, t)) for t in ("title_basics", "title_ratings"))
    rated = ratings.select("tconst", parse_number("averageRating").alias("average_rating"), parse_int("numVotes", "long").alias("num_votes"))
    rated = basics.join(rated.where("average_rating is not null and num_votes > 0"), "tconst")
    mean = rated.agg(F.avg("average_rating").alias("mean"))
    score = (F.col("num_votes") * F.col("average_rating") + prior_votes * F.col("mean")) / (F.col("num_votes") + prior_votes)
    scored = rated.join(F.broadcast(mean)).withColumn("score", score)  # the mean is one row
    rows = scored.withColumn("genre", F.explode(F.array_distinct(split_tokens("genres"))))
    place = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("score"), "tconst"))
    rows = rows.withColumn("rank", place).where(F.col("rank") <= top)
    return rows.select("genre", "rank", "tconst", F.col("primaryTitle").alias("primary_title"), "average_rating", "num_votes", "score")


def collaboration_distance(spark: SparkSession, root: str, person: str | None = None) -> DataFrame:
    """How many shared titles separate everyone from ``person``, by default the one with the smallest key."""
    credits = normalize_nulls(read_table(spark, root, "title_principals")).select("nconst", "tconst").where("nconst is not null")
    person = person or credits.agg(F.min("nconst")).first()[0]
    return shared_group_distances(credits, "nconst", "tconst", person or "")


# ---------------------------------------------------------------------------
# The same results in SQL over the dumps, for checking the jobs (DuckDB dialect).
# ---------------------------------------------------------------------------

BEST_TITLES_BY_GENRE_SQL = (
    "WITH b AS (" + sql_clean("title_basics", ["tconst", "primaryTitle", "genres"]) + "), rated AS (SELECT b.*, "
    + sql_number("averageRating") + r" AS r, TRY_CAST(regexp_extract(numVotes, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS v "
    "FROM b JOIN title_ratings USING (tconst)), ok AS (SELECT * FROM rated WHERE r IS NOT NULL AND v > 0), "
    "s AS (SELECT *, (v * r + 1000 * (SELECT avg(r) FROM ok)) / (v + 1000) AS score FROM ok), "
    "g AS (SELECT unnest(list_distinct(string_split(genres, ','))) AS genre, * FROM s WHERE genres IS NOT NULL), "
    "p AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, tconst) AS place FROM g) "
    "SELECT genre, CAST(place AS INTEGER) AS rank, tconst, primaryTitle AS primary_title, r AS average_rating, v AS num_votes, score "
    "FROM p WHERE place <= 25"
)

COLLABORATION_DISTANCE_SQL = (
    r"WITH RECURSIVE c AS (SELECT DISTINCT nconst, tconst FROM title_principals WHERE nconst <> '\N' AND tconst <> '\N'), "
    "hops(nconst, distance) AS (SELECT min(nconst), 0 FROM c UNION SELECT b.nconst, distance + 1 FROM hops "
    "JOIN c a ON a.nconst = hops.nconst JOIN c b ON a.tconst = b.tconst WHERE distance < 12) "
    r"SELECT p.nconst, min(distance) AS distance FROM (SELECT DISTINCT nconst FROM title_principals WHERE nconst <> '\N') p "
    "LEFT JOIN hops ON p.nconst = hops.nconst GROUP BY p.nconst"
)
