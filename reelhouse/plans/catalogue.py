"""The title catalogue: one typed row per title, gathered from all seven dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_int, parse_number
from reelhouse.functions.text import split_tokens
from reelhouse.plans.fact import sql_clean, sql_number, sql_year
from reelhouse.session import new_work_dir
from reelhouse.sources.dumps import DUMP_COLUMNS, DUMP_TABLES, normalize_nulls, read_table
from reelhouse.sources.files import sink_parquet

# Sorts credits without a readable position after all others.
NO_POSITION = 2**31


def title_people(crew: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Names of each title's directors, in listed order, and of its credited people, by first credit.

    Repeated credits of one person are combined before names are joined, and both
    lists share one join with the people. People without a name are left out.
    """
    directors = crew.select("tconst", F.posexplode(split_tokens("directors")).alias("place", "nconst"))
    credited = principals.groupBy("tconst", "nconst").agg(F.coalesce(F.min(parse_int("ordering")), F.lit(NO_POSITION)).alias("place"))
    listed = directors.withColumn("role", F.lit("director")).unionByName(credited.withColumn("role", F.lit("credited")))
    named = listed.join(names.where("primaryName is not null").select("nconst", "primaryName"), "nconst")

    def people(role: str):
        entries = F.collect_list(F.when(F.col("role") == role, F.struct("place", "nconst", "primaryName")))
        return F.transform(F.array_sort(entries), lambda p: p["primaryName"])

    return named.groupBy("tconst").agg(people("director").alias("directors"), people("credited").alias("credited"))


def title_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One row per title with its numbers parsed and its genres, people and other titles as lists, never NULL."""
    basics, ratings, crew, principals, names, episodes, akas = (normalize_nulls(read_table(spark, root, t)) for t in DUMP_TABLES)
    other_titles = akas.groupBy(F.col("titleId").alias("tconst")).agg(F.array_sort(F.collect_set("title")).alias("also_known_as"))
    joined = (
        basics.join(ratings, "tconst", "left")
        .join(title_people(crew, principals, names), "tconst", "left")
        .join(other_titles, "tconst", "left")
        .join(episodes.select("tconst", "parentTconst"), "tconst", "left")
    )

    def filled(values):
        return F.coalesce(values, F.array().cast("array<string>"))

    return joined.select(
        "tconst",
        F.col("titleType").alias("title_type"),
        F.col("primaryTitle").alias("primary_title"),
        parse_int("startYear").alias("start_year"),
        parse_int("runtimeMinutes").alias("runtime_minutes"),
        parse_int("numVotes").alias("num_votes"),
        parse_number("averageRating").alias("average_rating"),
        filled(split_tokens("genres")).alias("genres"),
        *(filled(F.col(c)).alias(c) for c in ("directors", "credited", "also_known_as")),
        F.col("parentTconst").alias("series_tconst"),
    )


def build_title_catalogue(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    """Write the catalogue as one dataset, replacing the old one at ``uri``, and read it back."""
    uri = uri or f"{new_work_dir(spark, 'catalogue')}/titles.parquet"
    sink_parquet(title_catalogue(spark, root), uri)
    return spark.read.parquet(uri)


# The same result in SQL over the dumps, for checking the job (DuckDB dialect).
BUILD_TITLE_CATALOGUE_SQL = (
    "WITH "
    + ", ".join(f"{view} AS ({sql_clean(t, DUMP_COLUMNS[t])})" for view, t in zip("brcpnea", DUMP_TABLES))
    + ", d AS (SELECT tconst, unnest(string_split(directors, ',')) AS nconst, "
    "generate_subscripts(string_split(directors, ','), 1) AS i FROM c WHERE directors IS NOT NULL)"
    ", dn AS (SELECT d.tconst, list(n.primaryName ORDER BY i) AS names FROM d JOIN n ON d.nconst = n.nconst "
    "WHERE n.primaryName IS NOT NULL GROUP BY 1)"
    f", q AS (SELECT tconst, nconst, min({sql_year('ordering')}) AS i FROM p GROUP BY 1, 2)"
    ", qn AS (SELECT q.tconst, list(n.primaryName ORDER BY i NULLS LAST, q.nconst) AS names FROM q JOIN n ON q.nconst = n.nconst "
    "WHERE n.primaryName IS NOT NULL GROUP BY 1)"
    ", o AS (SELECT titleId, list(DISTINCT title ORDER BY title) AS titles FROM a WHERE title IS NOT NULL GROUP BY 1)"
    f" SELECT b.tconst, titleType AS title_type, primaryTitle AS primary_title, {sql_year('startYear')} AS start_year, "
    f"{sql_year('runtimeMinutes')} AS runtime_minutes, {sql_year('numVotes')} AS num_votes, {sql_number('averageRating')} AS average_rating, "
    "coalesce(string_split(genres, ','), []) AS genres, coalesce(dn.names, []) AS directors, coalesce(qn.names, []) AS credited, "
    "coalesce(o.titles, []) AS also_known_as, e.parentTconst AS series_tconst "
    "FROM b LEFT JOIN r ON b.tconst = r.tconst LEFT JOIN dn ON b.tconst = dn.tconst LEFT JOIN qn ON b.tconst = qn.tconst "
    "LEFT JOIN o ON b.tconst = o.titleId LEFT JOIN e ON b.tconst = e.tconst"
)
