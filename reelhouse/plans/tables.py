"""Jobs over single dumps or one join: cleaning, parsing, lists, joins and small reports.

Each job takes the session and the root folder holding the dump tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_int, parse_number
from reelhouse.functions.text import NULL_TOKEN, english_stopwords, first_token, split_tokens, tokenize_words
from reelhouse.operators import aggregates as agg
from reelhouse.operators import joins
from reelhouse.operators.cleaning import coerce_numeric, complete_cases as keep_complete
from reelhouse.operators.ordering import head, top_k, with_positions
from reelhouse.operators.sets import union_by_name
from reelhouse.plans.fact import sql_clean, sql_number, sql_year
from reelhouse.sources.dumps import DUMP_COLUMNS, DUMP_TABLES, LEDGER_TABLE, Dumps, normalize_nulls, read_table


def _clean(spark: SparkSession, root: str, name: str) -> DataFrame:
    return normalize_nulls(read_table(spark, root, name))


def normalize_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """title_basics with the missing token turned into NULL in every column; nothing else changes."""
    return _clean(spark, root, "title_basics")


def cast_year_filter(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose start year parses as a 32-bit integer: tconst, start_year."""
    t = read_table(spark, root, "title_basics")
    return t.select("tconst", parse_int("startYear").alias("start_year")).where(F.col("start_year").isNotNull())


def coerce_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Titles with start year, end year and runtime parsed as doubles (junk gives NULL).

    Rating columns are requested too; title_basics lacks them, so they are skipped.
    """
    t = read_table(spark, root, "title_basics")
    wanted = ["startYear", "endYear", "runtimeMinutes", "averageRating", "numVotes"]
    parsed = coerce_numeric(
        t, wanted, rename={"startYear": "start_year", "endYear": "end_year", "runtimeMinutes": "runtime_minutes"}
    )
    return parsed.select("tconst", "start_year", "end_year", "runtime_minutes")


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Titles where both start year and runtime are numbers: tconst, start_year, runtime_minutes."""
    t = read_table(spark, root, "title_basics")
    parsed = t.select(
        "tconst",
        parse_number("startYear").alias("start_year"),
        parse_number("runtimeMinutes").alias("runtime_minutes"),
    )
    return keep_complete(parsed, ["start_year", "runtime_minutes"])


def first_genre(spark: SparkSession, root: str) -> DataFrame:
    """Each title's first listed genre (untrimmed); NULL when genres are missing."""
    t = _clean(spark, root, "title_basics")
    return t.select("tconst", first_token("genres").alias("first_genre"))


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per title and comma-separated genre token; empty tokens kept."""
    t = _clean(spark, root, "title_basics")
    return t.select("tconst", F.explode(split_tokens("genres")).alias("genre"))


def join_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every title with its rating and vote count, NULL when unrated."""
    d = Dumps.from_root(spark, root)
    titles = d.titles.select("tconst", "titleType", "startYear")
    return joins.join_ratings(titles, d.ratings)


def join_crew(spark: SparkSession, root: str) -> DataFrame:
    """Every title with its directors and writers key lists as stored."""
    d = Dumps.from_root(spark, root)
    return joins.join_crew(d.titles.select("tconst"), d.crew)


def join_principals(spark: SparkSession, root: str) -> DataFrame:
    """One row per credit of a known title, plus one for each title without credits."""
    d = Dumps.from_root(spark, root)
    return joins.join_principals(d.titles, d.principals)


def join_names(spark: SparkSession, root: str) -> DataFrame:
    """Every credit with the person's name and professions (NULL when unknown)."""
    d = Dumps.from_root(spark, root)
    credits = d.principals.select("tconst", "ordering", "nconst")
    return joins.join_names(credits, d.names)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every dump table and the staging ledger."""
    names = DUMP_TABLES + [LEDGER_TABLE]
    return union_by_name([agg.table_shape(read_table(spark, root, n), n) for n in names])


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (NULL or the missing token) per column of the seven dumps."""
    parts = [agg.null_counts(read_table(spark, root, n), n, extra_null=NULL_TOKEN) for n in DUMP_TABLES]
    return union_by_name(parts)


def sort_ratings_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Ratings ordered by their text (NULL first, then code points), numbered from 1."""
    r = _clean(spark, root, "title_ratings")
    order = [F.asc_nulls_first("averageRating"), F.asc_nulls_first("tconst"), F.asc_nulls_first("numVotes")]
    return with_positions(r, order).select("tconst", "averageRating", "position")


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` titles; the scan stops as soon as it has them."""
    return head(read_table(spark, root, "title_basics"), n)


def top_credited_people(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` people with most credits, ties by key, with their names."""
    d = Dumps.from_root(spark, root)
    counts = (
        d.principals.where(F.col("nconst").isNotNull())
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("credit_count"))
    )
    top = top_k(counts, "credit_count", k, ["nconst"])
    # At most k keys: the broadcast is bounded.
    names = d.names.select("nconst", "primaryName").join(F.broadcast(top.select("nconst")), "nconst", "left_semi")
    return (
        top.join(names, "nconst", "left")
        .select("nconst", "primaryName", "credit_count")
        .orderBy(F.desc("credit_count"), "nconst")
    )


def title_level_mean_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per start year counting each rated title once."""
    d = Dumps.from_root(spark, root)
    titles = d.titles.select("tconst", parse_int("startYear").alias("year"))
    rated = titles.join(d.ratings.select("tconst", parse_number("averageRating").alias("rating")), "tconst")
    return agg.mean_by_year(rated, "year", "rating", count_name="rated_titles")


def tokenize_names(spark: SparkSession, root: str) -> DataFrame:
    """Each person's name split into words (stop words and numbers dropped, case kept)."""
    n = _clean(spark, root, "name_basics")
    return n.select("nconst", tokenize_words("primaryName", english_stopwords()).alias("words"))


# ---------------------------------------------------------------------------
# The same results in SQL over the dumps, for checking the jobs (DuckDB dialect).
# ---------------------------------------------------------------------------

_TITLES = sql_clean("title_basics", DUMP_COLUMNS["title_basics"])

NORMALIZE_NULL_TOKENS_SQL = _TITLES

CAST_YEAR_FILTER_SQL = (
    f"SELECT tconst, {sql_year('startYear')} AS start_year FROM title_basics WHERE {sql_year('startYear')} IS NOT NULL"
)

COERCE_NUMERIC_COLUMNS_SQL = (
    f"SELECT tconst, {sql_number('startYear')} AS start_year, {sql_number('endYear')} AS end_year, "
    f"{sql_number('runtimeMinutes')} AS runtime_minutes FROM title_basics"
)

COMPLETE_CASES_SQL = (
    f"SELECT * FROM (SELECT tconst, {sql_number('startYear')} AS start_year, "
    f"{sql_number('runtimeMinutes')} AS runtime_minutes FROM title_basics) "
    "WHERE start_year IS NOT NULL AND runtime_minutes IS NOT NULL"
)

FIRST_GENRE_SQL = f"SELECT tconst, split_part(genres, ',', 1) AS first_genre FROM ({_TITLES})"

EXPLODE_GENRES_SQL = f"SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM ({_TITLES}) WHERE genres IS NOT NULL"

JOIN_RATINGS_SQL = (
    f"SELECT t.tconst, t.titleType, t.startYear, r.averageRating, r.numVotes FROM ({_TITLES}) t "
    f"LEFT JOIN ({sql_clean('title_ratings', DUMP_COLUMNS['title_ratings'])}) r ON t.tconst = r.tconst"
)

JOIN_CREW_SQL = (
    f"SELECT t.tconst, c.directors, c.writers FROM ({_TITLES}) t "
    f"LEFT JOIN ({sql_clean('title_crew', DUMP_COLUMNS['title_crew'])}) c ON t.tconst = c.tconst"
)

JOIN_PRINCIPALS_SQL = (
    f"SELECT t.tconst, p.nconst, p.category FROM ({_TITLES}) t "
    f"LEFT JOIN ({sql_clean('title_principals', DUMP_COLUMNS['title_principals'])}) p ON t.tconst = p.tconst"
)

JOIN_NAMES_SQL = (
    f"SELECT p.tconst, p.ordering, p.nconst, n.primaryName, n.primaryProfession "
    f"FROM ({sql_clean('title_principals', DUMP_COLUMNS['title_principals'])}) p "
    f"LEFT JOIN ({sql_clean('name_basics', DUMP_COLUMNS['name_basics'])}) n ON p.nconst = n.nconst"
)

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count, CAST({len(cols)} AS INTEGER) AS column_count FROM {n}"
    for n, cols in list(DUMP_COLUMNS.items()) + [(LEDGER_TABLE, ["year", "recorded_at"])]
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    rf"SELECT '{n}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL OR {c} = '\N')::BIGINT AS null_count FROM {n}"
    for n, cols in DUMP_COLUMNS.items()
    for c in cols
)

SORT_RATINGS_AS_TEXT_SQL = (
    "SELECT tconst, averageRating, (row_number() OVER (ORDER BY averageRating ASC NULLS FIRST, "
    "tconst ASC NULLS FIRST, numVotes ASC NULLS FIRST))::BIGINT AS position "
    f"FROM ({sql_clean('title_ratings', DUMP_COLUMNS['title_ratings'])})"
)

TOP_CREDITED_PEOPLE_SQL = (
    f"WITH p AS ({sql_clean('title_principals', ['nconst'])}), n AS ({sql_clean('name_basics', ['nconst', 'primaryName'])}), "
    "top AS (SELECT nconst, count(*)::BIGINT AS credit_count FROM p WHERE nconst IS NOT NULL GROUP BY nconst "
    "ORDER BY credit_count DESC, nconst LIMIT 10) "
    "SELECT top.nconst, n.primaryName, top.credit_count FROM top LEFT JOIN n ON top.nconst = n.nconst"
)

TITLE_LEVEL_MEAN_RATING_BY_YEAR_SQL = (
    f"SELECT y AS start_year, avg(x) AS mean_rating, count(*)::BIGINT AS rated_titles FROM ("
    f"SELECT {sql_year('t.startYear')} AS y, {sql_number('r.averageRating')} AS x FROM title_basics t "
    "JOIN title_ratings r ON t.tconst = r.tconst) WHERE y IS NOT NULL AND x IS NOT NULL GROUP BY y ORDER BY y"
)
