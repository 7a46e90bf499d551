"""The wide credit-grain fact table and the views derived from it.

The fact has one row per credit of a known title, plus one row per title with
no credit, and fifteen string columns. The warehouse holds the fact rows whose
start year parses, with the year as an integer.

``fact_rows`` builds only the joins that the requested columns need: ratings,
crew and people are many-to-one left joins on unique keys, so leaving one out
never changes the number of rows. ``weighted_titles`` goes further for charts
that only read title-level columns: one row per title with ``weight``, the
number of fact rows it stands for, so credits are only counted (combined
map-side) instead of being shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.numbers import parse_int
from reelhouse.operators.joins import expand_to_credits
from reelhouse.sources.dumps import Dumps

TITLE_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle",
    "startYear", "endYear", "runtimeMinutes", "genres",
]
RATING_COLUMNS = ["averageRating", "numVotes"]
CREW_COLUMNS = ["directors", "writers"]
CREDIT_COLUMNS = ["category"]
NAME_COLUMNS = ["primaryName", "primaryProfession"]

# The fact's columns, in stored order.
FACT_COLUMNS = TITLE_COLUMNS + RATING_COLUMNS + CREW_COLUMNS + CREDIT_COLUMNS + NAME_COLUMNS

# The year-partitioned lake and the warehouse: the other fourteen, then the year.
LAKE_COLUMNS = [c for c in FACT_COLUMNS if c != "startYear"] + ["startYear"]

FACT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FACT_COLUMNS])
LAKE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LAKE_COLUMNS[:-1]]
    + [T.StructField("startYear", T.IntegerType(), True)]
)

# Numeric columns of the warehouse, parsed when charts read them.
NUMERIC_COLUMNS = ["startYear", "endYear", "runtimeMinutes", "averageRating", "numVotes"]


def _title_side(d: Dumps, columns: Sequence[str], year_as_int: bool) -> DataFrame:
    cols = set(columns)
    title_cols = [c for c in TITLE_COLUMNS if c in cols or c == "tconst"]
    if year_as_int and "startYear" not in title_cols:
        title_cols.append("startYear")
    titles = d.titles.select(*title_cols)
    if year_as_int:
        titles = titles.withColumn("startYear", parse_int("startYear")).where(F.col("startYear").isNotNull())
    if cols & set(RATING_COLUMNS):
        titles = titles.join(d.ratings.select("tconst", *RATING_COLUMNS), "tconst", "left")
    if cols & set(CREW_COLUMNS):
        titles = titles.join(d.crew.select("tconst", *CREW_COLUMNS), "tconst", "left")
    return titles


def fact_rows(d: Dumps, columns: Sequence[str] = FACT_COLUMNS, year_as_int: bool = False) -> DataFrame:
    """Fact rows with the requested columns, in the order given.

    With ``year_as_int`` only rows whose start year parses are kept and
    ``startYear`` is that integer: the warehouse rows.
    """
    columns = list(columns)
    cols = set(columns)
    need_names = bool(cols & set(NAME_COLUMNS))
    credit_cols = ["tconst"] + (["nconst"] if need_names else []) + [c for c in CREDIT_COLUMNS if c in cols]
    credits = d.principals.select(*credit_cols)
    if need_names:
        credits = credits.join(d.names.select("nconst", *NAME_COLUMNS), "nconst", "left").drop("nconst")
    return expand_to_credits(_title_side(d, columns, year_as_int), credits, d.principals.select("tconst")).select(*columns)


def build_fact(d: Dumps) -> DataFrame:
    """The full fifteen-column fact."""
    return fact_rows(d, FACT_COLUMNS)


def warehouse_rows(d: Dumps, columns: Sequence[str] = LAKE_COLUMNS) -> DataFrame:
    """Fact rows with a parsable start year, ``startYear`` an integer."""
    return fact_rows(d, columns, year_as_int=True)


def to_lake(fact: DataFrame) -> DataFrame:
    """Keep fact rows whose start year parses; the year becomes an integer, last."""
    return (
        fact.withColumn("startYear", parse_int("startYear"))
        .where(F.col("startYear").isNotNull())
        .select(*LAKE_COLUMNS)
    )


def presence_only(d: Dumps, keep: Sequence[str]) -> Dumps:
    """The dumps with every value cut down to whether it is there, except keys and the columns in ``keep``.

    Reports that only count missing values then join and sort flags instead of texts.
    """
    kept = {"tconst", "nconst", *keep}

    def flags(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in kept else F.when(F.col(c).isNotNull(), True).alias(c) for c in df.columns])

    return Dumps(flags(d.titles), flags(d.ratings), flags(d.crew), flags(d.principals), flags(d.names))


def weighted_titles(d: Dumps, columns: Sequence[str], year_as_int: bool = True) -> DataFrame:
    """One row per title with title-level ``columns`` and ``weight``, its number of fact rows.

    Only title, rating and crew columns can be asked for. The weight is the
    title's credit count, or 1 for a title without credits.
    """
    bad = set(columns) - set(TITLE_COLUMNS + RATING_COLUMNS + CREW_COLUMNS)
    if bad:
        raise ValueError(f"not title-level columns: {sorted(bad)}")
    titles = _title_side(d, columns, year_as_int)
    per_title = d.principals.groupBy("tconst").agg(F.count(F.lit(1)).alias("_credits"))
    out = titles.join(per_title, "tconst", "left").withColumn(
        "weight", F.coalesce(F.col("_credits"), F.lit(1)).cast("long")
    )
    return out.select(*columns, "weight")


def credited_people(d: Dumps, year_as_int: bool = True) -> DataFrame:
    """One row per credited person key with ``weight``, the number of warehouse
    rows naming them, and their name. Credits are counted per person before
    names are joined, so a person with very many credits is one row."""
    titles = d.titles.select("tconst", "startYear")
    if year_as_int:
        titles = titles.where(parse_int("startYear").isNotNull())
    credits = d.principals.select("tconst", "nconst").where(F.col("nconst").isNotNull())
    known = credits.join(titles.select("tconst"), "tconst")
    per_person = known.groupBy("nconst").agg(F.count(F.lit(1)).alias("weight"))
    return per_person.join(d.names.select("nconst", "primaryName"), "nconst", "left")


# ---------------------------------------------------------------------------
# The same rows in SQL, for checking the jobs against an independent engine
# (DuckDB, with each dump registered as a view under its table name).
# ---------------------------------------------------------------------------


def sql_number(x: str) -> str:
    """SQL for ``parse_number``: the text as a double when it is a plain decimal number."""
    return (
        rf"(CASE WHEN regexp_matches({x}, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') "
        rf"THEN TRY_CAST(regexp_extract({x}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END)"
    )


def sql_year(x: str) -> str:
    """SQL for ``parse_int``: the text as a 32-bit integer when it is a whole number."""
    return rf"TRY_CAST(regexp_extract({x}, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)"


def sql_clean(table: str, cols: Sequence[str]) -> str:
    """SQL selecting ``cols`` of ``table`` with the missing token as NULL."""
    return "SELECT " + ", ".join(rf"nullif({c}, '\N') AS {c}" for c in cols) + f" FROM {table}"


# Common table expressions: t, r, c, p, n (cleaned dumps), fact and wh (the warehouse rows).
FACT_SQL_CTE = (
    "WITH t AS ("
    + sql_clean("title_basics", TITLE_COLUMNS[:4] + ["isAdult"] + TITLE_COLUMNS[4:])
    + "), r AS ("
    + sql_clean("title_ratings", ["tconst", "averageRating", "numVotes"])
    + "), c AS ("
    + sql_clean("title_crew", ["tconst", "directors", "writers"])
    + "), p AS ("
    + sql_clean("title_principals", ["tconst", "ordering", "nconst", "category"])
    + "), n AS ("
    + sql_clean("name_basics", ["nconst", "primaryName", "primaryProfession"])
    + "), fact AS (SELECT t.tconst, t.titleType, t.primaryTitle, t.originalTitle, t.startYear, t.endYear, "
    "t.runtimeMinutes, t.genres, r.averageRating, r.numVotes, c.directors, c.writers, p.category, "
    "n.primaryName, n.primaryProfession FROM t LEFT JOIN r ON t.tconst = r.tconst "
    "LEFT JOIN c ON t.tconst = c.tconst LEFT JOIN p ON t.tconst = p.tconst LEFT JOIN n ON p.nconst = n.nconst)"
    + ", wh AS (SELECT "
    + ", ".join(LAKE_COLUMNS[:-1])
    + f", {sql_year('startYear')} AS startYear FROM fact WHERE {sql_year('startYear')} IS NOT NULL)"
)

BUILD_FACT_TABLE_SQL = FACT_SQL_CTE + " SELECT * FROM fact"
PARTITION_FACT_BY_YEAR_SQL = FACT_SQL_CTE + " SELECT * FROM wh"
