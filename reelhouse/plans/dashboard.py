"""The numbers behind the dashboard: profile, histogram, bars, box plots, shares,
trend, correlations, scatter points and word clouds.

Every chart counts warehouse rows, which are at credit grain. Charts that only
read title-level columns run on one row per title carrying its credit count as
a weight; charts that return individual rows, or read people's names, use the
credit-grain rows or count credits per person first.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_number
from reelhouse.functions.text import english_stopwords, first_token
from reelhouse.operators import aggregates as agg
from reelhouse.operators.cleaning import scatter_points
from reelhouse.operators.weights import expand_weighted_rows
from reelhouse.reporting import report
from reelhouse.session import materialize
from reelhouse.operators.words import word_collocations, word_frequencies
from reelhouse.plans.fact import (
    CREW_COLUMNS,
    FACT_SQL_CTE,
    LAKE_COLUMNS,
    NUMERIC_COLUMNS,
    RATING_COLUMNS,
    TITLE_COLUMNS,
    credited_people,
    presence_only,
    sql_number,
    warehouse_rows,
    weighted_titles,
)
from reelhouse.sources.dumps import Dumps, read_table

# The correlated columns, each with a typical value.
CORRELATED = {"averageRating": 6, "numVotes": 1000, "runtimeMinutes": 60, "startYear": 2000}


def _parsed(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[parse_number(F.col(c).cast("string")).alias(c) if c in cols else F.col(c) for c in df.columns])


def genre_ratings(df: DataFrame) -> DataFrame:
    """Rows with genres and a numeric rating: genre (first listed) and rating."""
    rows = df.where(F.col("genres").isNotNull()).select(
        first_token("genres").alias("genre"), parse_number("averageRating").alias("rating"), *(["weight"] if "weight" in df.columns else [])
    )
    return rows.where(F.col("rating").isNotNull())


# ---------------------------------------------------------------------------
# Chart operators over a warehouse frame (credit grain, or weighted titles)
# ---------------------------------------------------------------------------


def chart_credits_by_year(w: DataFrame, weight: str | None = None) -> DataFrame:
    return agg.count_by_year(w, "startYear", weight=weight)


def chart_mean_rating_by_year(w: DataFrame, weight: str | None = None) -> DataFrame:
    rated = w.withColumn("rating", parse_number("averageRating"))
    return agg.mean_by_year(rated, "startYear", "rating", weight=weight)


def chart_rating_histogram(w: DataFrame, weight: str | None = None, bins: int = 20) -> DataFrame:
    return agg.histogram(w.withColumn("rating", parse_number("averageRating")), "rating", bins, weight=weight)


def chart_rating_box(w: DataFrame, weight: str | None = None) -> DataFrame:
    return agg.box_stats(genre_ratings(w), "genre", "rating", weight=weight)


def chart_top_genres(w: DataFrame, weight: str | None = None, k: int = 8) -> DataFrame:
    return agg.top_token_share(w, "genres", k, out="genre", weight=weight)


def chart_correlations(w: DataFrame, weight: str | None = None) -> DataFrame:
    return agg.correlation_matrix(_parsed(w, list(CORRELATED)), list(CORRELATED), weight, CORRELATED)


def chart_scatter(w: DataFrame) -> DataFrame:
    return scatter_points(w, "numVotes", "averageRating", "num_votes", "average_rating", "log10_votes")


def chart_weighted_scatter(w: DataFrame, weight: str) -> DataFrame:
    """As ``chart_scatter``, from rows that stand for several; points are taken first and repeated after."""
    points = w.select(
        parse_number("numVotes").alias("num_votes"), parse_number("averageRating").alias("average_rating"), weight
    ).dropna(subset=["num_votes", "average_rating"])
    rows = expand_weighted_rows(points, weight)
    return rows.withColumn("log10_votes", F.when(F.col("num_votes") > 0, F.log10("num_votes")))


def chart_boxes_and_outliers(w: DataFrame, weight: str) -> tuple[DataFrame, DataFrame]:
    """Box statistics of rating per genre, and every row beyond the whiskers (genre, rating).

    Both come from one count of rows per genre and rating; only outlying ratings are
    expanded back into rows.
    """
    freq = materialize(agg.value_frequencies(genre_ratings(w), ["genre"], "rating", weight))
    stats = agg.box_stats_from_frequencies(freq, "genre")
    return stats, agg.box_outliers(freq, "genre", "_v", stats, value_out="rating", weight="_n")


# ---------------------------------------------------------------------------
# Jobs over the dumps
# ---------------------------------------------------------------------------


def credits_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows per start year (the bar chart), ascending."""
    w = weighted_titles(Dumps.from_root(spark, root), ["startYear"])
    return chart_credits_by_year(w, "weight")


def mean_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per start year over warehouse rows with a numeric rating (the trend line)."""
    w = weighted_titles(Dumps.from_root(spark, root), ["startYear", "averageRating"])
    return chart_mean_rating_by_year(w, "weight")


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows in 20 equal-width rating bins from the lowest to the highest rating."""
    w = weighted_titles(Dumps.from_root(spark, root), ["averageRating"])
    return chart_rating_histogram(w, "weight")


def rating_box_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of rating per first-listed genre."""
    w = weighted_titles(Dumps.from_root(spark, root), ["genres", "averageRating"])
    return chart_rating_box(w, "weight")


def rating_outliers_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse row whose rating lies beyond its genre's whiskers: genre, rating."""
    w = weighted_titles(Dumps.from_root(spark, root), ["genres", "averageRating"])
    return chart_boxes_and_outliers(w, "weight")[1]


def top_genre_shares(spark: SparkSession, root: str) -> DataFrame:
    """The eight most listed genres over warehouse rows, with their share of those eight."""
    w = weighted_titles(Dumps.from_root(spark, root), ["genres"])
    return chart_top_genres(w, "weight")


def rating_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of rating, votes, runtime and year over complete warehouse rows."""
    w = weighted_titles(Dumps.from_root(spark, root), list(CORRELATED))
    return chart_correlations(w, "weight")


def votes_rating_points(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse row's votes and rating, with log10 of the votes, for the scatter plot.

    Points are taken per title and repeated once per credit, so credits are
    counted rather than joined row by row.
    """
    w = weighted_titles(Dumps.from_root(spark, root), ["numVotes", "averageRating"])
    return chart_weighted_scatter(w, "weight")


def credited_names(d: Dumps) -> DataFrame:
    """Each distinct name of credited people with the number of warehouse rows that show it."""
    return credited_people(d).groupBy("primaryName").agg(F.sum("weight").alias("weight"))


def stop_words(spark: SparkSession, root: str) -> list[str]:
    """The words that word clouds leave out, as the delivered table ``stop_words`` lists them."""
    return [r["word"] for r in read_table(spark, root, "stop_words").where("word is not null").collect()]


def name_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The 200 commonest words in credited people's names, weighted for a word cloud.

    The delivered table ``stop_words`` says which words are left out.
    """
    stop = stop_words(spark, root)
    return word_frequencies(credited_names(Dumps.from_root(spark, root)), "primaryName", stop, 200, weight="weight")


def name_word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Word-cloud terms of credited names where strong adjacent pairs count as one term."""
    people = credited_names(Dumps.from_root(spark, root))
    return word_collocations(people, "primaryName", english_stopwords(), weight="weight")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the five numeric warehouse columns."""
    w = weighted_titles(Dumps.from_root(spark, root), NUMERIC_COLUMNS)
    return agg.describe_numeric(_parsed(w, NUMERIC_COLUMNS), NUMERIC_COLUMNS, weight="weight")


def approx_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """As ``describe_numeric``, with quartiles from Spark's bounded-memory quantile sketch."""
    w = warehouse_rows(Dumps.from_root(spark, root), NUMERIC_COLUMNS)
    return agg.describe_numeric(_parsed(w, NUMERIC_COLUMNS), NUMERIC_COLUMNS, approx=True)


def approx_rating_box_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Rating quartiles per first-listed genre from approximate quantiles."""
    rows = genre_ratings(warehouse_rows(Dumps.from_root(spark, root), ["genres", "averageRating"]))
    q = agg.approx_quantiles(rows, "rating", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["genre"])
    return q.select("genre", F.col("row_count").cast("long"), "q1", "median", "q3")


def _title_and_credit_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
    """The warehouse split in two: one row per title (title, rating and crew
    columns, numbers parsed, weighted by fact rows) and the credit and person
    columns, one row per warehouse row. Of all columns but the
    numeric ones, only whether a value is there is kept."""
    d = presence_only(Dumps.from_root(spark, root), NUMERIC_COLUMNS)
    title_cols = [c for c in LAKE_COLUMNS if c in TITLE_COLUMNS + RATING_COLUMNS + CREW_COLUMNS]
    credit_cols = [c for c in LAKE_COLUMNS if c not in title_cols]
    titles = _parsed(weighted_titles(d, title_cols), NUMERIC_COLUMNS)
    credits = warehouse_rows(d, credit_cols)
    return titles, credits, title_cols, credit_cols


def missing_percent(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of missing values per warehouse column, numbers parsed first.

    Title columns are counted on weighted title rows, credit and person columns
    on warehouse rows that hold nothing else.
    """
    titles, credits, title_cols, credit_cols = _title_and_credit_sides(spark, root)
    return agg.missing_percent(titles, title_cols, weight="weight").unionByName(
        agg.missing_percent(credits, credit_cols)
    )


def dashboard_profile(spark: SparkSession, root: str) -> DataFrame:
    """The home page: type, missing percentage and statistics of every warehouse column.

    Every numeric column is a title column, so statistics and most missing
    shares come from weighted title rows; the credit and person columns add
    their missing shares from warehouse rows that hold nothing else.
    """
    titles, credits, title_cols, credit_cols = _title_and_credit_sides(spark, root)
    report("warehouse: %s rows, %s columns", titles.agg(F.sum("weight")).first()[0] or 0, len(LAKE_COLUMNS))
    for row in Dumps.from_root(spark, root).titles.take(5):
        report("title sample: %s", row)
    missing = agg.missing_percent(titles, title_cols, weight="weight").unionByName(
        agg.missing_percent(credits, credit_cols)
    )
    stats = agg.describe_numeric(titles, NUMERIC_COLUMNS, weight="weight")
    types = spark.createDataFrame(
        [(c, "double" if c in NUMERIC_COLUMNS else "string", i) for i, c in enumerate(LAKE_COLUMNS)],
        "column_name string, data_type string, _pos int",
    )
    out = types.join(missing, "column_name").join(stats, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name", "data_type", "missing_pct", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


# ---------------------------------------------------------------------------
# The same numbers in SQL over the dumps, for checking the jobs (DuckDB dialect).
# ---------------------------------------------------------------------------

_RATING = sql_number("averageRating")
_GENRE_RATINGS = f", g AS (SELECT split_part(genres, ',', 1) AS genre, {_RATING} AS x FROM wh WHERE genres IS NOT NULL AND {_RATING} IS NOT NULL)"
_BOX = (
    _GENRE_RATINGS
    + ", q AS (SELECT genre, count(*)::BIGINT AS row_count, quantile_cont(x, 0.25) AS q1, "
    "quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM g GROUP BY genre)"
    ", box AS (SELECT q.genre, row_count, q1, median, q3, "
    "least(q1, coalesce((SELECT min(x) FROM g WHERE g.genre = q.genre AND x >= q1 - 1.5 * (q3 - q1)), q1)) AS whisker_low, "
    "greatest(q3, coalesce((SELECT max(x) FROM g WHERE g.genre = q.genre AND x <= q3 + 1.5 * (q3 - q1)), q3)) AS whisker_high "
    "FROM q)"
)

CREDITS_BY_YEAR_SQL = FACT_SQL_CTE + " SELECT startYear AS start_year, count(*)::BIGINT AS row_count FROM wh GROUP BY 1 ORDER BY 1"

MEAN_RATING_BY_YEAR_SQL = (
    FACT_SQL_CTE
    + f" SELECT startYear AS start_year, avg(x) AS mean_rating, count(*)::BIGINT AS rated_rows "
    f"FROM (SELECT startYear, {_RATING} AS x FROM wh) WHERE x IS NOT NULL GROUP BY 1 ORDER BY 1"
)

RATING_HISTOGRAM_SQL = (
    FACT_SQL_CTE
    + f", v AS (SELECT {_RATING} AS x FROM wh WHERE {_RATING} IS NOT NULL)"
    ", b AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v)"
    ", e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
    "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b WHERE lo0 IS NOT NULL)"
    ", binned AS (SELECT (SELECT count(*) FROM range(1, 20) r(i) WHERE v.x >= i * ((e.hi - e.lo) / 20) + e.lo) AS bin FROM v, e)"
    " SELECT CAST(k.i AS INTEGER) AS bin, k.i * ((e.hi - e.lo) / 20) + e.lo AS lower, "
    "CASE WHEN k.i = 19 THEN e.hi ELSE (k.i + 1) * ((e.hi - e.lo) / 20) + e.lo END AS upper, "
    "(SELECT count(*) FROM binned WHERE binned.bin = k.i)::BIGINT AS row_count FROM range(20) k(i), e ORDER BY 1"
)

RATING_BOX_BY_GENRE_SQL = FACT_SQL_CTE + _BOX + " SELECT * FROM box ORDER BY genre"

RATING_OUTLIERS_BY_GENRE_SQL = (
    FACT_SQL_CTE + _BOX + " SELECT g.genre, g.x AS rating FROM g JOIN box ON g.genre = box.genre "
    "WHERE g.x < box.whisker_low OR g.x > box.whisker_high"
)

TOP_GENRE_SHARES_SQL = (
    FACT_SQL_CTE
    + ", tok AS (SELECT unnest(string_split(genres, ',')) AS genre FROM wh WHERE genres IS NOT NULL)"
    ", top AS (SELECT genre, count(*)::BIGINT AS token_count FROM tok GROUP BY genre ORDER BY token_count DESC, genre LIMIT 8)"
    " SELECT genre, token_count, 100.0 * token_count / sum(token_count) OVER () AS share_pct FROM top"
)

_CORR_COLS = {
    "averageRating": sql_number("averageRating"),
    "numVotes": sql_number("numVotes"),
    "runtimeMinutes": sql_number("runtimeMinutes"),
    "startYear": "CAST(startYear AS DOUBLE)",
}
RATING_CORRELATIONS_SQL = (
    FACT_SQL_CTE
    + ", v AS (SELECT "
    + ", ".join(f"{expr} AS {name}" for name, expr in _CORR_COLS.items())
    + " FROM wh), cc AS (SELECT * FROM v WHERE "
    + " AND ".join(f"{name} IS NOT NULL" for name in _CORR_COLS)
    + ") "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        f"covar_samp({a}, {b}) / NULLIF(stddev_samp({a}) * stddev_samp({b}), 0) AS r FROM cc"
        for a in _CORR_COLS
        for b in _CORR_COLS
    )
)

VOTES_RATING_POINTS_SQL = (
    FACT_SQL_CTE
    + f", v AS (SELECT {sql_number('numVotes')} AS num_votes, {_RATING} AS average_rating FROM wh)"
    " SELECT num_votes, average_rating, CASE WHEN num_votes > 0 THEN log10(num_votes) END AS log10_votes "
    "FROM v WHERE num_votes IS NOT NULL AND average_rating IS NOT NULL"
)

_NUMERIC_SQL = {c: ("CAST(startYear AS DOUBLE)" if c == "startYear" else sql_number(c)) for c in NUMERIC_COLUMNS}
_DESCRIBE_BODY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
    f"FROM (SELECT {e} AS x FROM wh) WHERE x IS NOT NULL"
    for c, e in _NUMERIC_SQL.items()
)
_MISSING_BODY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, round_even(count_if({_NUMERIC_SQL.get(c, c)} IS NULL)::DOUBLE / count(*) * 10000, 0) "
    f"/ 10000 * 100 AS missing_pct FROM wh"
    for c in LAKE_COLUMNS
)

DESCRIBE_NUMERIC_SQL = FACT_SQL_CTE + " " + _DESCRIBE_BODY
MISSING_PERCENT_SQL = FACT_SQL_CTE + " " + _MISSING_BODY

DASHBOARD_PROFILE_SQL = (
    FACT_SQL_CTE
    + f", m AS ({_MISSING_BODY}), d AS ({_DESCRIBE_BODY})"
    " SELECT m.column_name, CASE WHEN m.column_name IN ("
    + ", ".join(f"'{c}'" for c in NUMERIC_COLUMNS)
    + ") THEN 'double' ELSE 'string' END AS data_type, m.missing_pct, d.count, d.mean, d.std, d.min, d.q25, d.q50, d.q75, d.max"
    " FROM m LEFT JOIN d ON m.column_name = d.column_name"
)
