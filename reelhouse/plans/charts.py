"""Stored chart tables, brought up to date by working through the changed years only.

For every year three summaries of the warehouse rows are kept, each with the number of
rows behind every distinct entry: genres with rating; rating with votes and runtime; and
people's names. Every chart can be merged from them, so the rows of a year are aggregated
once and then again only when that year has changed. A fingerprint of each year tells.

A changed year is marked as open before anything of it is replaced. A run that fails
leaves it open, and the next run does it again, whatever the warehouse holds by then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import english_stopwords
from reelhouse.operators.words import word_collocations, word_frequencies
from reelhouse.plans import dashboard
from reelhouse.plans.lake import Layout
from reelhouse.plans.staging import read_staging, year_fingerprints
from reelhouse.reporting import report
from reelhouse.sources.files import sink_parquet, sink_partitions

SUMMARIES = {
    "ratings": ["genres", "averageRating"],
    "measures": ["averageRating", "numVotes", "runtimeMinutes"],
    "names": ["primaryName"],
}
YEARS = "start_year int, n bigint, sums array<decimal(38,0)>"
OPEN = (-1, ())

# What names an entry of each chart, and its number.
CHART_VALUES = {
    "rating_histogram": (["bin"], "row_count"),
    "credits_by_year": (["start_year"], "row_count"),
    "mean_rating_by_year": (["start_year"], "mean_rating"),
    "rating_box_by_genre": (["genre"], "median"),
    "top_genre_shares": (["genre"], "token_count"),
    "rating_correlations": (["col_a", "col_b"], "r"),
    "name_word_frequencies": (["word"], "word_count"),
}


class ChartTables:
    """The dashboard's chart tables under ``uri``, one Parquet dataset each, with the summaries behind them."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark, self.uri = spark, uri.rstrip("/")

    def years(self) -> dict[int, tuple]:
        """The years that the charts show, each with its row count and fingerprint."""
        try:
            rows = self.spark.read.schema(YEARS).parquet(f"{self.uri}/years").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        return {r["start_year"]: (r["n"], tuple(r["sums"])) for r in rows}

    def update(self, rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
        """Bring all charts up to date with the warehouse rows, which all have a start year.

        Returns start_year, rows_before and rows_after of the changed years, vanished ones
        included. Without changed years nothing is written, also if the stop words differ.
        ``rows_before`` is NULL for a year that an earlier run left unfinished.
        """
        before = self.years()
        now = {r["start_year"]: (r["n"], tuple(r["sums"])) for r in year_fingerprints(rows).collect()}
        changed = sorted(y for y in before.keys() | now.keys() if before.get(y) != now.get(y))
        if changed or not before:
            self._keep_years(before | dict.fromkeys(changed, OPEN))
            fresh = rows.where(F.col("startYear").isin([y for y in changed if y in now]))
            for name, columns in SUMMARIES.items():
                counts = fresh.groupBy("startYear", *columns).agg(F.count("*").alias("weight"))
                sink_partitions(counts, f"{self.uri}/summaries/{name}", "startYear", rebalance=True)
            for name, chart in self._charts(list(now), stop_words).items():
                sink_parquet(chart, f"{self.uri}/{name}")
            self._keep_years(now)
        report("charts: %s years, changed: %s", len(now), changed)
        counts = [(y, None if before.get(y) == OPEN else before.get(y, (0,))[0], now.get(y, (0,))[0]) for y in changed]
        return self.spark.createDataFrame(counts, "start_year int, rows_before bigint, rows_after bigint")

    def _keep_years(self, years: dict[int, tuple]) -> None:
        sink_parquet(self.spark.createDataFrame([(y, n, list(sums)) for y, (n, sums) in years.items()], YEARS).coalesce(1), f"{self.uri}/years")

    def _summary(self, name: str, years: list[int]) -> DataFrame:
        """A summary's entries for ``years``; folders of vanished years are not read."""
        columns = ", ".join(f"{c} string" for c in SUMMARIES[name])
        stored = self.spark.read.schema(f"{columns}, weight bigint, startYear int").parquet(f"{self.uri}/summaries/{name}")
        return stored.where(F.col("startYear").isin(years))

    def _charts(self, years: list[int], stop_words: Sequence[str]) -> dict[str, DataFrame]:
        ratings, measures = self._summary("ratings", years), self._summary("measures", years)
        names = self._summary("names", years).groupBy("primaryName").agg(F.sum("weight").alias("weight"))
        boxes, outliers = dashboard.chart_boxes_and_outliers(ratings, "weight")
        return {
            "rating_histogram": dashboard.chart_rating_histogram(ratings, "weight"),
            "credits_by_year": dashboard.chart_credits_by_year(ratings, "weight"),
            "mean_rating_by_year": dashboard.chart_mean_rating_by_year(ratings, "weight"),
            "rating_box_by_genre": boxes,
            "rating_outliers_by_genre": outliers,
            "top_genre_shares": dashboard.chart_top_genres(ratings, "weight"),
            "rating_correlations": dashboard.chart_correlations(measures, "weight"),
            "votes_rating_points": dashboard.chart_weighted_scatter(measures, "weight"),
            "name_word_frequencies": word_frequencies(names, "primaryName", stop_words, weight="weight"),
            "name_word_collocations": word_collocations(names, "primaryName", english_stopwords(), weight="weight"),
        }

    def read(self, chart: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.uri}/{chart}")

    def values(self) -> DataFrame:
        """The charts that have one number for each entry, in one table: chart, item and value."""
        out = None
        for chart, (keys, value) in CHART_VALUES.items():
            item = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
            part = self.read(chart).select(F.lit(chart).alias("chart"), item.alias("item"), F.col(value).cast("double").alias("value"))
            out = part if out is None else out.unionByName(part)
        return out


def update_deployment_charts(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Update the charts of a standing deployment from all its staged rows; ``root`` holds the table of stop words."""
    return ChartTables(spark, layout.charts).update(read_staging(spark, layout.staging), dashboard.stop_words(spark, root))
