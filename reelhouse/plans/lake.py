"""Jobs that build, publish and partition the fact, and report on each stage.

Jobs that write take their output folders from ``Layout``; the ``(spark,
root)`` forms place a fresh layout under the session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_int
from reelhouse.operators import aggregates as agg
from reelhouse.operators.joins import titles_without_credits
from reelhouse.operators.reports import log_quality_report, quality_report, reconcile_stages as reconcile
from reelhouse.plans.fact import (
    BUILD_FACT_TABLE_SQL,
    CREDIT_COLUMNS,
    CREW_COLUMNS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FACT_SQL_CTE,
    LAKE_SCHEMA,
    NAME_COLUMNS,
    PARTITION_FACT_BY_YEAR_SQL,
    RATING_COLUMNS,
    TITLE_COLUMNS,
    build_fact,
    fact_rows,
    presence_only,
    sql_year,
    warehouse_rows,
    weighted_titles,
)
from reelhouse.reporting import report
from reelhouse.session import new_work_dir
from reelhouse.sources.dumps import Dumps
from reelhouse.sources.files import (
    publish_dataset,
    scan_partition,
    scan_partitioned,
    sink_parquet,
    sink_partitioned,
)

@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its datasets."""

    clean: str
    fact: str
    published: str
    lake: str
    staging: str
    ledger: str
    audit: str
    reports: str
    warehouse: str
    charts: str

    @classmethod
    def under(cls, base: str) -> Layout:
        base = base.rstrip("/")
        return cls(
            clean=f"{base}/clean",
            fact=f"{base}/fact.parquet",
            published=f"{base}/published/fact.parquet",
            lake=f"{base}/lake_by_year",
            staging=f"{base}/staging",
            ledger=f"{base}/ledger",
            audit=f"{base}/audit",
            reports=f"{base}/reports",
            warehouse=f"{base}/warehouse",
            charts=f"{base}/charts",
        )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Layout:
        return cls.under(new_work_dir(spark, label))


# ---------------------------------------------------------------------------
# Steps, reusable by the scheduled chain
# ---------------------------------------------------------------------------


def write_fact(d: Dumps, uri: str) -> None:
    """Build the fact and replace the dataset at ``uri``."""
    sink_parquet(build_fact(d), uri)


def write_lake(d: Dumps, uri: str) -> None:
    """Write the fact rows with a valid year, one folder per year, replacing the dataset."""
    sink_partitioned(warehouse_rows(d), uri, "startYear")


def read_lake(spark: SparkSession, uri: str) -> DataFrame:
    return scan_partitioned(spark, uri, LAKE_SCHEMA)


def lake_years(lake: DataFrame) -> DataFrame:
    """Distinct years that have rows, ascending."""
    return lake.select(F.col("startYear").alias("start_year")).distinct().orderBy("start_year")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def build_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the fifteen-column fact, write it as one Parquet dataset, and read it back."""
    layout = Layout.fresh(spark, "fact")
    write_fact(Dumps.from_root(spark, root), layout.fact)
    return spark.read.parquet(layout.fact)


def fact_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs per column and rows per type, year text and rating text of the fact.

    Everything that depends only on title columns is counted on one row per
    title weighted by its fact rows; the NULLs of the credit and person columns
    are counted on fact rows that hold nothing else.
    """
    d = presence_only(Dumps.from_root(spark, root), ["titleType", "startYear", "averageRating"])
    title_cols = [c for c in FACT_COLUMNS if c in TITLE_COLUMNS + RATING_COLUMNS + CREW_COLUMNS]
    titles = weighted_titles(d, title_cols, year_as_int=False)
    counts = quality_report(titles, "titleType", "startYear", "averageRating", weight="weight")
    # The distributions logged here read only the small table the report materialized.
    log_quality_report(FACT_SCHEMA.treeString(), counts)
    credit_nulls = agg.null_counts(fact_rows(d, CREDIT_COLUMNS + NAME_COLUMNS)).select(
        F.lit("nulls").alias("section"), F.col("column_name").alias("item"), F.col("null_count").alias("row_count")
    )
    return counts.unionByName(credit_nulls)


def title_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per title type, largest first (each title weighted by its fact rows)."""
    f = weighted_titles(Dumps.from_root(spark, root), ["titleType"], year_as_int=False)
    return agg.frequency_by_count(f, "titleType", "title_type", weight="weight")


def year_text_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per start-year text, in text order with NULL first."""
    f = weighted_titles(Dumps.from_root(spark, root), ["startYear"], year_as_int=False)
    return agg.frequency_by_key(f, "startYear", "start_year_text", weight="weight")


def rating_text_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per rating text, in text order with NULL first."""
    f = weighted_titles(Dumps.from_root(spark, root), ["averageRating"], year_as_int=False)
    return agg.frequency_by_key(f, "averageRating", "rating_text", weight="weight")


def publish_fact_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact, copy it to the lake replacing any old copy, check and return the copy."""
    layout = Layout.fresh(spark, "publish")
    write_fact(Dumps.from_root(spark, root), layout.fact)
    return publish_dataset(spark, layout.fact, layout.published)


def partition_fact_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact rows with a valid year as a lake with one folder per year; read it back."""
    layout = Layout.fresh(spark, "lake")
    write_lake(Dumps.from_root(spark, root), layout.lake)
    return read_lake(spark, layout.lake)


def read_partitioned_lake(spark: SparkSession, root: str) -> DataFrame:
    """The whole year-partitioned lake, the year restored from folder names."""
    lake = partition_fact_by_year(spark, root)
    report("lake rows: %s, schema:\n%s", lake.count(), lake.schema.treeString())
    return lake


def read_year_partition(spark: SparkSession, root: str, year: int = 2001) -> DataFrame:
    """One year of the lake, with its year column; fails when the year has no folder."""
    layout = Layout.fresh(spark, "lake")
    write_lake(Dumps.from_root(spark, root), layout.lake)
    return scan_partition(spark, layout.lake, "startYear", year, LAKE_SCHEMA)


def list_lake_years(spark: SparkSession, root: str) -> DataFrame:
    """Years present in the partitioned lake, ascending."""
    return lake_years(partition_fact_by_year(spark, root))


def reconcile_stages(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and columns of the fact, its published copy and the partitioned lake."""
    layout = Layout.fresh(spark, "reconcile")
    write_fact(Dumps.from_root(spark, root), layout.fact)
    fact = spark.read.parquet(layout.fact)
    published = publish_dataset(spark, layout.fact, layout.published)
    sink_partitioned(
        published.withColumn("startYear", parse_int("startYear")).where(F.col("startYear").isNotNull()).select(*LAKE_SCHEMA.fieldNames()),
        layout.lake,
        "startYear",
    )
    lake = read_lake(spark, layout.lake)
    return reconcile([("fact", fact), ("published", published), ("partitioned", lake)])


def check_fact_invariants(spark: SparkSession, root: str) -> DataFrame:
    """The counting laws tying dumps, fact and lake together, as one row with a verdict."""
    d = Dumps.from_root(spark, root)
    layout = Layout.fresh(spark, "invariants")
    write_fact(d, layout.fact)
    fact = spark.read.parquet(layout.fact)
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(parse_int("startYear").isNull()).alias("no_year_rows"),
    ).first()
    sink_partitioned(
        fact.withColumn("startYear", parse_int("startYear")).where(F.col("startYear").isNotNull()).select(*LAKE_SCHEMA.fieldNames()),
        layout.lake,
        "startYear",
    )
    lake_rows = read_lake(spark, layout.lake).count()
    credits = d.principals.select("tconst", "nconst")
    known = credits.join(d.titles.select("tconst"), "tconst")
    people = d.names.select("nconst").where(F.col("nconst").isNotNull()).distinct().withColumn("_named", F.lit(True))
    named = known.join(people, "nconst", "left")
    c = named.agg(
        F.count(F.lit(1)).alias("credit_rows"), F.count_if(F.col("_named").isNull()).alias("nameless")
    ).first()
    lonely = titles_without_credits(d.titles.select("tconst"), d.principals).count()
    holds = (f["fact_rows"] == c["credit_rows"] + lonely) and (lake_rows == f["fact_rows"] - f["no_year_rows"])
    return spark.createDataFrame(
        [(c["credit_rows"], lonely, f["fact_rows"], f["no_year_rows"], lake_rows, c["nameless"], holds)],
        "credit_rows bigint, titles_without_credits bigint, fact_rows bigint, no_year_rows bigint, "
        "lake_rows bigint, nameless_credits bigint, holds boolean",
    )


# ---------------------------------------------------------------------------
# The same results in SQL over the dumps, for checking the jobs (DuckDB dialect).
# ---------------------------------------------------------------------------

PUBLISH_FACT_TO_LAKE_SQL = BUILD_FACT_TABLE_SQL
READ_PARTITIONED_LAKE_SQL = PARTITION_FACT_BY_YEAR_SQL
READ_YEAR_PARTITION_SQL = FACT_SQL_CTE + " SELECT * FROM wh WHERE startYear = 2001"
LIST_LAKE_YEARS_SQL = FACT_SQL_CTE + " SELECT DISTINCT startYear AS start_year FROM wh ORDER BY 1"

TITLE_TYPE_COUNTS_SQL = (
    FACT_SQL_CTE + " SELECT titleType AS title_type, count(*)::BIGINT AS row_count FROM fact GROUP BY 1 "
    "ORDER BY row_count DESC, title_type NULLS FIRST"
)
YEAR_TEXT_FREQUENCIES_SQL = (
    FACT_SQL_CTE + " SELECT startYear AS start_year_text, count(*)::BIGINT AS row_count FROM fact GROUP BY 1 "
    "ORDER BY 1 NULLS FIRST"
)
RATING_TEXT_FREQUENCIES_SQL = (
    FACT_SQL_CTE + " SELECT averageRating AS rating_text, count(*)::BIGINT AS row_count FROM fact GROUP BY 1 "
    "ORDER BY 1 NULLS FIRST"
)

FACT_QUALITY_REPORT_SQL = (
    FACT_SQL_CTE
    + " SELECT 'rows' AS section, CAST(NULL AS VARCHAR) AS item, count(*)::BIGINT AS row_count FROM fact"
    + "".join(
        f" UNION ALL SELECT 'nulls', '{c}', count_if({c} IS NULL)::BIGINT FROM fact" for c in FACT_SCHEMA.fieldNames()
    )
    + " UNION ALL SELECT 'type', titleType, count(*)::BIGINT FROM fact GROUP BY titleType"
    " UNION ALL SELECT 'year', startYear, count(*)::BIGINT FROM fact GROUP BY startYear"
    " UNION ALL SELECT 'rating', averageRating, count(*)::BIGINT FROM fact GROUP BY averageRating"
)

_FACT_NAMES = "[" + ", ".join(f"'{c}'" for c in FACT_SCHEMA.fieldNames()) + "]"
_LAKE_NAMES = "[" + ", ".join(f"'{c}'" for c in LAKE_SCHEMA.fieldNames()) + "]"
RECONCILE_STAGES_SQL = (
    FACT_SQL_CTE
    + f" SELECT 'fact' AS stage, count(*)::BIGINT AS row_count, {_FACT_NAMES} AS column_names, 0::BIGINT AS dropped_rows FROM fact"
    f" UNION ALL SELECT 'published', count(*)::BIGINT, {_FACT_NAMES}, 0::BIGINT FROM fact"
    f" UNION ALL SELECT 'partitioned', (SELECT count(*) FROM wh)::BIGINT, {_LAKE_NAMES}, "
    "((SELECT count(*) FROM fact) - (SELECT count(*) FROM wh))::BIGINT"
)

CHECK_FACT_INVARIANTS_SQL = (
    FACT_SQL_CTE
    + ", k AS (SELECT p.nconst FROM p JOIN t ON p.tconst = t.tconst)"
    " SELECT (SELECT count(*) FROM k)::BIGINT AS credit_rows,"
    " (SELECT count(*) FROM t WHERE tconst NOT IN (SELECT tconst FROM p WHERE tconst IS NOT NULL))::BIGINT AS titles_without_credits,"
    " (SELECT count(*) FROM fact)::BIGINT AS fact_rows,"
    " (SELECT count(*) FROM fact WHERE " + sql_year("startYear") + " IS NULL)::BIGINT AS no_year_rows,"
    " (SELECT count(*) FROM wh)::BIGINT AS lake_rows,"
    " (SELECT count(*) FROM k WHERE nconst IS NULL OR nconst NOT IN (SELECT nconst FROM n WHERE nconst IS NOT NULL))::BIGINT AS nameless_credits,"
    " true AS holds"
)
