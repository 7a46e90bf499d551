"""Warehouse loading and the whole scheduled chain from dumps to dashboard tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.reports import audit_tables, reconcile_stages
from reelhouse.plans import dashboard
from reelhouse.plans.fact import FACT_SQL_CTE, LAKE_COLUMNS, LAKE_SCHEMA, NUMERIC_COLUMNS, to_lake, warehouse_rows
from reelhouse.plans.lake import Layout, read_lake, write_fact
from reelhouse.plans.staging import Ledger, read_staging, restage_changed, stage_pending_years
from reelhouse.reporting import report
from reelhouse.session import materialize
from reelhouse.sources.dumps import DUMP_COLUMNS, DUMP_TABLES, LEDGER_TABLE, Dumps, read_table, table_path
from reelhouse.sources.files import publish_dataset, scan_parquet_tree, sink_parquet, sink_partitioned
from reelhouse.sources.ingest import ingest_directory
from reelhouse.sources.warehouse import Warehouse

FACT_TABLE = "fact_movies"


def new_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """A warehouse database of its own at ``location``."""
    return Warehouse(spark, f"warehouse_{uuid.uuid4().hex[:12]}", location)


def refresh_warehouse_from_staging(spark: SparkSession, staging_uri: str, wh: Warehouse, table: str = FACT_TABLE) -> bool:
    """Replace the warehouse table with everything staged so far.

    The staging tree is read at any depth, skipping unreadable files, with the
    year taken from folder names when files lack it. An empty staging area
    leaves the table as it was. Returns whether the table was replaced.
    """
    staged = scan_parquet_tree(spark, staging_uri, LAKE_SCHEMA, by="startYear")
    return wh.load(staged, table)


def read_warehouse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Start year and rating text of warehouse rows where both are present, read
    with the column list and predicate pushed into the scan."""
    layout = Layout.fresh(spark, "warehouse")
    wh = new_warehouse(spark, layout.warehouse)
    wh.load(warehouse_rows(Dumps.from_root(spark, root)), FACT_TABLE)
    df = wh.read(FACT_TABLE, ["startYear", "averageRating"], not_null=["startYear", "averageRating"])
    return df.select(F.col("startYear").alias("start_year"), F.col("averageRating").alias("average_rating"))


def audit_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean the seven delivered dumps into Parquet datasets, then report each one's
    row count, column count and column names (schemas and samples go to the log)."""
    layout = Layout.fresh(spark, "clean")
    ingest_directory(spark, root, layout.clean, source_format="parquet")
    return audit_tables(spark, {n: table_path(layout.clean, n) for n in DUMP_TABLES})


def refresh_deployment(spark: SparkSession, root: str, layout: Layout, wh: Warehouse) -> list[int]:
    """One scheduled run of the whole chain on a deployment, new or standing.

    Cleans the dumps, builds and publishes the fact, partitions it by year, stages
    the years that the ledger lacks, and replaces the warehouse table with all staged
    rows. Every dataset has its fixed place in ``layout``, so a run leaves no data of
    its own behind. The counts and columns of each stage are added to the JSON report
    at ``layout.reports``. Returns the years staged by this run.
    """
    cleaned = ingest_directory(spark, root, layout.clean, source_format="parquet")
    write_fact(Dumps.from_root(spark, layout.clean), layout.fact)
    published = publish_dataset(spark, layout.fact, layout.published)
    sink_partitioned(to_lake(published), layout.lake, "startYear")
    staged = stage_pending_years(spark, layout.lake, layout.staging, Ledger(spark, layout.ledger))
    report("staged years: %s", staged)
    refresh_warehouse_from_staging(spark, layout.staging, wh)
    stages = [("fact", spark.read.parquet(layout.fact)), ("published", published), ("partitioned", read_lake(spark, layout.lake))]
    stages.append(("staged", read_staging(spark, layout.staging)))
    if wh.has_table(FACT_TABLE):
        stages.append(("warehouse", wh.read(FACT_TABLE)))
    checks = cleaned.withColumnRenamed("table_name", "stage").unionByName(reconcile_stages(stages), allowMissingColumns=True)
    checks.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").json(layout.reports)
    return staged


def refresh_from_dumps(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled chain on a new deployment whose ledger is the delivered one; returns the warehouse table."""
    layout = Layout.fresh(spark, "refresh")
    Ledger(spark, layout.ledger).seed(read_table(spark, root, LEDGER_TABLE))
    wh = new_warehouse(spark, layout.warehouse)
    refresh_deployment(spark, root, layout, wh)
    if not wh.has_table(FACT_TABLE):
        return spark.createDataFrame([], LAKE_SCHEMA)
    return wh.read(FACT_TABLE, LAKE_COLUMNS)


def restage_changed_years(spark: SparkSession, layout: Layout, wh: Warehouse) -> DataFrame:
    """Bring late and corrected lake rows into staging, then reload the warehouse table from it."""
    years = restage_changed(spark, layout.lake, layout.staging, Ledger(spark, layout.ledger))
    refresh_warehouse_from_staging(spark, layout.staging, wh)
    return years


CHARTS = {
    "credits_by_year": dashboard.chart_credits_by_year,
    "mean_rating_by_year": dashboard.chart_mean_rating_by_year,
    "rating_histogram": dashboard.chart_rating_histogram,
    "rating_box_by_genre": dashboard.chart_rating_box,
    "top_genre_shares": dashboard.chart_top_genres,
    "rating_correlations": dashboard.chart_correlations,
}


def refresh_dashboard_tables(spark: SparkSession, wh: Warehouse, out_root: str, table: str = FACT_TABLE) -> DataFrame:
    """Recompute every chart table from the warehouse table and write each under ``out_root``.

    Returns chart and row_count for each table written.
    """
    from reelhouse.functions.text import english_stopwords
    from reelhouse.operators.aggregates import box_outliers
    from reelhouse.operators.reports import profile_table
    from reelhouse.operators.words import word_collocations, word_frequencies

    w = wh.read(table)
    # Credits of one title are alike in these columns, so the charts read far fewer rows.
    counted = materialize(w.groupBy("genres", *NUMERIC_COLUMNS).agg(F.count("*").alias("weight")))
    outputs = {name: fn(counted, "weight") for name, fn in CHARTS.items()}
    outputs["rating_outliers_by_genre"] = box_outliers(
        dashboard.genre_ratings(counted), "genre", "rating", outputs["rating_box_by_genre"], weight="weight"
    )
    outputs["votes_rating_points"] = dashboard.chart_scatter(w)
    names = w.where(F.col("primaryName").isNotNull()).groupBy("primaryName").agg(F.count(F.lit(1)).alias("weight"))
    stop = english_stopwords()
    outputs["name_word_frequencies"] = word_frequencies(names, "primaryName", stop, weight="weight")
    outputs["name_word_collocations"] = word_collocations(names, "primaryName", stop, weight="weight")
    outputs["profile"] = profile_table(w, NUMERIC_COLUMNS)
    rows = []
    for name, df in outputs.items():
        uri = f"{out_root.rstrip('/')}/{name}"
        sink_parquet(df, uri)
        rows.append((name, spark.read.parquet(uri).count()))
    return spark.createDataFrame(rows, "chart string, row_count bigint")


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse from the dumps, then recompute and store every chart table."""
    layout = Layout.fresh(spark, "dashboard")
    wh = new_warehouse(spark, layout.warehouse)
    wh.load(warehouse_rows(Dumps.from_root(spark, root)), FACT_TABLE)
    return refresh_dashboard_tables(spark, wh, f"{layout.warehouse}/charts")


# ---------------------------------------------------------------------------
# The same results in SQL over the dumps, for checking the jobs (DuckDB dialect).
# ---------------------------------------------------------------------------

READ_WAREHOUSE_COLUMNS_SQL = (
    FACT_SQL_CTE + " SELECT startYear AS start_year, averageRating AS average_rating FROM wh "
    "WHERE startYear IS NOT NULL AND averageRating IS NOT NULL"
)

REFRESH_FROM_DUMPS_SQL = (
    FACT_SQL_CTE + " SELECT * FROM wh WHERE CAST(startYear AS VARCHAR) NOT IN "
    "(SELECT year FROM staged_years WHERE year IS NOT NULL)"
)

AUDIT_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count, CAST({len(cols)} AS INTEGER) AS column_count, "
    "[" + ", ".join(f"'{c}'" for c in cols) + f"] AS column_names FROM {n}"
    for n, cols in DUMP_COLUMNS.items()
)
