"""File sources and sinks: tab-separated dumps, Parquet datasets and year-partitioned lakes."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.paths import partition_value_from_path
from reelhouse.reporting import report


def split_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Cut text lines (``value``) at tabs into string columns, leaving out header lines."""
    fields = lines.where(F.col("value") != "\t".join(columns)).select(F.split("value", "\t", -1).alias("f"))
    return fields.select(*(F.nullif(F.get("f", F.lit(k)), F.lit("")).alias(c) for k, c in enumerate(columns)))


def scan_tsv(
    spark: SparkSession,
    path: str | list[str],
    quote: str = '"',
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read tab-separated text with a header row into all-string columns.

    Column names come from the header and nothing is inferred. An empty field
    reads as NULL; the missing token ``\\N`` stays text (see ``normalize_nulls``).
    A short line gets NULL for its missing fields and extra fields are dropped.
    With ``quote=""`` every line ends at a line feed and nothing else, and every
    other character, a carriage return or a leading ``"`` too, belongs to a value.
    Compressed files (``.gz``, ``.bz2``, ...) are decompressed by extension.
    """
    if quote == "":
        lines = spark.read.option("lineSep", "\n").text(path)
        first = lines.first()
        columns = schema.fieldNames() if schema is not None else first["value"].split("\t") if first else []
        return split_lines(lines, columns)
    reader = spark.read.options(header=True, sep="\t", quote=quote, inferSchema=False, mode="PERMISSIVE", encoding="UTF-8", lineSep="\n")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def scan_tsv_gz(
    spark: SparkSession,
    path: str | list[str],
    quote: str = "",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read gzip-compressed dumps directly, then spread the rows over the cluster.

    A gzip file cannot be split, so each file is read by one task; the rows are
    then spread evenly, into ``num_partitions`` or as many parts as their size asks for.
    """
    df = scan_tsv(spark, path, quote=quote)
    return df.repartition(num_partitions) if num_partitions else df.hint("rebalance")


def scan_parquet(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.parquet(uri)


def sink_parquet(df: DataFrame, uri: str) -> None:
    """Replace the Parquet dataset at ``uri`` with ``df``."""
    df.write.mode("overwrite").parquet(uri)


def sink_partitioned(df: DataFrame, uri: str, by: str, max_records_per_file: int | None = None) -> None:
    """Replace the whole dataset at ``uri`` with one folder per value of ``by``.

    The rebalance hint lets adaptive execution split large values over several
    tasks and merge small ones, so each folder gets a few files of sensible size.
    """
    writer = df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(by).parquet(uri)


def sink_partitions(df: DataFrame, uri: str, by: str, rebalance: bool = False) -> None:
    """Replace only the folders of the ``by`` values present in ``df``; others stay.

    A copy of already partitioned files keeps their layout; ``rebalance``
    reshapes the output files when the input is not laid out by ``by``.
    """
    if rebalance:
        df = df.hint("rebalance", by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(uri)


def scan_partitioned(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every partition of a dataset, restoring partition columns from folder names.

    With ``schema`` (partition columns included), types are fixed rather than inferred.
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def scan_partition(
    spark: SparkSession, root: str, by: str, value, schema: T.StructType | None = None
) -> DataFrame:
    """Read one partition folder, keeping its partition column.

    Raises ``FileNotFoundError`` naming the value when the folder does not exist,
    rather than returning no rows.
    """
    leaf = f"{root.rstrip('/')}/{by}={value}"
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(leaf)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise FileNotFoundError(f"no partition {by}={value} under {root}") from err
        raise


def scan_parquet_tree(spark: SparkSession, root: str, schema: T.StructType, by: str | None = None) -> DataFrame:
    """Every readable ``*.parquet`` file under ``root`` at any depth, stacked by column name.

    Files that aren't Parquet are reported by path and left out; any later read
    error fails the job. Columns are cast to ``schema``: those a file lacks are
    NULL, others are not returned. When a file does not store ``by``, its value
    comes from a ``by=<value>`` parent folder. A missing root gives no rows.
    """
    groups, skipped = readable_parquet_files(spark, root)
    for path in skipped:
        report("skipped unreadable file %s", path)
    out = spark.createDataFrame([], schema)
    for stored, paths in groups:
        df = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(*paths)
        cols = {f.name: F.col(f.name).try_cast(f.dataType) if f.name in stored.fieldNames() else F.lit(None).cast(f.dataType) for f in schema}
        if by is not None:
            cols[by] = F.coalesce(cols[by], partition_value_from_path(by).try_cast(schema[by].dataType))
        out = out.unionByName(df.select(*(c.alias(name) for name, c in cols.items())))
    return out


def readable_parquet_files(spark: SparkSession, root: str) -> tuple[list[tuple[T.StructType, list[str]]], list[str]]:
    """The Parquet files under ``root`` grouped by what they store, and the unreadable ones.

    Spark reads the footers of all files in parallel. Only if that fails is the
    list halved, until the files at fault stand alone.
    """
    todo = [[r["path"] for r in list_parquet_files(spark, root).orderBy("path").collect()]]
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    skipped: list[str] = []
    while todo:
        paths = todo.pop()
        if not paths:
            continue
        try:
            stored = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(*paths).schema
        except Exception as err:
            if len(paths) > 1:
                todo += [paths[: len(paths) // 2], paths[len(paths) // 2 :]]
            elif re.search("FOOTER|not a Parquet file|UNABLE_TO_INFER_SCHEMA", str(err)):
                skipped += paths
            else:
                raise
            continue
        groups.setdefault(stored.json(), (stored, []))[1].extend(paths)
    return list(groups.values()), sorted(skipped)


def list_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths of all ``*.parquet`` files under ``root``, from the file listing only."""
    try:
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.parquet")
            .load(root)
            .select("path")
        )
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], "path string")
        raise


def dataset_exists(spark: SparkSession, uri: str) -> bool:
    """True when ``uri`` holds a finished dataset (a ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{uri.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException as err:
        if _is_missing_path(err):
            return False
        raise


def publish_dataset(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy the Parquet dataset at ``src`` to ``dst``, replacing it, and check the copy.

    Returns the published dataset read back. Raises when its row count or schema
    differs from the source.
    """
    source = spark.read.parquet(src)
    sink_parquet(source, dst)
    published = spark.read.parquet(dst)
    n_src, n_dst = source.count(), published.count()
    report(
        "published %s: %d rows, schema:\n%s", dst, n_dst, published.schema.treeString()
    )
    if n_src != n_dst or source.schema != published.schema:
        raise RuntimeError(
            f"publishing {src} to {dst} changed the data: {n_src} rows became {n_dst}, "
            f"schema {source.schema.simpleString()} became {published.schema.simpleString()}"
        )
    return published


def publish_datasets(spark: SparkSession, src_root: str, dst_root: str, names: list[str]) -> DataFrame:
    """Publish ``<src_root>/<name>.parquet`` to ``<dst_root>/<name>.parquet`` for each name.

    Each copy replaces any dataset of the same name and is checked as in
    ``publish_dataset``. Returns one row per dataset: table_name, row_count.
    """
    rows = []
    for name in names:
        published = publish_dataset(spark, f"{src_root.rstrip('/')}/{name}.parquet", f"{dst_root.rstrip('/')}/{name}.parquet")
        rows.append((name, published.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
