"""Row-level cleaning: projections, year casts, numeric parsing and complete cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_int, parse_number


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pick and order columns; duplicate rows stay."""
    return df.select(*cols)


def cast_and_filter(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Parse ``col`` as a 32-bit integer (after trimming white space) and drop rows where it does not parse.

    Bad values never raise, whatever the ANSI setting. The parsed value replaces
    ``col``, or is added as ``out``.
    """
    target = out or col
    return df.withColumn(target, parse_int(col)).where(F.col(target).isNotNull())


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column of ``cols`` is not NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def coerce_numeric(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Parse the listed text columns as doubles; junk becomes NULL, absent columns are skipped.

    ``rename`` optionally maps a parsed column to a new name.
    """
    rename = rename or {}
    present = [c for c in cols if c in df.columns]
    out = []
    for c in df.columns:
        if c in present:
            out.append(parse_number(c).alias(rename.get(c, c)))
        else:
            out.append(F.col(c))
    return df.select(*out)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(cols))


def scatter_points(df: DataFrame, x: str, y: str, x_out: str, y_out: str, log_name: str) -> DataFrame:
    """Every complete (x, y) pair as numbers, repeats kept, plus log10(x) (NULL when x <= 0).

    The result is as large as the input; it is meant to be written or sampled by
    a plotting client, never collected whole.
    """
    pts = df.select(parse_number(x).alias(x_out), parse_number(y).alias(y_out)).dropna()
    return pts.withColumn(log_name, F.when(F.col(x_out) > 0, F.log10(F.col(x_out))))
