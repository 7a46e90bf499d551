"""Aggregations behind the reports and the dashboard charts.

Every operator takes an optional ``weight`` column: a row then stands for
``weight`` identical rows. Charts counted at credit grain can so be computed
from one row per title carrying its number of credits, which shuffles far less
than the credit-grain table while giving the same numbers.

Exact quantiles are computed from a value-frequency table (one row per group
and distinct value, combined map-side). Running counts over it are split into
order-preserving value buckets, so no single task walks a whole group, and
memory grows with distinct values, never with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize


def _weight(weight: str | None) -> Column:
    return F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")


# ---------------------------------------------------------------------------
# Shape, missing values
# ---------------------------------------------------------------------------


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count (all rows) and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def null_counts(df: DataFrame, table_name: str | None = None, extra_null: str | None = None, weight: str | None = None) -> DataFrame:
    """Missing cells per column, in one pass: column_name, null_count (and table_name if given).

    With ``extra_null``, a value equal to that text also counts as missing. With
    ``weight``, each row counts that many times.
    """
    cols = [c for c in df.columns if c != weight]

    def missing(c: str) -> Column:
        col = F.col(c)
        cond = col.isNull()
        if extra_null is not None:
            cond = cond | (col == F.lit(extra_null))
        return F.count_if(cond) if weight is None else F.coalesce(F.sum(F.when(cond, _weight(weight))), F.lit(0).cast("long"))

    agg = df.agg(*[missing(c).alias(c) for c in cols])
    long = agg.unpivot([], cols, "column_name", "null_count")
    if table_name is not None:
        long = long.select(F.lit(table_name).alias("table_name"), "column_name", "null_count")
    return long


def missing_percent(df: DataFrame, cols: Sequence[str] | None = None, weight: str | None = None) -> DataFrame:
    """Percentage of missing values per column, as the dashboard shows it.

    The missing fraction is rounded to four decimals half to even (the rounding
    of ``numpy.round``), then multiplied by 100. With ``weight``, each row
    counts that many times.
    """
    cols = list(cols or [c for c in df.columns if c != weight])
    w = _weight(weight)
    n = F.sum(w)
    agg = df.agg(
        *[
            (F.rint(F.try_divide(F.sum(F.when(F.col(c).isNull(), w).otherwise(0)), n) * 10000) / 10000 * 100).alias(c)
            for c in cols
        ]
    )
    return agg.unpivot([], cols, "column_name", "missing_pct")


# ---------------------------------------------------------------------------
# Frequencies
# ---------------------------------------------------------------------------


def frequency_by_count(df: DataFrame, col: str, out: str | None = None, weight: str | None = None) -> DataFrame:
    """Rows per value of ``col`` (NULL is a group), largest first, ties by value."""
    out = out or col
    return (
        df.groupBy(F.col(col).alias(out))
        .agg(F.sum(_weight(weight)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc_nulls_first(out))
    )


def frequency_by_key(
    df: DataFrame, col: str, out: str | None = None, n: int | None = None, weight: str | None = None
) -> DataFrame:
    """Rows per value of ``col`` in ascending value order with NULL first; the first ``n`` if given."""
    out = out or col
    res = df.groupBy(F.col(col).alias(out)).agg(F.sum(_weight(weight)).alias("row_count"))
    res = res.orderBy(F.asc_nulls_first(out))
    return res.limit(n) if n is not None else res


def count_by_year(df: DataFrame, year: str, out: str = "start_year", weight: str | None = None) -> DataFrame:
    """Rows per non-NULL year, ascending; years without rows are absent."""
    return (
        df.where(F.col(year).isNotNull())
        .groupBy(F.col(year).alias(out))
        .agg(F.sum(_weight(weight)).alias("row_count"))
        .orderBy(out)
    )


def mean_by_year(
    df: DataFrame,
    year: str,
    value: str,
    out: str = "start_year",
    mean_name: str = "mean_rating",
    count_name: str = "rated_rows",
    weight: str | None = None,
) -> DataFrame:
    """Plain mean of ``value`` per year over rows where both are present, ascending."""
    w = _weight(weight)
    v = F.col(value).cast("double")
    return (
        df.where(F.col(year).isNotNull() & F.col(value).isNotNull())
        .groupBy(F.col(year).alias(out))
        .agg((F.sum(v * w) / F.sum(w)).alias(mean_name), F.sum(w).alias(count_name))
        .orderBy(out)
    )


def top_token_share(
    df: DataFrame,
    col: str,
    k: int = 8,
    sep: str = ",",
    out: str = "genre",
    weight: str | None = None,
) -> DataFrame:
    """The ``k`` most frequent tokens of a comma list column, with each one's share of those ``k``.

    Tokens are split on every separator, untrimmed, empty ones kept. Ties go to
    the smaller token. Shares sum to 100; there is no 'other' row.
    """
    from reelhouse.functions.text import split_tokens

    tokens = df.where(F.col(col).isNotNull()).select(
        F.explode(split_tokens(col, sep)).alias(out), _weight(weight).alias("_w")
    )
    top = (
        tokens.groupBy(out)
        .agg(F.sum("_w").alias("token_count"))
        .orderBy(F.desc("token_count"), F.asc(out))
        .limit(k)
    )
    # The window spans at most k rows.
    total = F.sum("token_count").over(Window.partitionBy())
    return top.select(out, "token_count", (F.lit(100.0) * F.col("token_count") / total).alias("share_pct")).orderBy(
        F.desc("token_count"), F.asc(out)
    )


# ---------------------------------------------------------------------------
# Quantiles and descriptive statistics
# ---------------------------------------------------------------------------


def value_frequencies(
    df: DataFrame, group_cols: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """One row per group and distinct non-NULL value with its (weighted) count ``_n``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).cast("double").alias("_v"))
        .agg(F.sum(_weight(weight)).alias("_n"))
    )


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation written as numpy writes it, for identical rounding."""
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (1 - t)).otherwise(lo + diff * t)


def order_bucket(v: Column) -> Column:
    """A long that never decreases as ``v`` grows: the sign, binary exponent and
    top eight fraction bits of ``v``. Values sharing a bucket lie within 1/256
    of a power of two of each other, so a bucket holds few distinct values."""
    a = F.abs(v)
    two = F.lit(2.0)
    e0 = F.floor(F.log2(a))
    # Powers of two are exact, so these comparisons correct any rounding of the logarithm.
    e = F.when(F.pow(two, e0) > a, e0 - 1).when(F.pow(two, e0 + 1) <= a, e0 + 1).otherwise(e0)
    fraction = F.floor((a / F.pow(two, e) - 1) * 256)
    magnitude = F.when(F.isnan(a) | (a == float("inf")), F.lit(2200 * 256)).otherwise((e + 1100) * 256 + fraction + 1)
    return F.when(v > 0, magnitude).when(v < 0, -magnitude).otherwise(F.lit(0)).cast("long")


def quantiles_from_frequencies(
    freq: DataFrame, group_cols: Sequence[str], probs: dict[str, float], count_name: str = "row_count"
) -> DataFrame:
    """Exact quantiles per group from ``value_frequencies`` output.

    Quantile p is the value at position p(n-1) of the sorted values,
    interpolated linearly between neighbours. Returns the group columns, the
    group's row count and one column per entry of ``probs``.

    The running count that locates each position is split in two, so no task
    walks a whole group: values fall into order-preserving buckets
    (``order_bucket``); one window over bucket totals gives each bucket's
    offset (at most about two million buckets exist), and one window per
    bucket adds the running count inside it.
    """
    groups = list(group_cols)
    fb = freq.withColumn("_b", order_bucket(F.col("_v")))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    offsets = (
        fb.groupBy(*groups, "_b")
        .agg(F.sum("_n").alias("_bn"))
        .select(
            *[F.col(g).alias(f"_o_{g}") for g in groups],
            F.col("_b").alias("_o_b"),
            F.coalesce(F.sum("_bn").over(by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
            F.sum("_bn").over(by_group).alias("_total"),
        )
    )
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = fb.withColumn("_cin", F.sum("_n").over(in_bucket))
    cond = [F.col("_b") == F.col("_o_b")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups]
    walked = within.join(offsets, cond).select(*groups, "_v", (F.col("_off") + F.col("_cin")).alias("_cum"), "_total")
    aggs = [F.first("_total").alias(count_name)]
    for name, p in probs.items():
        h = F.lit(p) * (F.col("_total") - 1)
        lo_idx, hi_idx = F.floor(h), F.ceil(h)
        aggs += [
            F.min(F.when(F.col("_cum") > lo_idx, F.col("_v"))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") > hi_idx, F.col("_v"))).alias(f"_{name}_hi"),
            F.first(h - lo_idx).alias(f"_{name}_t"),
        ]
    grouped = walked.groupBy(*groups).agg(*aggs)
    cols = [*groups, F.col(count_name).cast("long").alias(count_name)]
    for name in probs:
        cols.append(_lerp(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_t")).alias(name))
    return grouped.select(*cols)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    count_name: str = "row_count",
) -> DataFrame:
    """Exact, interpolated quantiles of ``value`` per group (see ``quantiles_from_frequencies``)."""
    freq = value_frequencies(df, group_cols, value, weight)
    return quantiles_from_frequencies(freq, group_cols, probs, count_name)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10000,
    count_name: str = "row_count",
) -> DataFrame:
    """Quantiles from Spark's bounded-memory sketch: each answer is a value of
    the group whose rank is within n / ``accuracy`` of p·n."""
    names = list(probs)
    q = F.percentile_approx(F.col(value).cast("double"), [probs[n] for n in names], accuracy)
    res = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(count_name), q.alias("_q")
    )
    return res.select(*group_cols, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)


def _long_values(df: DataFrame, cols: Sequence[str], weight: str | None) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in cols
        ]
    )
    return df.select(F.inline(pairs), _weight(weight).alias("_w")).where(F.col("value").isNotNull())


def describe_numeric(
    df: DataFrame, cols: Sequence[str], weight: str | None = None, approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Count, mean, sample standard deviation (NULL below two values), min, quartiles
    and max of each numeric column, skipping missing values. A column without
    numbers has count 0 and no statistics.

    Exact quartiles interpolate at p(n-1); with ``approx`` they come from Spark's
    quantile sketch. Moments are computed on the value-frequency table, centred
    on the mean, so they are numerically stable.
    """
    long = _long_values(df, list(cols), weight)
    if approx:
        x = F.col("value")
        q = F.percentile_approx(x, list(QUARTILES.values()), accuracy)
        found = long.groupBy("column_name").agg(
            F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"), q.alias("q")
        )
        found = found.select("*", *(F.col("q")[k].alias(name) for k, name in enumerate(QUARTILES)))
    else:
        found = describe_from_frequencies(materialize(long.groupBy("column_name", F.col("value").alias("_v")).agg(F.sum("_w").alias("_n"))))
    named = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = named.join(found, "column_name", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_from_frequencies(freq: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """``describe_numeric`` from a frequency table of column_name, value ``_v`` and count ``_n``.

    ``quartiles`` (column_name, q25, q50, q75) replaces the exact quartiles when given.
    """
    first = freq.groupBy("column_name").agg(
        F.sum("_n").alias("count"),
        (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    # One row per described column: the broadcast is bounded by the column count.
    centred = freq.join(F.broadcast(first.select("column_name", "mean")), "column_name").groupBy("column_name").agg(
        F.sum(F.col("_n") * (F.col("_v") - F.col("mean")) ** 2).alias("_ss")
    )
    moments = first.join(centred, "column_name").select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
        "min",
        "max",
    )
    if quartiles is None:
        quartiles = quantiles_from_frequencies(freq, ["column_name"], QUARTILES)
    quarts = quartiles.select("column_name", *QUARTILES)
    res = moments.join(quarts, "column_name", "left")
    return res.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


# ---------------------------------------------------------------------------
# Histogram, box plots, correlations
# ---------------------------------------------------------------------------


def histogram_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Equal-width edges from lo to hi, computed as ``numpy.linspace`` does."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [i * step + lo for i in range(bins)]
    return edges + [hi]


def histogram(df: DataFrame, col: str, bins: int = 20, weight: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum of ``col``.

    A value's bin is the number of inner edges at or below it, so the last bin
    holds the maximum. Empty bins are returned with 0; no values give no rows.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("_x"), _weight(weight).alias("_w")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    # One row per distinct value: the bounds and the bin counts both read this small table.
    vals = materialize(vals.groupBy("_x").agg(F.sum("_w").alias("_w")))
    lo, hi = vals.agg(F.min("_x"), F.max("_x")).first()
    schema = "bin int, lower double, upper double, row_count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    edges = histogram_edges(lo, hi, bins)
    bin_expr = sum((F.col("_x") >= F.lit(e)).cast("int") for e in edges[1:-1])
    counts = vals.groupBy(bin_expr.alias("bin")).agg(F.sum("_w").alias("row_count"))
    edge_arr = F.array(*[F.lit(e) for e in edges])
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            F.element_at(edge_arr, F.col("bin") + 1).alias("lower"),
            F.element_at(edge_arr, F.col("bin") + 2).alias("upper"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
        .orderBy("bin")
    )


def box_stats(
    df: DataFrame, group: str, value: str, whis: float = 1.5, weight: str | None = None
) -> DataFrame:
    """Box-plot statistics per group: row_count, q1, median, q3 and the whiskers.

    The low whisker is the smallest value at or above q1 - whis·IQR, but at most
    q1; the high whisker the largest value at or below q3 + whis·IQR, but at least q3.
    """
    freq = materialize(value_frequencies(df, [group], value, weight))
    return box_stats_from_frequencies(freq, group, whis)


def box_stats_from_frequencies(freq: DataFrame, group: str, whis: float = 1.5) -> DataFrame:
    """``box_stats`` from a ``value_frequencies`` table (group, ``_v``, ``_n``)."""
    quarts = quantiles_from_frequencies(freq, [group], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    bounds = quarts.select(group, "q1", "q3", (F.col("q1") - whis * iqr).alias("_lo"), (F.col("q3") + whis * iqr).alias("_hi"))
    reach = freq.join(bounds, group).groupBy(group).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("_wl"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("_wh"),
    )
    res = quarts.join(reach, group)
    return res.select(
        group,
        "row_count",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.coalesce(F.col("_wl"), F.col("q1"))).alias("whisker_low"),
        F.greatest(F.col("q3"), F.coalesce(F.col("_wh"), F.col("q3"))).alias("whisker_high"),
    ).orderBy(group)


def box_outliers(
    df: DataFrame,
    group: str,
    value: str,
    stats: DataFrame,
    value_out: str | None = None,
    broadcast_rows: int = 100_000,
    weight: str | None = None,
) -> DataFrame:
    """Rows of ``df`` whose value lies beyond the whiskers of its group in ``stats``.

    ``stats`` holds one row per group. It is counted, and broadcast when it
    has at most ``broadcast_rows`` rows, so a group holding most rows never
    lands in one task; a larger one joins by shuffle, with adaptive skew
    splitting. With ``weight``, each outlying row is repeated that many times.
    """
    from reelhouse.operators.weights import expand_weighted_rows

    value_out = value_out or value
    v = F.col(value).cast("double")
    whiskers = stats.select(group, "whisker_low", "whisker_high")
    if whiskers.count() <= broadcast_rows:
        whiskers = F.broadcast(whiskers)
    joined = df.where(F.col(value).isNotNull()).join(whiskers, group)
    beyond = joined.where((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
    if weight is None:
        return beyond.select(group, v.alias(value_out))
    return expand_weighted_rows(beyond.select(group, v.alias(value_out), F.col(weight)), weight)


def correlation_matrix(df: DataFrame, cols: Sequence[str], weight: str | None = None, around: dict[str, float] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows complete in all of them.

    One pass sums values and products. Values are first shifted by a typical value of
    their column, given in ``around``, so that large means don't cost precision. A
    constant column or fewer than two rows gives NULL. Output: col_a, col_b, r.
    """
    cols, around, w = list(cols), around or {}, F.col("_w")
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols], _weight(weight).alias("_w")).dropna(subset=cols)
    x = [F.col(c) - F.lit(float(around.get(c, 0))) for c in cols]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    sums = rows.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"),
        F.array(*[F.sum(v * w) for v in x]).alias("s"),
        F.array(*[F.min(c) < F.max(c) for c in cols]).alias("varies"),
        *[F.sum(x[i] * x[j] * w).alias(f"p_{i}_{j}") for i, j in pairs],
    )

    def spread(i: int, j: int) -> Column:
        return F.col(f"p_{min(i, j)}_{max(i, j)}") - F.col("s")[i] * F.col("s")[j] / F.col("n")

    def r(i: int, j: int) -> Column:
        value = F.lit(1.0) if i == j else spread(i, j) / F.sqrt(spread(i, i) * spread(j, j))
        return F.when((F.col("n") >= 2) & F.col("varies")[i] & F.col("varies")[j], value)

    out = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r(i, j).alias("r")) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return sums.select(F.inline(F.array(*out)))
