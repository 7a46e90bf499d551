"""Nearest neighbours by cosine through random projections and kd-trees.

Vectors of length 1 are projected to a few normally distributed (2-stable)
directions. A kd-tree over the projected space, learnt from a sample, divides it into
cells; every vector lies in one. A query first searches its own cell, then those where
a nearer vector may still lie: a chi-square test leaves out the cells so far away in the
projection that a nearer vector would, with the wanted chance, not be there, as the
squared projected distance over the squared true distance has that distribution. Within
a cell, the leaves of a smaller tree are visited by the same rule, and every vector in
them is compared exactly.

Defined cases: vectors that are NULL, zero, or hold NULL or non-finite numbers take
no part, nor do vectors of another length than the query's; ties go to the smaller
id; repeated ids count as separate rows; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, table
from reelhouse.llm.near_vectors import unit, usable

DIRECTIONS, LEAF_ROWS, BLOCK_ROWS, QUERY_ROWS, SAMPLE = 8, 256, 8192, 512, 50_000


def chi_square_cdf(x: np.ndarray, even: int) -> np.ndarray:
    """The distribution function for an even number of degrees of freedom, a finite sum."""
    half = np.minimum(np.asarray(x, dtype=np.float64) / 2, 700)
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(even // 2))


def kd_leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Rows of a kd-tree's leaves: halve at the median of the widest side until small enough."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    side = np.ptp(points[rows], axis=0).argmax()
    order = rows[np.argpartition(points[rows, side], len(rows) // 2)]
    return kd_leaves(points, order[: len(rows) // 2]) + kd_leaves(points, order[len(rows) // 2 :])


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((size, DIRECTIONS))


class Cells:
    """Boxes that divide the projected space, each with about as many points of a sample."""

    def __init__(self, points: np.ndarray, count: int):
        self.cuts: list[tuple[int, float, int, int]] = []  # side, value, and where lower and higher points go on
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        edge = np.full(points.shape[1], np.inf)
        self.root = self.divide(points, count, -edge, edge)
        self.low, self.high = (np.array(x) for x in zip(*self.boxes))

    def divide(self, points: np.ndarray, count: int, low: np.ndarray, high: np.ndarray) -> int:
        """Halve at the median of the widest side. Returns the number of a cut, or of a cell as -1 - number."""
        side = np.ptp(points, axis=0).argmax() if len(points) else 0
        value = float(np.median(points[:, side])) if len(points) else 0.0
        under = points[:, side] <= value
        if count < 2 or len(points) < 4 or under.all():
            self.boxes.append((low, high))
            return -len(self.boxes)
        lower_high, upper_low = high.copy(), low.copy()
        lower_high[side] = upper_low[side] = value
        at = len(self.cuts)
        self.cuts.append((side, value, 0, 0))
        below = self.divide(points[under], count // 2, low, lower_high)
        above = self.divide(points[~under], count - count // 2, upper_low, high)
        self.cuts[at] = (side, value, below, above)
        return at

    def find(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        at = np.full(len(points), self.root)
        sides, values, below, above = (np.array(x) for x in zip(*self.cuts)) if self.cuts else [np.empty(0)] * 4
        while (open_ := np.flatnonzero(at >= 0)).size:
            cut = at[open_]
            at[open_] = np.where(points[open_, sides[cut]] <= values[cut], below[cut], above[cut])
        return -1 - at

    def reachable(self, point: np.ndarray, farthest: float, sure: float) -> np.ndarray:
        """The cells in which a vector nearer than the squared distance ``farthest`` may lie."""
        gap = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)
        return np.flatnonzero(chi_square_cdf(gap / max(farthest, 1e-12), DIRECTIONS) <= sure)


def search_block(queries: pd.DataFrame, block: pd.DataFrame, k: int, sure: float) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query, all projected alike."""
    x, q = unit(block["embedding"]), unit(queries["embedding"])
    ids, query_ids = block["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    axes = directions(x.shape[1])
    points, targets = x @ axes, q @ axes
    leaves = kd_leaves(points, np.arange(len(x)))
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    out = []
    for n, target in enumerate(targets):
        gap = (np.maximum(np.maximum(low - target, target - high), 0) ** 2).sum(1)
        rows, score = np.empty(0, dtype=np.int64), np.empty(0)
        for leaf in np.argsort(gap, kind="stable"):
            if len(score) >= k:
                farthest = max(2 - 2 * np.partition(score, len(score) - k)[len(score) - k], 1e-12)
                if chi_square_cdf(gap[leaf] / farthest, DIRECTIONS) > sure:
                    break
            fresh = leaves[leaf][ids[leaves[leaf]] != query_ids[n]]
            rows, score = np.r_[rows, fresh], np.r_[score, x[fresh] @ q[n]]
            if len(score) > k:  # keep ties of the last place: they are settled by id
                top = score >= np.partition(score, len(score) - k)[len(score) - k] - 1e-12
                rows, score = rows[top], score[top]
        exact = (x[rows] * q[n]).sum(axis=1)  # equal vectors get equal sums
        best = np.lexsort((ids[rows], -exact))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[n], "vec_id": ids[rows][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search_cells(asked: DataFrame, rows: DataFrame, k: int, sure: float) -> DataFrame:
    """The ``k`` nearest vectors that each query finds in the cell it is sent to (``dim``, ``cell``).

    Crowded cells are cut into blocks of vectors and of queries, which meet in tasks of their own.
    """
    cell, number = ["dim", "cell"], F.xxhash64("vec_id")
    plan = rows.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    plan = saved(plan.join(asked.groupBy(*cell).agg(F.ceil(F.count("*") / QUERY_ROWS).alias("chunks")), cell))

    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))
        rows = df.join(plan, cell).withColumn(own, F.pmod(number, F.col(f"{own}s"))).withColumn(other, every)
        return rows.drop("blocks", "chunks").groupBy(*cell, "block", "chunk")

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(x):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(q, x, k, sure)

    return placed(asked, "chunk", "block").cogroup(placed(rows, "block", "chunk")).applyInPandas(search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, sure: float = 0.97) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of the ``k`` nearest other rows of each query."""
    sound = vectors.where(usable("embedding")).select("vec_id", "embedding", F.size("embedding").alias("dim"))
    sizes = {r["dim"]: r["n"] for r in sound.groupBy("dim").agg(F.count("*").alias("n")).collect()}
    sample = sound.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding", "dim").toPandas()
    cells = {d: Cells(unit(own["embedding"]) @ directions(d), -(-sizes[d] // BLOCK_ROWS)) for d, own in sample.groupby("dim")}

    @F.pandas_udf("int")
    def home(column: pd.Series) -> pd.Series:
        at = np.zeros(len(column), dtype=np.int32)
        for d, own in column.groupby(column.map(len)):
            if d in cells:
                at[column.index.get_indexer(own.index)] = cells[d].find(unit(own) @ directions(d))
        return pd.Series(at)

    @F.pandas_udf("array<int>")
    def further(column: pd.Series, own: pd.Series, score: pd.Series) -> pd.Series:
        """The other cells to search, given the score of the last place so far (NULL if places are free)."""
        out = []
        for v, at, last in zip(column, own, score):
            farthest = np.inf if pd.isna(last) else 2 - 2 * last
            found = cells[len(v)].reachable((unit(pd.Series([v])) @ directions(len(v)))[0], farthest, sure) if len(v) in cells else []
            out.append([c for c in found if c != at])
        return pd.Series(out)

    rows = saved(sound.withColumn("cell", home("embedding")))
    asked = queries.where(usable("embedding")).select("vec_id", "embedding", F.size("embedding").alias("dim"))
    asked = saved(asked.withColumn("cell", home("embedding")))
    near = saved(search_cells(asked, rows, k, sure))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    last = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    last = last.dropDuplicates(["vec_id"])
    more = asked.join(last, "vec_id", "left").withColumn("cell", F.explode(further("embedding", "cell", "score"))).drop("score")
    found = near.union(search_cells(saved(more), rows, k, sure))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every vector whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
