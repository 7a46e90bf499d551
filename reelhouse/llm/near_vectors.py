"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation turns vectors into balanced binary codes: it subtracts the mean
direction and learns the rotation under which the signs of the coordinates lose least. The codes are cut
into chunks, one Hamming table per chunk; near vectors agree in at least one chunk
with the wanted chance. Vectors that meet in a table are compared exactly.

The number of tables and the length of a chunk follow from the number of vectors and
from how much of their direction all share, since near vectors differ more without it.
Equal vectors are compared once. A bucket with many rows is cut into blocks that
are compared pairwise in separate tasks, which return counts and a spanning set of
links, never all pairs.

Defined cases: a vector that is NULL, zero, or holds NULL or non-finite numbers
links with nothing; so do vectors of different lengths; repeated ids are one vector
each; an empty table gives an empty result; other columns are not returned.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, table
from reelhouse.llm.components import connected_components, local_labels

BUCKET_ROWS, BLOCK_ROWS, SAMPLE = 256, 1024, 20_000


def usable(column: str) -> F.Column:
    """True for vectors with a direction: only finite numbers, not all zero."""
    c = F.col(column)
    sound = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(c.isNotNull() & sound & F.exists(c, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1 in double precision; scaling by the largest number first avoids overflow."""
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_rotations(x: np.ndarray, count: int, steps: int = 30) -> np.ndarray:
    """``count`` rotations of centred rows by iterative quantisation, each from another random start, side by side."""
    axes = np.linalg.eigh(x.T @ x)[1]
    rng, found = np.random.default_rng(3), []
    for _ in range(count):
        v = x @ axes
        rotation = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(v @ rotation > 0, 1.0, -1.0).T @ v)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return np.hstack(found)


def table_plan(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a chunk, so that buckets stay small, and how many tables reach the recall at the limit."""
    bits = max(0, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS)))
    agree = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** bits
    return bits, 1 if bits == 0 else math.ceil(math.log(1 - recall) / math.log(1 - agree))


def link_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of all vectors with a cosine of at least ``cosine``."""
    rows = saved(vectors.select("vec_id", "embedding", usable("embedding").alias("usable")))
    sound = rows.where("usable").select("vec_id", "embedding")
    classes = saved(sound.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    sample = classes.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    samples = {d: unit(sample[sample.map(len) == d]) for d in sorted({len(v) for v in sample})}
    means = {d: x.mean(0) for d, x in samples.items()}
    # What two near vectors have in common beyond the direction that all share, for the most one-sided length.
    common = min(max((m @ m for d, m in means.items() if len(samples[d]) > 1000), default=0.0), 0.99 * cosine)
    bits, tables = table_plan(classes.count(), (cosine - common) / (1 - common), recall)
    rotations = {d: learn_rotations(x - means[d], math.ceil(bits * tables / d)) for d, x in samples.items()} if bits else {}

    @F.pandas_udf("array<long>")
    def codes(column: pd.Series) -> pd.Series:
        out = []
        for v in column:
            signs = ((unit(pd.Series([v])) - means[len(v)]) @ rotations[len(v)])[0] > 0 if len(v) in rotations else np.zeros(bits * tables, bool)
            out.append(np.packbits(signs[: bits * tables].reshape(tables, bits), axis=1, bitorder="little") @ (1 << 8 * np.arange(-(-bits // 8))))
        return pd.Series(out)

    coded = classes.withColumn("dim", F.size("embedding"))
    coded = saved(coded.withColumn("codes", codes("embedding") if bits else F.array(F.lit(0).cast("long"))))
    met = coded.select("*", F.posexplode("codes").alias("table", "bucket"))
    key = ["table", "bucket", "dim"]
    # Buckets with many rows are cut into parts; each pair of parts is compared in its own group.
    large = met.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")).where("parts > 1")
    met = met.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    met = met.withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep", ignore_index=True)
        x, part = unit(group["embedding"]), group["part"].to_numpy()
        near = np.triu(x @ x.T >= cosine, 1)
        if group["low"].iat[0] != group["high"].iat[0]:
            near &= part[:, None] != part
        a, b = np.nonzero(near)
        code, t = np.array(group["codes"].tolist()), group["table"].iat[0]
        first = np.ones(len(a), dtype=bool)
        for earlier in range(t):  # a pair counts in the first table where it meets
            first &= code[a, earlier] != code[b, earlier]
        a, b = a[first], b[first]
        copies, rep = group["copies"].to_numpy(), group["rep"].to_numpy()
        links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        own = links > 0
        return pd.DataFrame({"rep": rep[own], "near": links[own].astype(np.int64), "root": rep[local_labels(len(x), a, b)][own]})

    fields = ["rep", "copies", "embedding", "codes", "table", "part", "low", "high"]
    found = saved(met.groupBy(*key, "low", "high").applyInPandas(lambda g: compare(g[fields]), "rep long, near long, root long"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    linked = classes.join(found.groupBy("rep").agg(F.sum("near").alias("near")), "rep", "left")
    linked = linked.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    linked = linked.select(
        "embedding", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id")
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return sound.join(linked, "embedding").drop("embedding").unionByName(alone)


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more; the smallest id of a group is kept."""
    return link_vectors(table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
