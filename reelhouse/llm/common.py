"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import new_work_dir

# ASCII lower-casing for bytes; other bytes stay as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Words are runs of ASCII letters, digits and all non-ASCII characters, lower-cased; the rest becomes a space.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)


# How many rows Python gets at once: Spark's default of 10,000 long texts would not fit beside the JVM.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table; from then on the session hands rows to Python in small batches, unless it sets a size itself."""
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it from there.

    This cuts the lineage: what follows never recomputes the Python work behind
    ``df``, also when executors are lost.
    """
    path = new_work_dir(df.sparkSession, "llm")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def bounded_sample(labelled: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of a narrow id table, chosen by a hash of the row."""
    return labelled.orderBy(F.xxhash64(*labelled.columns), *labelled.columns).limit(limit)


def fit_once(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes | None:
    """Fit a model on a bounded sample inside one task; only the model reaches the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if frames:
            yield pd.DataFrame({"model": [fit(pd.concat(frames, ignore_index=True))]})

    rows = sample.repartition(1).mapInPandas(run, "model binary").collect()
    return bytes(rows[0]["model"]) if rows else None


def slices(sizes: np.ndarray, most: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of rows whose sizes sum to about ``most``; a larger row gets its own end."""
    group = np.cumsum(sizes) // most
    cuts = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)]
    return (slice(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def joined(batches: Iterator[pd.DataFrame], rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Put batches of narrow rows together until they have at least ``rows`` rows."""
    parts: list[pd.DataFrame] = []
    for batch in batches:
        parts.append(batch)
        if sum(map(len, parts)) >= rows:
            yield pd.concat(parts, ignore_index=True)
            parts = []
    if parts:
        yield pd.concat(parts, ignore_index=True)


def text_blocks(items: DataFrame, most_bytes: int = 1 << 26) -> Iterator[list[tuple]]:
    """A query table's rows (``item_id`` and the bytes of ``text``) in blocks of about ``most_bytes`` of text.

    The size is summed first, so a table of any size reaches the tasks in pieces
    that fit; there is always at least one block.
    """
    rows = items.select("item_id", F.col("text").cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // most_bytes
    for k in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        yield [(r["item_id"], bytes(r["text"] or b"")) for r in own]


def numbered_words(texts: list[bytes | None], known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, 0 for words not in ``known`` and -1 after each text, and where each text ends.

    ``known`` numbers words from 1.
    """
    words = b" | ".join([*((t or b"").translate(WORDS) for t in texts), b""]).split()
    numbers = np.fromiter(map((known | {b"|": -1}).get, words, repeat(0)), dtype=np.int64, count=len(words))
    return numbers, np.flatnonzero(numbers == -1)
