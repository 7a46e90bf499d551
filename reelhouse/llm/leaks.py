"""Removal of benchmark text from training documents.

Every run of ``width`` consecutive words of a benchmark item is a window; an item
with fewer words is one window. The windows' hashes are broadcast in blocks of
bounded size, and each document is scanned once per block: a hit is compared word
by word before it counts. All words inside any occurrence of a window are hit.

Defined cases: a NULL or empty text has no words and no hits; an empty benchmark
hits nothing; items without an id are found but not named; repeated rows get equal
results; other columns stay, a column ``leaks`` is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import WORDS, numbered_words, saved, slices, table, text_blocks

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOUND = "struct<n_words:long,n_hit:long,runs:array<long>,items:array<string>>"


def window_hashes(windows: np.ndarray, salt: int) -> np.ndarray:
    """Polynomial hashes of rows of word numbers."""
    total = np.zeros(len(windows), dtype=np.uint64)
    for column in windows.T.astype(np.uint64):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * salt) + column
    return total


class WindowIndex:
    """The distinct windows of a block of items, found by hash, and the items that hold them."""

    def __init__(self, items: list[tuple], width: int):
        ids = [None if i is None else str(i) for i, _ in items]
        self.known: dict[bytes, int] = {}
        texts: list[np.ndarray] = []
        for _, text in items:
            words = text.translate(WORDS).split()
            texts.append(np.array([self.known.setdefault(w, len(self.known) + 1) for w in words], dtype=np.int64))
        self.by_size = {}
        for size in {min(width, len(t)) for t in texts} - {0}:
            own = [k for k, t in enumerate(texts) if min(width, len(t)) == size]
            parts = [np.lib.stride_tricks.sliding_window_view(texts[k], size) for k in own]
            windows, at = np.unique(np.concatenate(parts), axis=0, return_inverse=True)
            holders: list[set[str]] = [set() for _ in windows]
            for window, k in zip(at.ravel().tolist(), np.repeat(own, [len(p) for p in parts]).tolist()):
                if ids[k] is not None:
                    holders[window].add(ids[k])
            salt = 0
            while len(np.unique(keys := window_hashes(windows, salt))) < len(keys):
                salt += 1  # two windows with one hash: take another hash
            order = np.argsort(keys)
            self.by_size[size] = (salt, keys[order], windows[order], [holders[k] for k in order])

    def find(self, texts: list[bytes | None], before: list[np.ndarray], named: list[list[str]]) -> list[tuple]:
        """For each text its number of words, hit words, runs of hit words (start and end by turns) and items.

        ``before`` and ``named`` are the runs and items that other blocks have found.
        """
        words, ends = numbered_words(texts, self.known)
        starts = np.r_[0, ends[:-1] + 1]
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        items = [set(n) for n in named]
        for k, runs in enumerate(before):
            np.add.at(edges, starts[k] + runs[::2], 1)
            np.add.at(edges, starts[k] + runs[1::2], -1)
        unknown = np.r_[0, np.cumsum(words <= 0)]
        for size, (salt, keys, windows, holders) in self.by_size.items():
            first = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(words) >= size else np.empty(0, dtype=np.int64)
            seen = words[first[:, None] + np.arange(size)]
            hashes = window_hashes(seen, salt)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == hashes)
            hit = hit[(windows[at[hit]] == seen[hit]).all(1)]
            np.add.at(edges, first[hit], 1)
            np.add.at(edges, first[hit] + size, -1)
            for doc, window in np.unique(np.c_[np.searchsorted(ends, first[hit]), at[hit]], axis=0).tolist():
                items[doc] |= holders[window]
        inside = np.r_[False, np.cumsum(edges[:-1]) > 0, False]
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        of = np.searchsorted(turns, np.r_[starts, len(words)])
        out = []
        for k, n in enumerate((ends - starts).tolist()):
            runs = turns[of[k] : of[k + 1]] - starts[k]
            out.append((n, int((runs[1::2] - runs[::2]).sum()), runs, sorted(items[k])))
        return out


def scan(index: WindowIndex) -> Callable[..., Column]:
    """A column function that adds what ``index`` finds in a text to what was found before."""
    none = np.empty(0, dtype=np.int64)

    def find(text: pd.Series, runs: pd.Series, named: pd.Series) -> pd.DataFrame:
        rows = []
        for part in slices(text.map(lambda t: len(t or b"") + 100).to_numpy()):
            before = [none if r is None else np.asarray(r) for r in runs[part]]
            rows += index.find(list(text[part]), before, [[] if i is None else list(i) for i in named[part]])
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "runs", "items"])

    return F.pandas_udf(find, FOUND)


def with_leaks(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Add ``leaks``: the number of words, of hit words, their runs and the ids of the benchmark items found.

    ``items`` holds ``item_id`` and ``text``.
    """
    out = docs.drop("leaks").withColumn("leaks", F.lit(None).cast(FOUND))
    for n, block in enumerate(text_blocks(items)):
        # One block's windows in memory at a time: what it found is written before the next one starts.
        out = saved(out) if n else out
        found = scan(WindowIndex(block, width))(F.col("text").cast("binary"), F.col("leaks.runs"), F.col("leaks.items"))
        out = out.withColumn("leaks", found)
    return out


def without_leaks(docs: DataFrame, items: DataFrame, width: int = 10, whole: bool = False) -> DataFrame:
    """Cut the hit words from every text, or with ``whole`` drop the documents that have any."""
    found = with_leaks(docs, items, width)
    if whole:
        return found.where("leaks.n_hit = 0").drop("leaks")

    def cut(text: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for t, own in zip(text, runs):
            if own is not None and len(own):
                at = [m.span() for m in WORD.finditer(t)]
                ends = [0, *(x for a, b in zip(own[::2], own[1::2]) for x in (at[a][0], at[b - 1][1])), len(t)]
                t = b"".join(t[a:b] for a, b in zip(ends[::2], ends[1::2]))
            out.append(t if t is None else t.decode("utf-8", "replace"))
        return pd.Series(out, dtype=object)

    clean = F.pandas_udf(cut, "string")(F.col("text").cast("binary"), F.col("leaks.runs"))
    return found.withColumn("text", clean).select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in runs of ten words that also occur in a benchmark item."""
    found = with_leaks(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )
