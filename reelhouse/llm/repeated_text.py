"""Removal of long passages that occur more than once, through a family of sorted suffix arrays.

Every window of ``length`` bytes picks one suffix that starts in it: the one whose
first bytes have the smallest hash. Equal windows pick equal suffixes, so only the
picked ones are indexed (about one per 80 bytes). A level of the index is a suffix
array: its suffixes in the order of their first 32 bytes, spread over files by range.

A new batch of documents is merged with all levels in that order, and one scan of
neighbours finds the suffixes that begin like another one. The new suffixes become a
level of their own and levels of equal size merge, where possible in that same pass, so
each suffix is rewritten only a logarithmic number of times. Suffixes with one beginning are ordered by
document too, so that a very frequent passage is divided among many tasks.

Suffixes that begin alike are compared on the text around them, by 64-bit fingerprints:
of the whole surroundings first, mostly in that same scan, then of each window. A beginning shared by very many
different surroundings is settled by counting window fingerprints instead.

Defined cases: a NULL text is empty; texts shorter than ``length`` stay whole; rows
repeated whole are copies of each other; a text of any length is read in slices;
an empty table gives an empty result; other columns of the input are kept, a column ``repeats`` is replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import joined, saved, table
from reelhouse.llm.similar_sets import mixed

BEGINNING, SLICE, GROUP_ROWS, CHUNK_ROWS = 32, 1 << 22, 4096, 1024
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
SUFFIX = "row long, first int, last int, lead int, around long, head binary"
ALIKE = "row long, first int, last int, lead int, around long, copied boolean, beginning long"
JUDGED = f"{SUFFIX}, beginning long, copied boolean, alike boolean"


@lru_cache(maxsize=8)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the fingerprint's base and of its inverse, modulo 2**64."""
    forth, back = np.full(size, BASE, dtype=np.uint64), np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    forth[0] = back[0] = 1
    return np.multiply.accumulate(forth), np.multiply.accumulate(back)


def picked_suffixes(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows (first and last start) that pick the same suffix.

    With each run: how far the suffix lies behind the first start, and the fingerprint
    of all text that the run's windows cover.
    """
    forth, back = powers(1 << max(16, (len(text) + 1).bit_length()))
    raw = np.frombuffer(text, dtype=np.uint8)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTES[raw] * forth[: len(raw)], out=sums[1:])
    grams = mixed((sums[BEGINNING:] - sums[:-BEGINNING]) * back[: len(sums) - BEGINNING])
    # Smallest gram of each window, leftmost among equals: the place fills the low bits.
    ranked = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width = length - BEGINNING + 1
    padded = np.full(-(-len(ranked) // width) * width, (1 << 64) - 1, dtype=np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    to_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(raw) - length + 1
    place = (np.minimum(to_right[:windows], to_left[width - 1 : width - 1 + windows]) & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.r_[0, np.flatnonzero(np.diff(place)) + 1]
    last = np.r_[first[1:] - 1, windows - 1]
    lead = place[first] - first
    around = mixed(mixed((sums[last + length] - sums[first]) * back[first], 1) + (lead * 512 + last - first).astype(np.uint64))
    return first, last, lead, around


def suffix_table(docs: DataFrame, length: int) -> DataFrame:
    """The picked suffixes of all documents (``row``, ``text``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, heads = [], []
            for row, text in zip(batch["row"], batch["text"]):
                raw = (text or "").encode("utf-8", "replace")
                for start in range(0, len(raw) - length + 1, SLICE):
                    first, last, lead, around = picked_suffixes(raw[start : start + SLICE + length - 1], length)
                    out.append((np.full(len(first), row), first + start, last + start, lead, around.view(np.int64)))
                    heads += [raw[at : at + BEGINNING] for at in (first + start + lead).tolist()]
            if out:
                columns = dict(zip(("row", "first", "last", "lead", "around"), map(np.concatenate, zip(*out))))
                yield pd.DataFrame(columns | {"head": heads})

    return docs.select("row", "text").mapInPandas(run, SUFFIX)


def in_order(suffixes: DataFrame, *ties: str) -> DataFrame:
    """Suffixes sorted by their text, over all partitions; equal beginnings by ``ties`` and place."""
    order = ["head", *ties, "row", "first"]
    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order)


def with_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mark (``copied``) those of sorted suffixes whose neighbour has the same text around it.

    A copy whose only partner is in another partition or an older level stays unmarked.
    """
    held = None
    for batch in joined(batches):
        if len(batch):
            rows = batch.assign(copied=False)
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            text = rows[["beginning", "around"]].to_numpy()
            same = (text[1:] == text[:-1]).all(axis=1)
            rows["copied"] |= np.r_[False, same] | np.r_[same, False]
            yield rows.iloc[:-1]
            held = rows.iloc[-1:]
    if held is not None:
        yield held


def judged_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mark (``alike``) those of sorted suffixes that a new one gives their first partner, and new ones with any partner.

    With one beginning, old suffixes come first. Two old ones were reported when the
    second arrived, so only a single old one is reported again. What lies beyond the ends
    of a partition isn't known and counts as a partner: a suffix too many does no harm.
    """
    held = None
    for batch in batches:
        if len(batch):
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # The last row waits for its neighbour; the one before it stays as its context.
            yield judged(rows, held is None or len(held) == 1, False)
            held = rows.iloc[-2:]
    if held is not None:
        yield judged(held, len(held) == 1, True)


def judged(rows: pd.DataFrame, starts: bool, ends: bool) -> pd.DataFrame:
    """Judge ``rows``: the first only if it ``starts`` the partition, the last only if it ``ends`` it."""
    key, new = rows["beginning"].to_numpy(), rows["new"].to_numpy(dtype=bool)
    same = key[1:] == key[:-1]
    before, after = np.r_[False, same], np.r_[same, True]
    newcomer = np.r_[same & new[1:], True]
    alike = np.where(new, before | after, newcomer & ~before)
    alike[0] = new[0] or newcomer[0]
    return rows.drop(columns="new").assign(alike=alike).iloc[0 if starts else 1 : len(rows) if ends else -1]


def judged_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both marks in one pass."""
    return judged_neighbours(with_copies(batches))


def alike_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Only the suffixes with a partner, copies marked."""
    return alike_neighbours(with_copies(batches))


def alike_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Only the marked suffixes."""
    return (rows[rows["alike"]].drop(columns="alike") for rows in judged_neighbours(batches))


class SuffixIndex:
    """Suffix arrays of growing size; adding a batch returns the suffixes that begin like another one."""

    def __init__(self, length: int = 200):
        self.length = length
        self.levels: list[tuple[int, DataFrame]] = []
        self.latest: DataFrame | None = None

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch (``row``, ``text``) and return the suffixes, old or new, that got a partner with the same beginning.

        Some are returned twice or without a partner.
        """
        if self.latest is not None:
            self.levels.append((1, saved(in_order(self.latest))))
            self.latest = None
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, saved(in_order(older.union(newer)))))
        # Written first: finding the ranges of the order reads the suffixes an extra time.
        new = saved(suffix_table(docs, self.length))
        merged = new.withColumn("new", F.lit(True))
        for _, level in self.levels:
            merged = merged.union(level.withColumn("new", F.lit(False)))
        merged = in_order(merged, "new", "around").withColumn("beginning", F.xxhash64("head"))
        if [size for size, _ in self.levels] in ([], [1]):
            # Everything so far belongs in one level: the pass that looks for partners writes it too.
            level = saved(merged.mapInPandas(judged_copies, JUDGED).drop("beginning"))
            self.levels = [(1 + len(self.levels), level.drop("alike", "copied"))]
            return level.where("alike").withColumn("beginning", F.xxhash64("head")).drop("head", "alike")
        self.latest = new
        return merged.drop("head").mapInPandas(alike_copies, ALIKE)


def window_prints(group: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all windows of each row, side by side by their distance to the suffix, and which exist."""
    reach = length - BEGINNING
    text = np.zeros((len(group), reach + length), dtype=np.uint8)
    lead, extra = group["lead"].to_numpy(), (group["last"] - group["first"]).to_numpy()
    for n, (around, start) in enumerate(zip(group["text"], reach - lead)):
        text[n, start : start + len(around)] = np.frombuffer(around, dtype=np.uint8)
    sums = np.zeros((len(group), reach + length + 1), dtype=np.uint64)
    np.cumsum(BYTES[text] * powers(1 << 16)[0][: reach + length], axis=1, out=sums[:, 1:])
    column = np.arange(reach + 1)
    exists = (column >= (reach - lead)[:, None]) & (column <= (reach - lead + extra)[:, None])
    key = mixed(group["beginning"].to_numpy().view(np.uint64))[:, None]
    return mixed(sums[:, length:] - sums[:, : reach + 1] + key + column.astype(np.uint64)), exists


def spans(found: np.ndarray, group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Covered bytes of each row from the windows found elsewhere too."""
    edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, start = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    base = (group["first"] + group["lead"]).to_numpy()[row] - (length - BEGINNING)
    return pd.DataFrame({"row": group["row"].to_numpy()[row], "start": base + start, "end": base + end - 1 + length})


def repeated_spans(alike: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and ``end`` of all text in windows that also start elsewhere."""
    # A suffix may be listed twice, so two places are what makes a copy: n is 1 for one place and 2 for more.
    place = F.struct("row", "first", "last", "lead")
    several = F.when(F.min(place) == F.max(place), 1).otherwise(2).cast("long").alias("n")
    classes = saved(alike.groupBy("beginning", "around").agg(several, F.min(place).alias("place")))
    # Most copies were seen side by side in the suffix array; only the others are looked up.
    rest = alike.where("not copied").join(classes.where("n > 1").select("beginning", "around"), ["beginning", "around"], "left_semi")
    whole = alike.where("copied").unionByName(rest).select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # Beginnings with different surroundings: fetch the text around one suffix of each kind.
    mixed_keys = classes.groupBy("beginning").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    open_kinds = classes.join(mixed_keys.select("beginning", "kinds"), "beginning").select("place.*", "beginning", "n", "kinds")
    wanted = open_kinds.groupBy("row").agg(F.collect_list(F.struct("first", "last", "lead", "beginning", "n", "kinds")).alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, text, places in zip(batch["row"], batch["text"], batch["places"]):
                raw = text.encode("utf-8", "replace")
                rows += [(row, *(p[c] for c in ("first", "last", "lead", "beginning", "n", "kinds")), raw[p["first"] : p["last"] + length]) for p in places]
            yield pd.DataFrame(rows, columns=["row", "first", "last", "lead", "beginning", "n", "kinds", "text"])

    kind = "row long, first int, last int, lead int, beginning long, n long, kinds long, text binary"
    around = saved(docs.select("row", "text").join(wanted, "row").mapInPandas(cut, kind))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            last = batch["beginning"].iat[-1] if len(batch) else None
            rest = batch[batch["beginning"] == last]
            yield settle(batch[batch["beginning"] != last])
        if rest is not None:
            yield settle(rest)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        out, key = [pd.DataFrame({"row": [], "start": [], "end": []}, dtype=np.int64)], rows["beginning"].to_numpy()
        bounds = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)]
        ends = bounds[np.r_[np.flatnonzero(np.diff(bounds // CHUNK_ROWS)), len(bounds) - 1]]
        for start, end in zip(np.r_[0, ends[:-1]], ends):
            if end > start:
                part = rows.iloc[start:end]
                prints, exists = window_prints(part, length)
                # Windows that don't exist get numbers of their own, which match nothing.
                prints = np.where(exists, prints, mixed(np.arange(prints.size, dtype=np.uint64).reshape(prints.shape), 9))
                order = np.argsort(prints, axis=0)
                ranked = np.take_along_axis(prints, order, axis=0)
                same, found = np.zeros(prints.shape, dtype=bool), np.zeros(prints.shape, dtype=bool)
                same[1:] = ranked[1:] == ranked[:-1]
                same[:-1] |= same[1:].copy()
                np.put_along_axis(found, order, same, axis=0)
                out.append(spans(found & exists & (part["n"] == 1).to_numpy()[:, None], part, length))
        return pd.concat(out)

    few = around.where(F.col("kinds") <= GROUP_ROWS).repartition("beginning").sortWithinPartitions("beginning")
    found = few.mapInPandas(compare, "row long, start int, end int")

    def list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                prints, exists = window_prints(part, length)
                n, column = np.nonzero(exists)
                start = (part["first"] + part["lead"]).to_numpy()[n] - (length - BEGINNING) + column
                yield pd.DataFrame({"row": part["row"].to_numpy()[n], "start": start, "print": prints[n, column].view(np.int64)})

    windows = around.where(F.col("kinds") > GROUP_ROWS).mapInPandas(list_windows, "row long, start int, print long")
    again = windows.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    many = windows.join(again, "print").select("row", "start", (F.col("start") + length).alias("end"))
    return whole.union(found).union(many)


def remove_repeats(docs: DataFrame, length: int = 200, batches: int = 3) -> DataFrame:
    """Add ``repeats`` to every document: ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if any string of ``length`` bytes that covers it also starts
    elsewhere, in the same document or another; strings are judged on the input.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text).alias("row"), text.alias("text"), F.struct("*").alias("input"))
    index, alike = SuffixIndex(length), None
    for batch in range(batches):
        found = index.add(rows.where(F.pmod("row", F.lit(batches)) == batch))
        alike = found if alike is None else alike.union(found)
    alike = saved(alike)
    copied = rows.groupBy("row").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end")).where(f"n > 1 and end >= {length}")
    found = repeated_spans(alike, rows, length).union(copied.select("row", F.lit(0), "end"))
    per_row = found.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans_ in zip(texts, found):
            raw, kept, at, runs = text.encode("utf-8", "replace"), [], 0, 0
            reach = -1
            for start, end in sorted((s["start"], s["end"]) for s in (spans_ if spans_ is not None else ())):
                if start > reach:
                    runs += 1
                    kept.append(raw[at:start])
                reach = at = max(reach, end)
            kept.append(raw[at:])
            left = b"".join(kept)
            out.append((left, len(raw), len(raw) - len(left), runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    done = rows.join(per_row, "row", "left").withColumn("repeats", cut("text", "spans"))
    return done.select(*(F.col("input")[c].alias(c) for c in docs.columns if c != "repeats"), "repeats")


def removed_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove every repeated passage of 200 bytes or more from all documents; the rest is returned as a digest."""
    done = remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return done.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
