"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Two sets whose similarity reaches the threshold differ in at most H elements. The
shingles are hashed into more than H segments, so at least one segment agrees:
that is how similar documents find each other (a pigeonhole over the universe).

- Segments are numbered per band of set sizes. A document is indexed in the band of
  its own size and, if larger sets there may be similar, in the next one. Of a pair,
  the larger set looks for the smaller.
- A few segments also match if they differ by one element, through all versions with
  one element removed. They count for two, so the larger set can leave some segments
  out; it leaves out those where a match says least, which most documents share.

Candidates are narrowed by parity sketches (each differing element flips at most one
bit, so a sketch never rules out a similar pair), then checked on the full sets. A
sketch has about as many bits as its set has elements, so it tells long texts apart
as well as short ones; of two lengths, the longer one is folded.
First each document is compared with its closest partner. Once
those links have joined the large groups, only pairs across groups are left to
check, so a large group of near copies never yields all its pairs.

Defined cases: equal sets are compared once; a NULL or empty text has no shingles
and links with nothing; a text shorter than a shingle is one shingle; documents of
any length are used whole; other columns are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import LOWER, saved, table
from reelhouse.llm.components import connected_components
from reelhouse.session import materialize

BAND_GROWTH, SKETCH_WORDS, BLOCK_ROWS = 1.5, 128, 1024
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers (two multiplications and shifts)."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for m in MIX:
        x = (x ^ (x >> np.uint64(30))) * m
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` neighbouring words."""
    found = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mixed(total + hashes[k : k + len(total)], k)
    return np.unique(total)


class Partition:
    """Bands, segments and matching rules for one similarity threshold in per cent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, int(self.bounds[-1] * BAND_GROWTH)))

    def differences(self, size: int) -> int:
        """Most elements in which a set of this size can differ from a similar set that isn't larger."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of a set, and which of them it uses to look for smaller sets."""
        size = len(shingles)
        band = int(np.searchsorted(self.bounds, size, side="right")) - 1
        own = self.in_band(shingles, band, True)
        upper = [band + 1] if self.bounds[band + 1] * self.percent <= size * 100 else []
        while upper and self.bounds[upper[-1] + 1] * self.percent <= size * 100:
            upper.append(upper[-1] + 1)
        parts = [own, *(self.in_band(shingles, b, False) for b in upper)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def in_band(self, shingles: np.ndarray, band: int, looks: bool) -> tuple[np.ndarray, np.ndarray]:
        most = self.differences(self.bounds[band + 1] - 1)
        segments = most + 1
        double = 0 if most == 0 else 1 + segments // 32
        values = mixed(shingles, 1)
        at = (values % np.uint64(segments)).astype(np.int64)
        sums = np.zeros(segments, dtype=np.uint64)
        np.add.at(sums, at, values)
        salt = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32), 2)
        signature = mixed(sums + salt)
        # The first segments also come with one element removed.
        first = at < double
        removed = mixed((sums + salt)[at[first]] - values[first])
        use = np.zeros(segments, dtype=bool)
        if looks:
            counts = np.where(np.arange(segments) < double, 2, 1)
            # Elements that a match must have in common: the fewer, the more documents share it.
            common = np.bincount(at, minlength=segments) - (counts - 1)
            order = np.argsort(-common, kind="stable")
            # Together the segments must count for more than this set's own limit of differences.
            enough = np.searchsorted(counts[order].cumsum(), self.differences(len(shingles)) + 1) + 1
            use[order[:enough]] = True
        return np.r_[signature, removed], np.r_[use, use[at[first]]]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the number of elements hashed to each of the sketch's bits, a power of two of them."""
    bits = 64 * min(SKETCH_WORDS, 1 << max(0, (len(shingles) - 1).bit_length() - 6))
    odd = np.bincount((mixed(shingles, 3) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded(sketches: np.ndarray) -> np.ndarray:
    """Sketches as the rows of a matrix, all folded to the length of the shortest one."""
    words = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(x.reshape(-1, words)) if len(x) > words else x for x in sketches]).view(np.uint64)


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set size, 128-bit set digest, sketch and signatures (looking ones apart)."""
    rule = Partition(percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part, rows = batch.iloc[first : first + 1000], []
                for text in part["text"]:
                    s = shingle_set(text, words)
                    if not len(s):
                        rows.append((0, b"", None, None, None))
                        continue
                    found, use = rule.signatures(s)
                    rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), sketch(s), found[use].view(np.int64), found[~use].view(np.int64)))
                out = pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch", "looking", "waiting"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    kind = "doc_id long, n_shingles long, digest binary, sketch array<long>, looking array<long>, waiting array<long>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(run, kind)


def candidate_pairs(members: DataFrame, percent: int, across: bool) -> DataFrame:
    """Pairs ``a``, ``b`` that share a signature and may be similar by size and sketch.

    Signatures that many documents share are cut into blocks of rows, compared
    block by block. With ``across``, all pairs from different groups; otherwise for
    each document only the closest of those it looks for.
    """
    parts = members.groupBy("signature").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")).where("parts > 1")
    rows = members.join(parts, "signature", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")))
    if across:
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    else:
        rows = rows.withColumn("other", F.col("part"))
    rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None and len(rest):
                batch = pd.concat([rest, batch], ignore_index=True)
            key = batch[["signature", "low", "high"]].to_numpy()
            cuts = np.r_[0, np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1] if len(batch) else np.zeros(1, int)
            yield pairs(batch.iloc[: cuts[-1]], cuts)
            rest = batch.iloc[cuts[-1] :]
        if rest is not None and len(rest):
            yield pairs(rest, np.array([0, len(rest)]))

    def pairs(batch: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
        found = []
        if len(batch):
            doc, size, looks, group, part, low, high = (batch[c].to_numpy() for c in ("doc", "n_shingles", "looks", "component_id", "part", "low", "high"))
            sketches = batch["sketch"].to_numpy()
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start < 2 or not looks[start:end].any():
                    continue
                at = np.arange(start, end)
                hunters, bits = at[looks[start:end]], folded(sketches[start:end])
                for few in np.array_split(hunters, len(hunters) * len(at) * bits.shape[1] // 3_000_000 + 1):
                    gap = np.bitwise_count(bits[few - start][:, None] ^ bits).sum(2, dtype=np.int64)
                    a, b = size[few][:, None], size[at]
                    ok = (a >= b) & (100 * b >= percent * a) & (gap * (100 + percent) <= (a + b) * (100 - percent)) & (doc[few][:, None] != doc[at])
                    ok &= group[few][:, None] != group[at]
                    if low[start] != high[start]:
                        ok &= part[few][:, None] != part[at]
                    if not across:
                        ok &= (a > b) | (doc[few][:, None] > doc[at])
                        best = np.where(ok, gap, 1 << 30).argmin(1)
                        keep = ok[np.arange(len(few)), best]
                        found.append(np.c_[doc[few][keep], doc[at[best[keep]]], gap[np.arange(len(few)), best][keep]])
                    else:
                        x, y = np.nonzero(ok)
                        found.append(np.c_[doc[few[x]], doc[at[y]], gap[x, y]])
        rows = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
        return pd.DataFrame(rows, columns=["a", "b", "gap"]).drop_duplicates()

    key = ["signature", "low", "high"]
    columns = [*key, "part", "doc", "n_shingles", "looks", "component_id", "sketch"]
    found = rows.select(*columns).repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a long, b long, gap long")
    if across:
        return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return found.groupBy("a").agg(F.min_by("b", F.struct("gap", "b")).alias("b"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        known = lru_cache(maxsize=256)(lambda text: shingle_set(text, words))
        out = []
        for x, y in zip(first, second):
            a, b = known(x), known(y)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    # Only texts in a pair are shuffled with the pairs.
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = saved(docs.select("doc_id", F.col("text").cast("string")).join(wanted, "doc_id", "left_semi"))
    pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return pairs.where(similar("text_a", "text_b")).select("a", "b")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) per document."""
    sets = saved(describe_sets(docs, words, percent))
    classes = saved(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc")))
    about = saved(sets.select(F.col("doc_id").alias("doc"), "n_shingles", "sketch").join(classes.select("doc"), "doc", "left_semi"))
    held = sets.select(F.col("doc_id").alias("doc"), F.xxhash64("digest").alias("set"), "looking", "waiting")
    rows = held.select("doc", "set", F.explode("looking").alias("signature"), F.lit(True).alias("looks")).union(
        held.select("doc", "set", F.explode("waiting"), F.lit(False))
    )
    # One shuffle finds the shared signatures and keeps their rows. Copies of one set don't make a signature shared.
    own = Window.partitionBy("signature")
    seen = {"low": F.min("set").over(own), "high": F.max("set").over(own), "sought": F.max("looks").over(own)}
    found = rows.withColumns(seen).where("low <> high and sought").select("doc", "signature", "looks")
    # Written first, so that Spark can split the join where very many documents share a signature.
    shared = saved(found.join(about.select("doc"), "doc", "left_semi"))
    members = shared.join(about, "doc").withColumn("component_id", F.col("doc"))
    links = materialize(similar_pairs(saved(candidate_pairs(members, percent, False)), docs, words, percent))
    groups = connected_components(links)
    # Only signatures that still lead from one group to another are looked at again.
    grouped = shared.join(groups.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component_id", F.coalesce("component_id", "doc"))
    across = grouped.groupBy("signature").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    grouped = saved(grouped.join(across.where("low <> high").select("signature"), "signature"))
    more = similar_pairs(saved(candidate_pairs(grouped.join(about, "doc"), percent, True)), docs, words, percent)
    groups = connected_components(links.union(more))
    named = classes.join(groups.withColumnRenamed("id", "doc"), "doc", "left").select("digest", F.coalesce("component_id", "doc").alias("component_id"))
    return sets.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group; documents without an id stay."""
    groups = similar_documents(docs.where("doc_id is not null"), words, percent)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a similarity of at least 0.9."""
    return similar_documents(table(spark, root, "documents"), words=3, percent=90)
