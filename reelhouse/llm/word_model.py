"""Language-model scores by prediction by partial matching.

The model predicts each byte of the running text, and the text's end, from the
``ORDER`` bytes before it, across word boundaries. If a byte never followed that
context in the training texts, the model escapes to the context without its oldest
byte, and so on down to an even choice. The chance of an escape is estimated from
the number of different bytes seen in a context, and bytes that the longer context
would have predicted are excluded below it. After every byte the model starts again
from the longest context. Texts are compared in lower case, with one space between
words.

Counts come from all training documents. Documents are read in blocks; each block
keeps its own list of distinct words and of distinct contexts with the byte that
follows, so both are shuffled once per block, not once per document. No task needs
the whole model: contexts are dealt out by their latest bytes, by more of them where
many contexts end alike, and only the counts of the short contexts that several
tasks need go to every task.

Defined cases: a NULL or empty text has only its end; long texts and words are
scored whole; without training documents the model is the even choice; repeated
rows are separate documents; other columns are not returned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import LOWER, fold, saved, table

ORDER = 5  # with the byte that follows and a document's number, a context fills 64 bits
BLOCK_BYTES, CHUNK_BYTES, CHUNK_DOCS = 64 << 20, 2 << 20, 1 << 16
SHARD_ROWS, CROWDED = 50_000, 10_000
END = b"\xff"  # never part of UTF-8
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]  # context and next byte, how often, log10 chance after an escape


def followed_contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts with the byte that follows, the first place of each in the sorted list of all, and that list's documents.

    The latest byte of a context comes first and the byte that follows it last, so
    contexts that end alike are neighbours.
    """
    gap = END * ORDER
    raw = np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    predicted = raw != END[0]
    predicted[np.cumsum(lengths + ORDER)] = True
    key = np.zeros(len(raw) - ORDER, dtype=np.uint64)
    for back in (*range(1, ORDER + 1), 0):
        key <<= np.uint64(8)
        key |= raw[ORDER - back : len(raw) - back]
    key = key[predicted[ORDER:]] << np.uint64(16) | np.repeat(np.arange(len(texts), dtype=np.uint64), lengths + 1)
    key.sort()
    grams = (key >> np.uint64(16)).view(np.int64)
    first = np.r_[0, np.flatnonzero(grams[1:] != grams[:-1]) + 1]
    return grams[first], first, (key & np.uint64(0xFFFF)).astype(np.int64)


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their counts."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, n, len(found)).astype(np.int64)


class Block:
    """Documents with their distinct words and followed contexts, and how often each occurs in training texts."""

    def __init__(self):
        self.size, self.doc_id, self.texts, self.words, self.trained = 0, [], [], {}, []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, rows: list[tuple]) -> None:
        texts = [r[2] for r in rows]
        for _, training, text in rows:
            for word in text.split():
                k = self.words.setdefault(word, len(self.words))
                if k == len(self.trained):
                    self.trained.append(0)
                self.trained[k] += training
        grams, first, doc = followed_contexts(texts)
        self.parts.append((grams, np.add.reduceat(np.array([r[1] for r in rows], dtype=np.int64)[doc], first)))
        if len(self.parts) > 8:
            self.parts = [summed(*map(np.concatenate, zip(*self.parts)))]
        raw = END.join(texts)
        self.texts.append(len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True))
        self.doc_id.append([r[0] for r in rows])
        self.size += len(raw)

    def frame(self) -> pd.DataFrame:
        grams, seen = summed(*map(np.concatenate, zip(*self.parts)))
        return pd.DataFrame({
            "block": [uuid.uuid4().int >> 65], "doc_id": [self.doc_id], "texts": [self.texts],
            "words": [list(self.words)], "trained": [self.trained], "grams": [grams], "seen": [seen],
        })


def text_blocks(docs: DataFrame) -> DataFrame:
    """The documents in blocks of many texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, rows, size = Block(), [], 0
        for batch in batches:
            for doc_id, training, text in zip(batch["doc_id"].astype(object), batch["training"], batch["text"]):
                plain = b" ".join((text or "").encode("utf-8", "replace").translate(LOWER).split())
                rows.append((None if pd.isna(doc_id) else int(doc_id), bool(training), plain))
                size += len(plain)
                if size > CHUNK_BYTES or len(rows) == CHUNK_DOCS:
                    block.add(rows)
                    rows, size = [], 0
                    if block.size > BLOCK_BYTES:
                        yield block.frame()
                        block = Block()
        if rows:
            block.add(rows)
        if block.parts:
            yield block.frame()

    kind = "block long, doc_id array<array<long>>, texts array<binary>, words array<binary>, trained array<long>, grams array<long>, seen array<long>"
    return docs.mapInPandas(run, kind)


def chances(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, left: np.ndarray, after: np.ndarray) -> np.ndarray:
    """log10 chance of a byte seen ``n`` times among ``total`` of ``kinds`` different bytes, with ``left`` not excluded."""
    escape = np.where(kinds == left, 0, kinds)  # every byte left was seen: no escape
    whole = np.maximum(total + escape, 1)
    return np.where(n > 0, np.log10(np.maximum(n, 1) / whole), np.where(total > 0, np.log10(np.maximum(escape, 1) / whole), 0) + after)


def after_escape(shorter: Counts, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log10 chance of each key's byte once its context is left for the one a byte shorter, which must be in ``shorter``."""
    if not len(keys):
        return np.zeros(0)
    above, n_above, after = shorter
    at = np.searchsorted(above, keys >> 16 << 8 | keys & 255)
    node = np.unique(above >> 8, return_inverse=True)[1]
    total, kinds = np.bincount(node, n_above), np.bincount(node, n_above > 0)
    own = np.unique(keys >> 8, return_inverse=True)[1]
    gone, gone_kinds = np.bincount(own, n_above[at] * (n > 0))[own], np.bincount(own, n > 0)[own]
    return chances(n_above[at], total[node[at]] - gone, kinds[node[at]] - gone_kinds, 256 - gone_kinds, after[at])


def score_contexts(grams: np.ndarray, n: np.ndarray, shared: list[Counts]) -> tuple[np.ndarray, np.ndarray]:
    """The followed contexts in order and the log10 chance of the byte that follows each.

    ``shared`` has, by length, the counts of the contexts whose extensions are not all
    in ``grams``; all others must lie here as a whole.
    """
    longer = shared[0]
    for length in range(1, ORDER + 1):
        keys, counts = summed(context(grams, length) << 8 | grams & 255, n)
        whole = ~np.isin(keys >> 8, shared[length][0] >> 8)
        keys, counts = keys[whole], counts[whole]
        own = keys, counts, after_escape(longer, keys, counts)
        both = [np.concatenate(x) for x in zip(own, shared[length])]
        order = np.argsort(both[0], kind="stable")
        longer = tuple(x[order] for x in both)
    keys, counts, after = own
    node = np.unique(keys >> 8, return_inverse=True)[1]
    total, kinds = np.bincount(node, counts, 1), np.bincount(node, counts > 0, 1)
    return keys, chances(counts, total[node], kinds[node], np.full(len(keys), 256), after)


def context(gram: F.Column | np.ndarray, length: int) -> F.Column | np.ndarray:
    """The latest ``length`` bytes before the byte that follows."""
    by = 8 * (ORDER - length + 1)
    return gram >> by if isinstance(gram, np.ndarray) else F.shiftright(gram, by)


def shared_contexts(grams: DataFrame, most: int = CROWDED) -> list[Counts]:
    """Counts of the empty context and of each with more than ``most`` rows, which is split by a longer one."""
    shared: list[Counts] = []
    for length in range(ORDER + 1):
        keys = n = np.zeros(0, dtype=np.int64)
        if length < ORDER and (not shared or len(shared[-1][0])):
            rows = grams.withColumn("context", context(F.col("gram"), length))
            if length:
                crowded = rows.groupBy("context").count().where(F.col("count") > most)
                rows = rows.join(F.broadcast(crowded), "context", "left_semi")
            key = F.shiftleft("context", 8).bitwiseOR(F.col("gram").bitwiseAND(255))
            found = rows.groupBy(key.alias("key")).agg(F.sum("n").alias("n")).toPandas().sort_values("key")
            keys, n = found["key"].to_numpy(dtype=np.int64), found["n"].to_numpy(dtype=np.int64)
        even = np.full(len(keys), -np.log10(max(256 - np.count_nonzero(n), 1)))
        shared.append((keys, n, after_escape(shared[-1], keys, n) if shared else even))
    return shared


def with_home(grams: DataFrame, shared: Broadcast) -> DataFrame:
    """Add ``home``, the shortest context of each row that isn't shared; its rows must stay together."""

    @F.pandas_udf("long")
    def home(gram: pd.Series) -> pd.Series:
        keys = gram.to_numpy()
        found = context(keys, 1) | 1 << 56
        for length in range(1, ORDER):
            crowded = np.isin(context(keys, length), shared.value[length][0] >> 8)
            found = np.where(crowded, context(keys, length + 1) | length + 1 << 56, found)
        return pd.Series(found)

    return grams.withColumn("home", home("gram"))


def score_texts(docs: DataFrame, training: F.Column) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10).

    The base score is that of single words with smoothed counts.
    """
    rows = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), F.col("text").cast("string"))
    blocks = saved(text_blocks(rows))
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "w"))
    words = words.select("block", "place", F.col("w.words").alias("word"), F.col("w.trained").alias("n"))
    vocabulary = saved(words.groupBy("word").agg(F.sum("n").alias("n")))
    ends = rows.where("training").count()
    tokens, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    whole = tokens + 0.1 * (kinds + 1)

    pairs = blocks.select(F.explode(F.arrays_zip("grams", "seen")).alias("g")).select(F.col("g.grams").alias("gram"), F.col("g.seen").alias("n"))
    grams = saved(pairs.groupBy("gram").agg(F.sum("n").alias("n")))
    shared = docs.sparkSession.sparkContext.broadcast(shared_contexts(grams))

    def score_shard(shard: pd.DataFrame) -> pd.DataFrame:
        keys, score = score_contexts(shard["gram"].to_numpy(), shard["n"].to_numpy(), shared.value)
        return pd.DataFrame({"gram": keys, "value": score})

    shard = F.pmod(F.xxhash64("home"), F.lit(grams.count() // SHARD_ROWS + 1))
    scored = with_home(grams, shared).withColumn("shard", shard).groupBy("shard").applyInPandas(lambda g: score_shard(g[["gram", "n"]]), "gram long, value double")
    # Both lists of a block in one table: words by their place, below zero, and followed contexts.
    known = words.select("block", "place", "word").join(vocabulary, "word").select(F.col("block").alias("of_block"), (-1 - F.col("place")).cast("long").alias("key"), F.col("n").cast("double").alias("value"))
    back = blocks.select(F.col("block").alias("of_block"), F.explode("grams").alias("gram")).join(scored, "gram")
    back = back.select("of_block", F.col("gram").alias("key"), "value").union(known)

    def add_up(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("key")
        key, value = found["key"].to_numpy(), found["value"].to_numpy()
        split = np.searchsorted(key, 0)
        counts, key, value = value[:split][::-1], key[split:], value[split:]
        base, place, out = np.log10((counts + 0.1) / whole), {}, []
        for doc_ids, packed in zip(block["doc_id"].iat[0], block["texts"].iat[0]):
            texts = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True).split(END)
            split_up = [text.split() for text in texts]
            at = np.array([place.setdefault(w, len(place)) for text in split_up for w in text], dtype=np.int64)
            n = np.fromiter(map(len, split_up), dtype=np.int64, count=len(texts))
            of = np.repeat(np.arange(len(texts)), n)
            grams, first, doc = followed_contexts(texts)
            score = np.repeat(value[np.searchsorted(key, grams)], np.diff(first, append=len(doc)))
            out.append(pd.DataFrame({
                "doc_id": pd.array(doc_ids, dtype="Int64"), "n_tokens": n + 1,
                "n_known": np.bincount(of, counts[at] > 0, len(texts)).astype(np.int64) + (ends > 0), "train_tokens": tokens,
                "base_score": np.bincount(of, base[at], len(texts)) + np.log10((ends + 0.1) / whole), "score": np.bincount(doc, score, len(texts)),
            }))
        return pd.concat(out)

    kind = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.select("block", "doc_id", "texts").groupBy("block").cogroup(back.groupBy("of_block")).applyInPandas(add_up, kind)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one fold in ten is held out of the counts."""
    scores = score_texts(table(spark, root, "documents"), fold("doc_id", 10) != 0)
    return scores.withColumn("held_out", F.coalesce(fold("doc_id", 10) == 0, F.lit(False)))
