"""Packing of token sequences along a space-filling curve.

Documents get a few coordinates by projecting their hashed token counts, and a
Hilbert key from those. Range-sorted by the key, similar documents lie next to
each other; each range of the curve is then cut into sequences of the wanted
length. Documents are cut wherever a sequence is full. The end of a range is cut
into lengths that are powers of two, so no sequence needs padding.

Defined cases: a NULL or empty text is the end token alone; a document longer
than a sequence spans several; equal texts have equal keys and are spread over
ranges by a hash of their row; other columns of the input are not returned.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.bpe import PATTERN
from reelhouse.llm.common import saved, table

HASHED, DIMENSIONS, BITS = 1024, 4, 12
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, run by the faster of two equal encoders."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    # The file writes each byte as a visible character: printable Latin-1 as itself, the others from 256 up.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}
    ranks = {bytes(byte[c] for c in key): rank for key, rank in vocabulary.items() if not key.startswith("<|")}
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of rows of whole-number coordinates below 2**bits.

    The coordinates' bits are turned into a Gray code level by level, undoing the
    rotation and reflection that each cell of the curve applies to its children.
    """
    x = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            reflect = (x[k] >> level & 1) * low
            swap = (x[0] ^ x[k]) & (low ^ reflect)
            x[0] = x[0] ^ reflect ^ swap
            x[k] = x[k] ^ swap
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= (x[-1] >> level & 1) * ((1 << level) - 1)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for v in x:
            key = key << 1 | ((v ^ flip) >> level & 1)
    return key


def curve_positions(documents: list[np.ndarray], axes: np.ndarray) -> np.ndarray:
    """Hilbert keys of the documents' hashed token counts, damped, scaled and projected."""
    counts = np.log1p([np.bincount(ids % HASHED, minlength=HASHED) for ids in documents])
    at = counts @ axes / np.maximum(np.linalg.norm(counts, axis=1), 1e-9)[:, None]
    return hilbert_keys(np.clip((at + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1))


def tokenized(docs: DataFrame, path: str, end: int) -> DataFrame:
    """Each document's ids with the end token, as little-endian bytes, and its curve position."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axes = np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS))
        tokenizer = load_tokenizer(path)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                ids = [np.array([*tokenizer.encode_ordinary(t or ""), end]) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64"), "curve": curve_positions(ids, axes), "ids": [i.astype("<u2").tobytes() for i in ids],
                })

    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(run, "doc_id long, curve long, ids binary")


def pack_documents(docs: DataFrame, path: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Cut all documents into pieces of sequences of at most ``length`` tokens (a power of two).

    One row per piece: where it starts in its document and in its sequence, and
    its ids as little-endian unsigned 16-bit numbers.
    """
    tokens = saved(tokenized(docs, path, end))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, offset = TaskContext.get().partitionId() << 33, 0
        open_pieces: list[tuple] = []
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                start, total = 0, len(ids) // 2
                while start < total:
                    n = min(length - offset, total - start)
                    open_pieces.append((doc_id, start, n, ids[2 * start : 2 * (start + n)], total, sequence, offset))
                    start, offset = start + n, offset + n
                    if offset == length:
                        out += open_pieces
                        open_pieces, sequence, offset = [], sequence + 1, 0
            yield pieces(out)
        yield pieces(powers_of_two(open_pieces, sequence))

    spread = F.xxhash64("doc_id", F.length("ids"))
    return tokens.repartitionByRange("curve", spread).sortWithinPartitions("curve", spread).mapInPandas(cut, PIECES)


def pieces(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return out.astype({"doc_id": "Int64"})


def powers_of_two(rows: list[tuple], sequence: int) -> list[tuple]:
    """Deal an unfinished sequence to shorter ones whose lengths are powers of two, longest first."""
    left = sum(r[2] for r in rows)
    out, room, offset = [], 0, 0
    for doc_id, start, n, ids, total, _, _ in rows:
        done = 0
        while done < n:
            if offset == room:
                sequence, offset, room = sequence + (room > 0), 0, 1 << (left.bit_length() - 1)
            k = min(room - offset, n - done)
            out.append((doc_id, start + done, k, ids[2 * done : 2 * (done + k)], total, sequence, offset))
            done, offset, left = done + k, offset + k, left - k
    return out


def packed_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens; ids are returned as their crc32."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    crc = F.pandas_udf(lambda rows: pd.Series([zlib.crc32(np.frombuffer(r, "<u2").astype("<u4").tobytes()) for r in rows]), "long")
    return pack_documents(table(spark, root, "documents"), path).withColumn("ids_crc32", crc("ids")).drop("ids")
