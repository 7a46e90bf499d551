"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is cut into pre-tokens by the vocabulary's split pattern. Two tiers
encode a pre-token: a minimal perfect hash finds it whole in the vocabulary, and
only if it isn't there, a heap picks the lowest-ranked merge among linked pieces
until none is left, which takes n log n steps for n bytes.

Defined cases: a NULL or empty text has no tokens; strings that look like special
tokens are ordinary text; very long pre-tokens are encoded whole; repeated rows
get equal results; input columns named like the new one are replaced.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache

import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import table

# The pattern that the published rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO = 400_000


class PerfectHash:
    """A minimal perfect hash: each of n known keys has its own slot from 0 to n - 1.

    Keys are dealt to small buckets; each bucket, largest first, takes the first
    displacement that sends its keys to free slots. Unknown keys get any slot, so
    the caller compares the key stored there.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 3)
        self.shift = [0] * self.buckets
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            members[h % self.buckets].append(h)
        free = bytearray(b"\1") * self.size
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            if len(members[b]) == 1:
                break
            d = 0
            while members[b]:
                slots = {self.displaced(h, d) for h in members[b]}
                if len(slots) == len(members[b]) and all(free[s] for s in slots):
                    for s in slots:
                        free[s] = 0
                    self.shift[b] = d
                    break
                d += 1
        left = (s for s in range(self.size) if free[s])
        for b, own in enumerate(members):
            if len(own) == 1:  # a single key takes any free slot, kept as a negative number
                self.shift[b] = -1 - next(left)

    def displaced(self, h: int, d: int) -> int:
        """The slot of a hash under displacement ``d``: a multiplicative mix, high bits first."""
        return (((h ^ d * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & (1 << 64) - 1) >> 24) % self.size

    def slot(self, key: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        return -1 - d if d < 0 else self.displaced(h, d)


class ByteBPE:
    """Encoder and decoder for a vocabulary given as a list of (bytes, rank)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.hash = PerfectHash(list(ranks))
        self.keys: list[bytes] = [b""] * len(ranks)
        self.ids = [0] * len(ranks)
        for key, rank in ranks.items():
            k = self.hash.slot(key)
            self.keys[k], self.ids[k] = key, rank
        self.pieces = {rank: key for key, rank in ranks.items()}
        self.memo: dict[str, tuple[int, ...]] = {}

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        k = self.hash.slot(piece)
        return (self.ids[k],) if self.keys[k] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge neighbours, lowest rank first and leftmost among equals, over linked pieces."""
        get, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n))  # where the next and previous pieces start
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            mid = after[i]
            if mid < 0 or mid >= n or after[mid] != end:
                continue  # one of the two pieces has changed since
            after[i], after[mid] = end, -1
            if end < n:
                before[end] = i
                if (r := get(piece[i : after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if i and (r := get(piece[before[i] : end])) is not None:
                heapq.heappush(heap, (r, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        memo, out = self.memo, []
        for piece in self.split.findall(text):
            ids = memo.get(piece)
            if ids is None:
                ids = self.encode_piece(piece.encode())
                if len(memo) < MEMO and len(piece) < 40:
                    memo[piece] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBPE:
    """The encoder of a rank file, built once per Python worker."""
    with open(path, "rb") as lines:
        return ByteBPE({base64.b64decode(key): int(rank) for key, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, path: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add each text's token ids."""
    encode = F.pandas_udf(lambda texts: pd.Series([load_ranks(path).encode(t or "") for t in texts]), "array<int>")
    return docs.withColumn(name, encode(F.col(text).cast("string")))


def decode_ids(docs: DataFrame, path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for."""
    decode = F.pandas_udf(lambda rows: pd.Series([load_ranks(path).decode(r if r is not None else ()) for r in rows]), "binary")
    return docs.withColumn(name, decode(F.col(ids)))


def bpe_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests of the ids and of the decoded bytes."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    names = [str(i) for i in range(60_000)]

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(rows: pd.Series) -> pd.DataFrame:
        decode, sha = load_ranks(path).decode, hashlib.sha256
        out = [(len(r), sha(" ".join(map(names.__getitem__, r)).encode()).hexdigest(), sha(decode(r)).hexdigest()) for r in rows]
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    # One function reads the ids: Spark then encodes each text once, in the same Python pass.
    rows = encode_texts(table(spark, root, "documents").select("doc_id", "text"), path)
    return rows.select("doc_id", digests("ids").alias("d")).select("doc_id", "d.*")
