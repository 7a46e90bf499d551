"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the same bytes, so their tokens can be told apart by where they
end. Merging the two sorted lists of ends gives the places where both end: these cut
a text into groups, and the two tokens that end there are linked.

A long text's merge is divided along its path: binary searches on evenly spaced
diagonals find how far each list has come, which yields pieces of equal work that
don't depend on each other. Pieces are rows of their own. Each one finds its links;
the pieces of a text are put together again only to write down its groups.

The links of the corpus are counted per pair of ids. Of two linked tokens the shorter
one is the other's ending, so there are at most as many pairs as the two vocabularies
have bytes, however large the corpus is: the table of counts fits into every task.

Defined cases: a text that is NULL, empty or changed by a tokenizer (its tokens don't
spell it) has no tokens and no groups; special tokens inside texts are plain text;
repeated rows are separate texts; other columns are not returned.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, slices, table
from reelhouse.llm.packing import load_tokenizer

PIECE_TOKENS = 16_384
PIECE = "row long, doc_id long, piece int, pieces int, a_ids binary, b_ids binary, a_from long, b_from long"
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A piece model and the bytes of each of its pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


@lru_cache(maxsize=2)
def token_lengths(a_path: str, b_path: str) -> tuple[np.ndarray, np.ndarray]:
    """The number of bytes of every token of both vocabularies."""
    a = load_tokenizer(a_path)
    known = set(a.token_byte_values())
    a_lengths = np.zeros(a.n_vocab, dtype=np.int64)
    for token in known:
        a_lengths[a.encode_single_token(token)] = len(token)
    return a_lengths, np.array([len(p) for p in load_pieces(b_path)[1]], dtype=np.int64)


def merge_cuts(a: np.ndarray, b: np.ndarray, step: int) -> list[tuple[int, int]]:
    """Where the merge of two rising lists stands after every ``step`` elements: how many of each are merged.

    On each diagonal of the merge grid a binary search finds the crossing with the
    merge path. Equal elements are kept together.
    """
    cuts = [(0, 0)]
    for diagonal in range(step, len(a) + len(b), step):
        low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
        while low < high:
            mid = (low + high) // 2
            if a[mid] <= b[diagonal - mid - 1]:
                low = mid + 1
            else:
                high = mid
        i, j = low, diagonal - low
        if i and j < len(b) and a[i - 1] == b[j]:
            j += 1
        cuts.append((i, j))
    return [*cuts, (len(a), len(b))]


def token_pieces(docs: DataFrame, a_path: str, b_path: str, piece_tokens: int) -> DataFrame:
    """Both tokenizers' ids of every text, in pieces of at most about ``piece_tokens`` tokens."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = load_tokenizer(a_path)
        second, spelt = load_pieces(b_path)
        a_lengths, b_lengths = token_lengths(a_path, b_path)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
            for part in slices(np.array([len(t or "") + 100 for t in texts])):
                out = []
                for doc_id, text in zip(ids[part], texts[part]):
                    row += 1
                    b = second.encode(text) if text else []
                    a = first.encode_ordinary(f" {text}") if text else []
                    if text:
                        whole = f" {text}".encode("utf-8", "replace")
                        if b"".join(map(spelt.__getitem__, b)) != whole or first.decode_bytes(a) != whole:
                            a, b = [], []
                    a, b = np.array(a, dtype="<u2"), np.array(b, dtype="<u2")
                    if len(a) + len(b) <= piece_tokens:
                        out.append((row, doc_id, 0, 1, a.tobytes(), b.tobytes(), 0, 0))
                        continue
                    a_ends, b_ends = a_lengths[a].cumsum(), b_lengths[b].cumsum()
                    cuts = merge_cuts(a_ends, b_ends, piece_tokens)
                    for n, ((i, j), (k, m)) in enumerate(zip(cuts, cuts[1:])):
                        at = (int(a_ends[i - 1]) if i else 0, int(b_ends[j - 1]) if j else 0)
                        out.append((row, doc_id, n, len(cuts) - 1, a[i:k].tobytes(), b[j:m].tobytes(), *at))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECE.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(run, PIECE)


class Merged:
    """The pieces of one batch, merged: all tokens of both sides and which of them end together."""

    def __init__(self, batch: pd.DataFrame, a_path: str, b_path: str):
        self.ids, self.counts, ends = [], [], []
        # Each piece gets a range of offsets of its own, so that all are merged at once.
        base = np.arange(len(batch), dtype=np.int64) << 40
        for side, lengths in zip("ab", token_lengths(a_path, b_path)):
            ids = np.frombuffer(b"".join(batch[f"{side}_ids"]), dtype="<u2")
            counts = batch[f"{side}_ids"].map(len).to_numpy() // 2
            total = np.r_[0, lengths[ids].cumsum()]
            start = base + batch[f"{side}_from"].to_numpy() - total[np.r_[0, counts.cumsum()][:-1]]
            self.ids.append(ids)
            self.counts.append(counts)
            ends.append(total[1:] + np.repeat(start, counts))
        a, b = ends
        at = np.searchsorted(b, a)
        hit = at < len(b)
        hit[hit] = b[at[hit]] == a[hit]
        self.a_at, self.b_at = np.flatnonzero(hit), at[hit]  # the linked tokens
        self.piece = np.repeat(np.arange(len(batch)), self.counts[0])[self.a_at]

    def pairs(self) -> np.ndarray:
        """The linked ids as one number each."""
        return self.ids[0][self.a_at].astype(np.int64) << 16 | self.ids[1][self.b_at]


def pair_counts(pieces: DataFrame, a_path: str, b_path: str) -> pd.DataFrame:
    """How many links of the corpus hold each pair of ids (``pair``, ``n``), and the highest count of its B id (``best``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        for batch in batches:
            for part in slices(batch["a_ids"].map(len).to_numpy() + 100):
                pairs, n = np.unique(Merged(batch.iloc[part], a_path, b_path).pairs(), return_counts=True)
                total = total.add(pd.Series(n, index=pairs), fill_value=0)
        yield pd.DataFrame({"pair": total.index.astype("int64"), "n": total.to_numpy().astype("int64")})

    counts = pieces.mapInPandas(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")
    counts["best"] = counts.groupby(counts["pair"] & 0xFFFF)["n"].transform("max")
    return counts


@lru_cache(maxsize=1)
def written_ids() -> np.ndarray:
    """Every 16-bit id as text, followed by a comma, a bar or a semicolon."""
    return np.array([f"{i}{end}" for end in ",|;" for i in range(1 << 16)], dtype=object)


def written_groups(ids: list[np.ndarray], last: list[np.ndarray], counts: np.ndarray) -> list[str]:
    """Groups as text: A ids, a bar, B ids; groups are divided by semicolons.

    ``last`` holds the positions of each group's last tokens, ``counts`` the tokens of each text.
    """
    a_end, b_end = (np.r_[0, x + 1] for x in last)
    of_a = np.repeat(np.arange(len(a_end) - 1), np.diff(a_end))
    of_b = np.repeat(np.arange(len(b_end) - 1), np.diff(b_end))
    out = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    a, b = (x.astype(np.int64) for x in ids)
    a[last[0]] += 1 << 16
    b[last[1]] += 2 << 16
    out[np.arange(len(a)) + b_end[of_a]] = a
    out[np.arange(len(b)) + a_end[of_b + 1]] = b
    names, ends = written_ids()[out].tolist(), np.r_[0, counts.cumsum()].tolist()
    return ["".join(names[x:y])[:-1] for x, y in zip(ends, ends[1:])]


def align_tokens(docs: DataFrame, a_path: str, b_path: str, piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Each text's groups and links between the tokens of two vocabularies.

    ``a_path`` is a byte-level vocabulary file, ``b_path`` a piece model. ``groups``
    lists the ids (``a1,a2|b1;a3|b2,b3``); ``n_best`` counts the links whose pair is the
    B id's most frequent one in the corpus, ``count_sum`` adds up the links' counts.
    """
    pieces = saved(token_pieces(docs, a_path, b_path, piece_tokens))
    known = pair_counts(pieces, a_path, b_path)
    pair, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Merged]]:
        for batch in batches:
            for part in slices(batch["a_ids"].map(len).to_numpy() + 100):
                rows = batch.iloc[part].reset_index(drop=True)
                found, size = Merged(rows, a_path, b_path), len(rows)
                at = np.searchsorted(pair, found.pairs())
                links = np.bincount(found.piece, minlength=size)
                total = np.zeros(size, dtype=np.int64)
                np.add.at(total, found.piece, n[at])
                top = np.bincount(found.piece[n[at] == best[at]], minlength=size)
                yield rows.assign(**dict(zip(COUNTS, (*found.counts, links, links, top, total)))), found

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, found in measured(batches):
            rows["groups"] = written_groups(found.ids, [found.a_at, found.b_at], sum(found.counts))
            yield rows[["doc_id", *COUNTS, "groups"]].astype({"doc_id": "Int64"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, found in measured(batches):
            for side, at, counts in zip("ab", (found.a_at, found.b_at), found.counts):
                starts = np.r_[0, counts.cumsum()]
                own = np.searchsorted(at, starts)
                rows[f"{side}_last"] = [at[x:y] - s for x, y, s in zip(own, own[1:], starts)]
            yield rows[[c.split()[0] for c in parts.split(", ")]].astype({"doc_id": "Int64"})

    def stitch(rows: pd.DataFrame) -> pd.DataFrame:
        rows, ids, last = rows.sort_values("piece"), [], []
        for side in "ab":
            own = [np.frombuffer(i, dtype="<u2") for i in rows[f"{side}_ids"]]
            starts = np.r_[0, np.cumsum([len(i) for i in own])]
            ids.append(np.concatenate(own))
            last.append(np.concatenate([np.asarray(x, dtype=np.int64) + s for x, s in zip(rows[f"{side}_last"], starts)]))
        text = written_groups(ids, last, np.array([len(ids[0]) + len(ids[1])]))
        return pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1].astype("Int64").array, **rows[COUNTS].sum(), "groups": text})

    sums = ", ".join(f"{c} long" for c in COUNTS)
    kind = f"doc_id long, {sums}, groups string"
    parts = f"{sums}, row long, doc_id long, piece int, a_ids binary, b_ids binary, a_last array<long>, b_last array<long>"
    short = pieces.where("pieces = 1").mapInPandas(whole, kind)
    return short.union(pieces.where("pieces > 1").mapInPandas(cut, parts).groupBy("row").applyInPandas(stitch, kind))


def alignment_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Align the byte-level tokens of every document with its piece tokens; groups are returned as a digest."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = align_tokens(table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
