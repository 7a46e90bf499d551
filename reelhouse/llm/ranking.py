"""Ranked search: the documents that answer each query text best.

Documents are scored by term weights that fall with the number of documents
holding a term, damped by term frequency and document length, in whole numbers.
The documents are reduced once to the query terms they hold. Each task then works
on blocks of documents, one query term after the other, rarest first: a term gives
every document holding it an accumulator. As soon as all remaining terms together
can't lift a new document to the score that the query's last place already has, no
more accumulators are made; those that exist are completed exactly. The best of all
tasks are merged.

Defined cases: a document without an id takes no part; one without terms (NULL or
empty text) isn't counted; a query without known terms has no results; each row of
the queries is a query of its own; equal scores rank by id; other columns are not
returned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import WORDS, joined, numbered_words, saved, slices, table, text_blocks


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and the known terms with their frequencies, for documents with terms."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].map(lambda t: len(t or b"") + 100).to_numpy()):
                texts = batch["text"].iloc[part].tolist()
                words, ends = numbered_words(texts, known)
                starts = np.r_[0, ends[:-1] + 1]
                at = np.flatnonzero(words > 0)
                keys, counts = np.unique(np.searchsorted(ends, at) * (len(known) + 1) + words[at], return_counts=True)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * (len(known) + 1))
                terms, counts = (keys % (len(known) + 1)).astype("<i4"), counts.astype("<i4")
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].to_numpy(), "n": ends - starts,
                    "terms": [terms[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                    "counts": [counts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                })

    rows = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(run, "doc_id long, n long, terms binary, counts binary").where("n > 0")


def corpus_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each known term occurs; at 0 the documents, at the end all their terms."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms + 2, dtype=np.int64)
        for batch in batches:
            total[:-1] += np.bincount(np.frombuffer(b"".join(batch["terms"]), dtype="<i4"), minlength=n_terms + 1)
            total[0] += len(batch)
            total[-1] += batch["n"].sum()
        at = np.flatnonzero(total)
        yield pd.DataFrame({"term": at, "n": total[at]})

    out = np.zeros(n_terms + 2, dtype=np.int64)
    for row in index.mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class Ranker:
    """Scores blocks of documents for a list of queries and keeps the best ``top`` of each."""

    def __init__(self, queries: list[Counter], seen: np.ndarray, top: int):
        self.docs, self.terms, self.top = int(seen[0]), int(seen[-1]), top
        self.weights = np.array([0, *(floor(1000 * log((2 * self.docs + 2) / (2 * int(df) + 1))) for df in seen[1:-1])], dtype=np.int64)
        self.queries = [sorted(q.items(), key=lambda t: (seen[t[0]], t[0])) for q in queries]  # rarest first

    def best(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.empty((2, 0), dtype=np.int64) for _ in self.queries]  # scores and ids, best first
        for batch in joined(batches):
            ids, lists = batch["doc_id"].to_numpy(), self.inverted(batch)
            for q, query in enumerate(self.queries):
                last = int(found[q][0, -1]) if found[q].shape[1] == self.top else 0
                scores = self.accumulate([(*lists[t], times) for t, times in query if t in lists], len(ids), last)
                at = np.flatnonzero(scores >= max(last, 1))
                if len(at):
                    both = np.c_[found[q], np.stack([scores[at], ids[at]])]
                    found[q] = both[:, np.lexsort((both[1], -both[0]))[: self.top]]
        if not found:
            return
        yield pd.DataFrame({
            "query": np.repeat(np.arange(len(found)), [f.shape[1] for f in found]),
            "doc_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[0] for f in found]),
        })

    def inverted(self, batch: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
        """For each term the rows holding it, what it adds to their scores, and the most it adds."""
        term, count = (np.frombuffer(b"".join(batch[c]), dtype="<i4").astype(np.int64) for c in ("terms", "counts"))
        row = np.repeat(np.arange(len(batch)), batch["terms"].map(len).to_numpy() // 4)
        length = 100 - 25 + 25 * batch["n"].to_numpy() * self.docs // self.terms
        adds = self.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[row]))
        order = np.argsort(term, kind="stable")
        term, row, adds = term[order], row[order], adds[order]
        cuts = np.r_[0, np.flatnonzero(term[1:] != term[:-1]) + 1, len(term)] if len(term) else np.zeros(1, dtype=np.int64)
        return {int(term[a]): (row[a:b], adds[a:b], int(adds[a:b].max())) for a, b in zip(cuts[:-1], cuts[1:])}

    def settled(self, scores: np.ndarray, left: int, last: int) -> bool:
        """Whether a document without an accumulator can't reach the best any more, as at most ``left`` is to come."""
        if left < last or len(scores) < self.top or left >= scores.max():
            return left < last
        return left < np.partition(scores, -self.top)[-self.top]

    def accumulate(self, lists: list[tuple], rows: int, last: int) -> np.ndarray:
        """Exact scores of all rows that can reach ``last``, the score of the last place so far."""
        scores = np.zeros(rows, dtype=np.int64)
        left = sum(most * times for *_, most, times in lists)
        made = None
        for row, adds, most, times in lists:
            if made is None and self.settled(scores, left, last):
                made = np.flatnonzero(scores)
            if made is None:
                scores[row] += times * adds
            else:
                at = np.minimum(np.searchsorted(row, made), len(row) - 1)
                hit = row[at] == made
                scores[made[hit]] += times * adds[at[hit]]
            left -= most * times
        return scores


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's ``top`` best documents with a score above 0.

    ``items`` holds ``item_id`` and ``text``; queries are worked on in blocks of bounded size.
    """
    spark, out = docs.sparkSession, []
    for block in text_blocks(items):
        known: dict[bytes, int] = {}
        queries = [Counter(known.setdefault(w, len(known) + 1) for w in text.translate(WORDS).split()) for _, text in block]
        index = saved(term_counts(docs, known))
        ranker = Ranker(queries, corpus_counts(index, len(known)), top)
        best = index.mapInPandas(ranker.best, "query long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        named = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = best.withColumn("rank", place).where(F.col("rank") <= top)
        out.append(best.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, out)


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
