"""Toxicity scores from a factorization machine over hashed terms.

The machine adds a linear weight per term and the inner product of two terms'
factors per pair of terms, so it can learn that two words are harmful together
though neither is on its own. All terms of the labelled sample are learnt; those that
say more about the label, alone or beside a telling term, move faster, so that chance
words of a few rows don't explain the labels first.

Defined cases: a NULL or empty text has no terms and gets the model's bias as
its score; without labelled rows every score is 0; repeated rows get equal
scores; a column of the input with the name of the new score is replaced.
"""

from __future__ import annotations

import pickle
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import bounded_sample, fit_once, fold, slices, table

BUCKETS = 1 << 24
WORD = re.compile(r"[^\W\d_]+")


def hashed_terms(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct words of a text, in lower case."""
    words = set(WORD.findall((text or "").lower()))
    return np.fromiter({zlib.crc32(w.encode()) % BUCKETS for w in words}, dtype=np.int64)


def pair_sums(factors: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of ``counts`` terms each: the sum of their factors, and of all pairs' inner products."""
    first = np.r_[0, counts.cumsum()[:-1]]
    total = np.add.reduceat(np.vstack([factors, np.zeros((1, factors.shape[1]), dtype=factors.dtype)]), first, axis=0)
    total[counts == 0] = 0
    own = np.bincount(np.repeat(np.arange(len(counts)), counts), (factors**2).sum(1), len(counts))
    return total, ((total**2).sum(1) - own) / 2


@dataclass
class FactorizationMachine:
    """P(label 1) = sigmoid(bias + sum of weights + sum over pairs of factor products)."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pd.Series) -> pd.Series:
        out = []
        for part in slices(texts.map(lambda t: len(t or "") + 100).to_numpy()):
            found = [hashed_terms(t) for t in texts[part]]
            terms, row = np.concatenate(found), np.repeat(np.arange(len(found)), list(map(len, found)))
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            at, row = at[known], row[known]
            pairs = pair_sums(self.factors[at], np.bincount(row, minlength=len(found)))[1]
            margin = self.bias + np.bincount(row, self.weights[at], len(found)) + pairs
            out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)


def association(term: np.ndarray, label: np.ndarray, terms: int, rows: int, hits: float) -> np.ndarray:
    """Chi-square of each term's 2x2 table with the label; ``term`` and ``label`` by occurrence."""
    seen, hit = np.bincount(term, minlength=terms), np.bincount(term, label, terms)
    expected = seen * hits / max(rows, 1)
    return (hit - expected) ** 2 * rows / np.maximum(expected * (rows - hits) * (1 - seen / (rows + 1)), 1e-9)


def fit_machine(sample: pd.DataFrame, factors: int = 8, steps: int = 150, batch: int = 500, rate: float = 0.3) -> bytes:
    """Fit by AdaGrad on the logistic loss, in small batches of sparse rows; the seed is fixed."""
    label = sample["label"].to_numpy(dtype=np.float64)
    found = [hashed_terms(t) for t in sample["text"]]
    starts = np.r_[0, np.cumsum(list(map(len, found)))]
    terms, at = np.unique(np.concatenate([*found, [-1]]), return_inverse=True)  # -1 is no word's bucket
    at, row = at[:-1], np.repeat(np.arange(len(found)), np.diff(starts))
    alone = association(at, label[row], len(terms), len(label), label.sum())
    # Evidence beside a telling term: among the rows that hold one.
    beside = np.zeros(len(label), dtype=bool)
    beside[row[alone[at] > 0.1 * alone.max()]] = True
    near = beside[row]
    paired = association(at[near], label[row[near]], len(terms), beside.sum(), label[beside].sum())
    evidence = np.maximum(alone, paired)
    pace = (rate * (evidence + 0.1) / (evidence + 100)).astype(np.float32)

    rng, share = np.random.default_rng(7), np.clip(label.mean(), 1e-3, 1 - 1e-3)
    bias, seen_bias = float(np.log(share / (1 - share))), 1e-8
    w, seen_w = np.zeros(len(terms), dtype=np.float32), np.full(len(terms), 1e-8, dtype=np.float32)
    v = rng.normal(0, 0.05, (len(terms), factors)).astype(np.float32) * (pace / rate)[:, None]
    seen_v = np.full(v.shape, 1e-8, dtype=np.float32)
    for _ in range(-(-steps * batch // len(label))):
        order = rng.permutation(len(label))
        for rows in (order[k : k + batch] for k in range(0, len(order), batch)):
            counts = starts[rows + 1] - starts[rows]
            own, of = np.concatenate([at[starts[r] : starts[r + 1]] for r in rows]), np.repeat(np.arange(len(rows)), counts)
            total, pairs = pair_sums(v[own], counts)
            margin = bias + np.bincount(of, w[own], len(rows)) + pairs
            error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[rows]) / len(rows)).astype(np.float32)
            seen_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
            if not len(own):
                continue
            by_term = np.argsort(own, kind="stable")
            cuts = np.r_[0, np.flatnonzero(np.diff(own[by_term])) + 1]
            own, of = own[by_term], of[by_term]
            to_w = np.add.reduceat(error[of], cuts)
            to_v = np.add.reduceat(error[of][:, None] * (total[of] - v[own]), cuts, axis=0)
            t = own[cuts]
            seen_w[t] += to_w**2
            seen_v[t] += to_v**2
            w[t] -= pace[t] * to_w / np.sqrt(seen_w[t])
            v[t] -= pace[t][:, None] * to_v / np.sqrt(seen_v[t])
    return pickle.dumps(FactorizationMachine(bias, terms, w, v))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = 12_000) -> FactorizationMachine | None:
    """Fit on at most ``limit`` labelled documents. ``labels`` holds ``doc_id`` and the 0/1 label."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, limit)), "doc_id")
    model = fit_once(rows.select("text", "label"), fit_machine)
    return pickle.loads(model) if model else None


def with_toxicity(docs: DataFrame, model: FactorizationMachine | None, name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic to every row."""
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    return docs.withColumn(name, F.pandas_udf(lambda text: model.score(text), "double")(F.col("text").cast("string")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one fold in five is held out of the training labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return with_toxicity(docs.select("doc_id", "text", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
