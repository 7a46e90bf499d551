"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: P(grade > k) = sigmoid(w . x - threshold k). All grades
share the weights ``w`` of the hashed text features; the thresholds are kept in
order. It yields the expected grade and the chance of reaching a wanted grade.

The features are shares, so long and short texts compare: hashed words, and
hashed one- and two-word shapes (letter, digit and sign patterns), which tell
prose from shouting, separator runs and symbol noise also for unseen words.

Defined cases: a NULL or empty text has no features and gets the thresholds'
own grade chances; without ratings every document gets grade 0 and chance 1;
repeated rows get equal results; input columns named like the new ones are replaced.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import LOWER, bounded_sample, fit_once, fold, table

SHAPES = bytes(
    97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)
)
RUN = re.compile(rb"(.)\1+", re.DOTALL)
SHAPE_BUCKETS, WORD_BUCKETS = 768, 256


def features(text: str | None) -> np.ndarray:
    """Shares of the hashed shapes, shape pairs and words of a text."""
    x = np.zeros(SHAPE_BUCKETS + WORD_BUCKETS, dtype=np.float32)
    raw = (text or "").encode("utf-8", "replace")
    shapes = RUN.sub(rb"\1", raw.translate(SHAPES)).split()
    if not shapes:
        return x
    for found in (Counter(shapes), Counter(zip(shapes, shapes[1:]))):
        for s, n in found.items():
            x[zlib.crc32(s if isinstance(s, bytes) else b" ".join(s)) % SHAPE_BUCKETS] += n / len(shapes)
    words = raw.translate(LOWER).split()
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words)) % WORD_BUCKETS
    x[SHAPE_BUCKETS:] = np.bincount(codes, minlength=WORD_BUCKETS) / len(words)
    return np.sqrt(x)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pd.Series) -> np.ndarray:
        """P(grade > k) for each text and threshold."""
        weights = self.weights.astype(np.float32)
        margin = np.fromiter((features(t) @ weights for t in texts), dtype=np.float64, count=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin[:, None] - self.thresholds, -30, 30)))


def fit_grades(sample: pd.DataFrame, steps: int = 200) -> bytes:
    """Fit by full-batch Adam on the cumulative-link likelihood; gaps between thresholds are exponentials."""
    grade = sample["grade"].to_numpy(dtype=int)
    x = np.empty((len(sample), SHAPE_BUCKETS + WORD_BUCKETS), dtype=np.float32)
    for row, text in enumerate(sample["text"]):
        x[row] = features(text)
    top = max(int(grade.max()), 1)
    params = [np.zeros(x.shape[1]), np.r_[0.0, np.zeros(top - 1)]]
    mean, var = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        w, raw = params
        cuts = np.cumsum(np.r_[raw[0], np.exp(raw[1:])])
        tail = 1 / (1 + np.exp(-np.clip((x @ w.astype(np.float32))[:, None] - cuts, -30, 30)))
        full = np.c_[np.ones(len(x)), tail, np.zeros(len(x))]
        chance = np.maximum(full[rows, grade] - full[rows, grade + 1], 1e-9)
        slope = full * (1 - full)
        # d(-log chance) by each margin: only the cuts on both sides of the grade count.
        by_cut = np.zeros_like(full)
        by_cut[rows, grade] -= slope[rows, grade] / chance
        by_cut[rows, grade + 1] += slope[rows, grade + 1] / chance
        by_cut = by_cut[:, 1 : top + 1] / len(x)
        to_cuts = -by_cut.sum(0)
        grads = [x.T @ by_cut.sum(1).astype(np.float32) + 1e-5 * w, np.r_[to_cuts.sum(), np.exp(raw[1:]) * to_cuts[::-1].cumsum()[::-1][1:]]]
        for k, g in enumerate(grads):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            var[k] = 0.99 * var[k] + 0.01 * g**2
            params[k] = params[k] - 0.1 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(var[k] / (1 - 0.99**step)) + 1e-8)
    return pickle.dumps(GradeModel(params[0], np.cumsum(np.r_[params[1][0], np.exp(params[1][1:])])))


def train_quality(docs: DataFrame, ratings: DataFrame, limit: int = 12_000) -> GradeModel | None:
    """Fit on at most ``limit`` rated documents. ``ratings`` holds ``doc_id`` and ``grade`` (0, 1, 2, ...)."""
    known = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().where("grade >= 0")
    rows = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known.dropDuplicates(["doc_id"]), limit)), "doc_id")
    model = fit_once(rows.select("text", "grade"), fit_grades)
    return pickle.loads(model) if model else None


def with_quality(docs: DataFrame, model: GradeModel | None, wanted: int = 1, names: tuple[str, str] = ("expected_grade", "tail_probability")) -> DataFrame:
    """Add the expected grade and the chance of grade ``wanted`` or better under the given names."""
    if model is None:
        return docs.withColumns(dict(zip(names, (F.lit(0.0), F.lit(1.0)))))

    def grade(text: pd.Series) -> pd.DataFrame:
        tails = model.tails(text)
        return pd.DataFrame({"expected": tails.sum(1), "tail": tails[:, min(wanted, tails.shape[1]) - 1]})

    graded = docs.withColumn("_graded", F.pandas_udf(grade, "expected double, tail double")(F.col("text").cast("string")))
    return graded.withColumns(dict(zip(names, (F.col("_graded.expected"), F.col("_graded.tail"))))).drop("_graded")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Three grades from the two labels: 0 unusable text, 1 sound but toxic, 2 sound and clean."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document; one fold in five is held out of the training ratings."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = train_quality(docs, graded_labels(labels.where(fold("doc_id", 5) != 0)))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return with_quality(docs.select("doc_id", "text", held_out), model).select(
        "doc_id", "held_out", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("selected")
    )
