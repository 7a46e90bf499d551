"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the one before it wrote, works on all of it, and passes on
documents with the same columns; the last one returns the pieces of the packed
sequences.

In every stage other columns pass through unchanged, whatever their names, and an
empty table gives an empty result. A document with a NULL or empty text is judged like
any other; the last stage packs it as an end token alone. Of several documents with one
id, the stage for near copies keeps one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, table
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.quality import graded_labels, train_quality, with_quality
from reelhouse.llm.repeated_text import remove_repeats
from reelhouse.llm.similar_sets import one_per_group
from reelhouse.llm.toxicity import train_toxicity, with_toxicity


def keep_sound_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier unusable than sound."""
    model = train_quality(docs, graded_labels(table(spark, sf_dir, "labels")))
    return with_quality(docs, model, names=("_grade", "_sound")).where("_sound >= 0.5").select(docs.columns)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    done = remove_repeats(docs, batches=1)  # all text is here at once: one suffix array
    text = F.when(F.col("repeats.n_removed") > 0, F.make_valid_utf8(F.col("repeats.kept").cast("string"))).otherwise(F.col("text"))
    done = done.where("repeats.n_removed = 0 or repeats.n_removed < repeats.n_bytes").withColumn("text", text)
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all text that is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_sound_text),
    ("toxicity", drop_toxic_text),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
