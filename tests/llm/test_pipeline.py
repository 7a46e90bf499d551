"""The chain from documents to sequences on small made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def text(rng, words=60, kinds=5000):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """200 sound texts, 40 unusable, 40 toxic, 10 near copies of one text, and a passage in 6 texts."""
    rng, passage = random.Random(4), " ".join(f"p{k}" for k in range(80))
    sound = [text(rng) for _ in range(200)]
    base = text(rng, 100)
    rows = [(t, 1, 0) for t in sound]
    rows += [("### $$ ## %% " * 15, 0, 0) for _ in range(40)]
    rows += [(text(rng) + " zork zork", 1, 1) for _ in range(40)]
    rows += [(base + f" end{k}", 1, 0) for k in range(10)]
    rows += [(f"{text(rng)} {passage} {text(rng)}", 1, 0) for _ in range(6)]
    rows += [(None, 1, 0), ("", 1, 0)]
    path = str(tmp_path_factory.mktemp("tables"))
    made = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, quality int, toxic int")
    docs = made.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("x").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(f"{path}/documents.parquet")
    made.select("doc_id", "quality", "toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_sound_text_and_all_columns(spark, folder):
    clashing = {c: F.lit(f"own {c}") for c in ("row", "spans", "n_bytes", "kept", "tail_probability", "expected_grade", "component_id", "score")}
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(clashing)
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = corpus_pipeline.saved(stage(spark, docs, folder))
        assert docs.where(" and ".join(f"{c} = 'own {c}'" for c in clashing)).count() == docs.count()
        left.append({r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})
    sound, clean, single, cut = left
    assert set(sound) >= set(range(200)) | set(range(240, 296)) and not set(sound) & set(range(200, 240))
    assert set(clean) >= set(range(200)) | set(range(280, 296)) and not set(clean) & set(range(240, 280))
    assert set(single) & set(range(280, 290)) == {280} and set(single) >= set(range(200)) | set(range(290, 296))
    assert all("p40" not in cut[k] for k in range(290, 296)) and all(cut[k] == single[k] for k in range(200))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, os.path.dirname(folder)).count() > 0
