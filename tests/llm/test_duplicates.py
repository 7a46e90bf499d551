"""Joins, groups, neighbours and repeated passages against brute force on small rows."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reelhouse.llm import near_vectors, neighbours, repeated_text, similar_sets
from reelhouse.llm.components import connected_components


def groups_of(ids, linked):
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (200, 201)]
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_of({i for link in links for i in link}, links)


@pytest.mark.parametrize("block", [1024, 4])
def test_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(0)
    x = np.repeat(rng.standard_normal((40, 16)), 5, axis=0) + rng.normal(0, 0.12, (200, 16))
    x[5] = x[6]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    unit = x.astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    near = cosine >= 0.9
    root = groups_of(range(200), list(zip(*np.nonzero(near))))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.link_vectors(vectors).collect()}
    assert found == {k: (near[k].sum(), root[k]) for k in range(200)} | {k: (0, k) for k, _ in odd}
    best = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    right = sum(len(set(own["vec_id"]) & set(np.argsort(-cosine[q])[:5])) for q, own in best.groupby("query_id"))
    assert right >= 18 and sorted(best["rank"]) == sorted([1, 2, 3, 4, 5] * 4)
    assert near_vectors.link_vectors(vectors.limit(0)).count() == neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("shared", [0.0, 2.0])
def test_vectors_over_many_buckets_and_cells(spark, monkeypatch, shared):
    """Enough made-up vectors for several tables, cells and leaves; with ``shared``, all lean one way (mean cosine 0.8)."""
    monkeypatch.setattr(near_vectors, "BUCKET_ROWS", 64)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 20)
    rng = np.random.default_rng(1)
    x = np.repeat(rng.standard_normal((1000, 24)), 3, axis=0) / np.sqrt(24)
    x[:, 0] += shared
    x += rng.normal(0, 0.02 if shared else 0.04, x.shape)
    x = x.astype(np.float32).astype(np.float64)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    limit = 0.99 if shared else 0.9
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    links = near_vectors.link_vectors(vectors, limit).toPandas().set_index("vec_id")["n_links"].sort_index().to_numpy()
    near = (cosine >= limit).sum(1)
    assert (links <= near).all() and links.sum() >= 0.95 * near.sum() > 1000
    best = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    right = sum(len(set(own["vec_id"]) & set(np.argsort(-cosine[q])[:5])) for q, own in best.groupby("query_id"))
    assert len(best) == 300 and right >= 0.9 * 300


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1024), (5, 80, 4)])
def test_similar_documents(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", block)
    rng = random.Random(2)
    docs = [None, "", "one", "One", "two words"]
    for _ in range(25):
        base = [rng.choice("abcdefghij") + str(rng.randrange(50)) for _ in range(rng.randrange(5, 120))]
        for _ in range(6):
            docs.append(" ".join(w if rng.random() > 0.01 else "new" + str(rng.random()) for w in base))
    sets = [set(similar_sets.shingle_set(t, words).tolist()) for t in docs]
    linked = [(a, b) for a in range(len(docs)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = groups_of(range(len(docs)), linked)
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(docs)], "doc_id long, text string, component_id int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_documents(rows, words, percent).collect()}
    assert found == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    assert similar_sets.one_per_group(rows.union(rows), words, percent).count() == len(set(root.values()))
    assert similar_sets.similar_documents(rows.limit(0)).count() == 0


def test_neighbours_in_suffix_order():
    """New suffixes with a partner are reported, and old ones that get their first; only the ends may be reported in vain."""
    rng = random.Random(1)
    for _ in range(500):
        rows = sorted((rng.randrange(4), rng.random() < 0.5, k) for k in range(rng.randrange(14)))
        cuts = [0, *sorted(rng.randrange(len(rows) + 1) for _ in range(3)), len(rows)]
        frame = pd.DataFrame(rows, columns=["beginning", "new", "row"])
        batches = [frame.iloc[a:b].reset_index(drop=True) for a, b in zip(cuts, cuts[1:])]
        found = [k for part in repeated_text.alike_neighbours(iter(batches)) for k in part["row"]]
        total, old = Counter(r[0] for r in rows), Counter(r[0] for r in rows if not r[1])
        wanted = {k for key, new, k in rows if total[key] > 1 and (new or old[key] == 1 < total[key])}
        assert len(found) == len(set(found)) and wanted <= set(found)
        assert set(found) - wanted <= {r[2] for r in rows[:1] + rows[-1:]}


def test_copies_are_marked_in_suffix_order(spark):
    """A passage that many texts share is settled by the scan of the suffix array; only ends of partitions are left to look up."""
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh") for _ in range(300))
    docs = [(k, "".join(rng.choice("uvwxyz") for _ in range(100)) + passage + "".join(rng.choice("uvwxyz") for _ in range(100))) for k in range(200)]
    found = repeated_text.SuffixIndex(60).add(spark.createDataFrame(docs, "row long, text string")).toPandas()
    shared = found.groupby(["beginning", "around"])["row"].transform("size") > 1
    assert not found["copied"][~shared].any()
    assert shared.sum() > 1000 and (~found["copied"][shared]).sum() <= 2 * spark.sparkContext.defaultParallelism


def test_suffix_arrays_merge(spark):
    """Levels of equal size merge, and each stays sorted; a passage is found in the batch that repeats it."""
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh") for _ in range(150))
    index, found = repeated_text.SuffixIndex(60), []
    for batch in range(4):
        text = "".join(rng.choice("uvwxyz") for _ in range(900)) + (passage if batch in (0, 3) else "")
        owners = index.add(spark.createDataFrame([(batch, text)], "row long, text string")).toPandas().groupby("beginning")["row"].agg(set)
        found.append(set().union(*owners[owners.map(len) > 1]))
    assert found == [set(), set(), set(), {0, 3}]
    assert [size for size, _ in index.levels] == [2, 1]
    for _, level in index.levels:
        files = level.select("head", "_metadata.file_name").toPandas().groupby("file_name")["head"]
        assert all(list(heads) == sorted(heads) for _, heads in files)


@pytest.mark.parametrize("batches, group", [(1, 4096), (4, 3)])
def test_repeated_passages(spark, monkeypatch, batches, group):
    monkeypatch.setattr(repeated_text, "GROUP_ROWS", group)
    rng, length = random.Random(3), 60
    phrases = ["".join(rng.choice(["ab", "the ", "xx", "é"]) for _ in range(60)) for _ in range(4)]
    docs = [None, "", "a" * 200, "é" * 80, phrases[0], "short"]
    for _ in range(60):
        p, start = rng.choice(phrases), rng.randrange(40)
        docs.append("".join(rng.choice("uvwxyz") for _ in range(40)) + p[start : start + rng.randrange(20, 110)] + "".join(rng.choice("uvwxyz") for _ in range(30)))
    rows = [(k, t) for k, t in enumerate(docs)] + [(4, phrases[0])]
    raw = [(k, (t or "").encode()) for k, t in rows]
    windows = Counter(b[i : i + length] for _, b in raw for i in range(len(b) - length + 1))
    expected = []
    for k, b in raw:
        gone = {j for i in range(len(b) - length + 1) if windows[b[i : i + length]] > 1 for j in range(i, i + length)}
        expected.append((k, bytes(c for j, c in enumerate(b) if j not in gone), len(b), len(gone), sum(j - 1 not in gone for j in gone)))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_text.remove_repeats(made, length, batches).select("doc_id", "repeats.*").collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in found) == sorted(expected)
    assert repeated_text.remove_repeats(made.limit(0), length, batches).count() == 0
