"""Benchmark leaks, ranked search and token alignment against plain versions on small rows."""

import os
import random
import re
from collections import Counter
from math import floor, log

import pytest
from tokenizers import Tokenizer

from reelhouse.llm import alignment, common, leaks, ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def made_texts(seed, n, most=60):
    """Made-up texts with shared words, odd characters, copies and empty ones."""
    rng = random.Random(seed)
    vocabulary = ["The", "été", "x1", "λόγος", "a", "b", "c", "don't", "É", " ", "İx", "中文字"] + [f"w{k}" for k in range(40)]
    texts = [rng.choice([" ", "\n", ", ", "|", " | "]).join(rng.choices(vocabulary, k=rng.randrange(1, most))) for _ in range(n)]
    return [None, "", "  ", "...", *texts, *texts[:3]]


@pytest.mark.parametrize("block", [1 << 26, 100])
def test_leaks(spark, monkeypatch, block):
    monkeypatch.setattr(leaks, "text_blocks", lambda items: common.text_blocks(items, block))
    rng, width = random.Random(5), 4
    items = [(k, t) for k, t in enumerate(made_texts(1, 12, 14))] + [(None, "w1 w2 w3 w4"), (3, "x1"), (50, "never seen")]
    docs = made_texts(2, 60) + ["A w1, w2 w3; w4 b c"]
    for k in range(20):
        at = rng.randrange(4, len(docs))
        docs[at] = f"{docs[at]} {items[rng.randrange(4, 16)][1]} tail"
    expected = {}
    for k, text in enumerate(docs):
        own, hit, named = words_of(text), set(), set()
        for item, t in items:
            w = words_of(t)
            size = min(width, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else ()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    named |= {str(item)} - {"None"}
        expected[k] = (len(own), len(hit), sorted(named), hit)
    rows = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(docs)], "doc_id long, text string, leaks string")
    test = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r["leaks"] for r in leaks.with_leaks(rows, test, width).collect()}
    assert {k: (r["n_words"], r["n_hit"], r["items"]) for k, r in found.items()} == {k: e[:3] for k, e in expected.items()}
    clean = {r["doc_id"]: r["text"] for r in leaks.without_leaks(rows.drop("leaks"), test, width).collect()}
    for k, text in enumerate(docs):
        assert words_of(clean[k]) == [w for i, w in enumerate(words_of(text)) if i not in expected[k][3]]
        assert expected[k][3] or clean[k] == text
    assert leaks.without_leaks(rows, test, width, whole=True).count() == sum(not e[1] for e in expected.values())
    assert leaks.with_leaks(rows.limit(0), test).count() == 0
    assert leaks.with_leaks(rows, test.limit(0)).where("leaks.n_hit > 0").count() == 0


def plain_ranks(docs, items, top):
    terms = {k: Counter(words_of(t)) for k, t in docs if words_of(t)}
    n_docs, length = len(terms), sum(sum(t.values()) for t in terms.values())
    df = Counter(w for t in terms.values() for w in t)
    out = []
    for item, text in items:
        scores = Counter()
        for word in words_of(text):
            for k, t in terms.items():
                m = 75 + 25 * sum(t.values()) * n_docs // length
                scores[k] += floor(1000 * log((2 * n_docs + 2) / (2 * df[word] + 1))) * (10**9 * t[word] // (1000 * t[word] + 12 * m))
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:top]
        out += [(item, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("top, batch", [(3, 10), (20, 10_000)])
def test_ranked_search(spark, monkeypatch, top, batch):
    docs = list(enumerate(made_texts(3, 150)))
    items = list(enumerate(made_texts(4, 15, 12))) + [(77, "unheard"), (78, "w1 w1 W1 w2")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n string")
    queries = spark.createDataFrame(items, "item_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = sorted(tuple(r) for r in ranking.rank_documents(rows, queries, top).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == plain_ranks(docs, items, top)
    assert ranking.rank_documents(rows.limit(0), queries).count() == ranking.rank_documents(rows, queries.limit(0)).count() == 0


def plain_alignment(texts, a_path, b_path):
    a_model = Tokenizer.from_file(a_path)
    a_model.encode_special_tokens = True
    b_model, spelt = alignment.load_pieces(b_path)
    a_bytes = alignment.load_tokenizer(a_path).decode_single_token_bytes
    groups, counts = {}, Counter()
    for k, text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(spelt[i] for i in b) != f" {text}".encode():
            a = b = []
        ends = [{}, {}]
        for side, ids, size in ((0, a, lambda i: len(a_bytes(i))), (1, b, lambda i: len(spelt[i]))):
            at = 0
            for n, i in enumerate(ids):
                at += size(i)
                ends[side][at] = n
        own, last = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = (ends[0][end] + 1, ends[1][end] + 1)
            own.append((a[last[0] : now[0]], b[last[1] : now[1]]))
            last = now
        groups[k] = (len(a), len(b), own)
        counts.update((x[-1], y[-1]) for x, y in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = {}
    for k, (n_a, n_b, own) in groups.items():
        links = [(x[-1], y[-1]) for x, y in own]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        out[k] = (n_a, n_b, len(own), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), text)
    return out


@pytest.mark.parametrize("piece_tokens", [alignment.PIECE_TOKENS, 7])
def test_alignment(spark, piece_tokens):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    texts = made_texts(6, 60) + ["<s> a <|endoftext|> <0x41>", "two  spaces ", "a▁b", "\x00\x01", "ﬁ   é é", "word " * 3000, "🙂" * 40]
    rows = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, row int")
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(rows, *paths, piece_tokens).collect()}
    assert found == plain_alignment(list(enumerate(texts)), *paths)
    assert alignment.align_tokens(rows.limit(0), *paths).count() == 0
