"""Classifiers, language model, tokenizer and templates against plain versions and held-out data."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelhouse.llm import bpe, chat, packing, quality, templates, toxicity, word_model

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizer = pytest.mark.skipif(not FOLDER, reason="no tokenizer files")
# Odd texts, made up for the tests.
TEXTS = [None, "", " \n\t ", "don't I'll <|endoftext|> 'S ²³½ 漢字かな\n\n x", "a" * 3000, "é́ \x00\x85 🎉👩‍👧 " * 30, "The the THE end", "The the THE end"]


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("score", F.lit("old"))


def test_toxic_pairs_are_learned():
    """Neither word is toxic alone (made-up words); only a pairwise model separates these texts."""
    rng = np.random.default_rng(1)
    rows = [(" ".join(["ab", *(["zug"] if a else []), *(["mip"] if b else []), *rng.choice(list("cdefgh"), 3)]), float(a and b)) for a, b in rng.integers(0, 2, (600, 2))]
    model = toxicity.pickle.loads(toxicity.fit_machine(pd.DataFrame(rows, columns=["text", "label"])))
    assert (model.score(pd.Series(["zug mip", "zug ab", "mip ab", "ab"])) >= 0.5).tolist() == [True, False, False, False]


def test_a_word_that_says_nothing_alone_counts_in_a_pair():
    """Made-up words: "mip" is as common in toxic as in clean texts, but makes "zug" toxic; "vex" always is."""
    rng = np.random.default_rng(2)

    def rows(n):
        for kind in rng.choice(["pair", "slur", "half", "clean"], n, p=[0.03, 0.07, 0.05, 0.85]):
            words = {"pair": ["zug", "mip"], "slur": ["vex"], "half": ["zug"], "clean": ["mip"] * int(rng.random() < 0.3)}[kind]
            yield kind, " ".join([*words, *(f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in rng.integers(0, 600, 30))]), float(kind in ("pair", "slur"))

    model = toxicity.pickle.loads(toxicity.fit_machine(pd.DataFrame(rows(12_000), columns=["kind", "text", "label"])))
    test = pd.DataFrame(rows(3000), columns=["kind", "text", "label"])
    found = (model.score(test["text"]) >= 0.5).groupby(test["kind"]).mean()
    assert min(found["pair"], found["slur"]) > 0.9 and max(found["half"], found["clean"]) < 0.1


def test_grades_are_ordered():
    texts = ["plain words here now"] * 40 + ["some!! words!! here now"] * 40 + ["ALL!! LOUD!! WORDS!! NOW!!"] * 40
    model = quality.pickle.loads(quality.fit_grades(pd.DataFrame({"text": texts, "grade": [2] * 40 + [1] * 40 + [0] * 40})))
    expected = model.tails(pd.Series(texts[::40])).sum(1)
    assert model.thresholds[0] < model.thresholds[1] and expected[0] > 1.5 > expected[1] > 0.5 > expected[2]


def test_scores_of_odd_texts_and_without_labels(spark, odd_texts):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.train_toxicity(odd_texts, none) is None
    assert [r["score"] for r in toxicity.with_toxicity(odd_texts, None).collect()] == [0.0] * len(TEXTS)
    assert quality.with_quality(odd_texts, quality.train_quality(odd_texts, quality.graded_labels(none))).where("tail_probability = 1").count() == len(TEXTS)
    labels = spark.createDataFrame([(k, k % 2, 1) for k in range(len(TEXTS))], "doc_id long, toxic int, quality int")
    scored = toxicity.with_toxicity(odd_texts, toxicity.train_toxicity(odd_texts, labels)).orderBy("doc_id").collect()
    assert all(0 <= r["score"] <= 1 for r in scored) and scored[6]["score"] == scored[7]["score"]


def test_word_model(spark, odd_texts):
    """Counts and base scores against plain Python."""
    rows = word_model.score_texts(odd_texts, F.col("doc_id") > 2).orderBy("doc_id").collect()
    words = [(t or "").encode().translate(word_model.LOWER).split() + [None] for t in TEXTS]
    counts = Counter(w for k, found in enumerate(words) for w in found if k > 2)
    total, kinds = sum(counts.values()), len(counts)
    for row, found in zip(rows, words):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in found)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(found), sum(counts[w] > 0 for w in found), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert word_model.score_texts(odd_texts.limit(0), F.lit(True)).count() == 0


def plain_score(text, counts, order):
    """log10 chance of a text by the definition: one byte at a time, from the longest context down."""
    stream, total = b"\xff" * order + text + b"\xff", 0.0
    for at in range(order, len(stream)):
        excluded = set()
        for length in range(order, -1, -1):
            seen = {b: n for b, n in counts.get(stream[at - length : at], {}).items() if b not in excluded}
            escape = 0 if len(seen) == 256 - len(excluded) else len(seen)
            if stream[at] in seen:
                total += math.log10(seen[stream[at]] / (sum(seen.values()) + escape))
                break
            if seen:
                total += math.log10(escape / (sum(seen.values()) + escape))
            excluded |= set(seen)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_running_text_is_the_context(spark):
    """Scores against the definition; the order of words matters, and all next bytes' chances add up to one."""
    texts = ["the cat sat on the mat", "the dog sat on the cat", "a cat and a dog", "on a mat", "the cat sat on the dog", "dog the on sat cat the", "zebra cats"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r["score"] for r in word_model.score_texts(docs, F.col("doc_id") < 4).orderBy("doc_id").collect()]
    order, counts = word_model.ORDER, {}
    for text in texts[:4]:
        stream = b"\xff" * order + text.encode() + b"\xff"
        for at in range(order, len(stream)):
            for length in range(order + 1):
                counts.setdefault(stream[at - length : at], Counter())[stream[at]] += 1
    assert scores == pytest.approx([plain_score(t.encode(), counts, order) for t in texts])
    assert scores[4] > scores[5] + 1
    context = int.from_bytes(b"eht \xff", "big")
    every = np.array([context << 8 | b for b in range(256)])
    nothing = (np.zeros(0, dtype=np.int64),) * 3
    top = np.arange(256), np.ones(256, dtype=np.int64), np.zeros(256)
    _, chance = word_model.score_contexts(every, np.where(every % 256 < 3, 2, 0), [top, *[nothing] * order])
    assert (10**chance).sum() == pytest.approx(1)


def test_contexts_that_end_alike_are_split(spark):
    """Many made-up addresses with one beginning: no part grows with them, and the scores stay the same."""
    texts = [f"http://example.org/{k:012}" for k in np.random.default_rng(3).integers(0, 10**12, 300)]
    keys, first, doc = word_model.followed_contexts([t.encode() for t in texts])
    grams = pd.DataFrame({"gram": keys, "n": np.diff(first, append=len(doc))})
    rows = spark.createDataFrame(grams)
    shared = spark.sparkContext.broadcast(word_model.shared_contexts(rows, most=20))
    parts = [part for _, part in word_model.with_home(rows, shared).toPandas().groupby("home")]
    assert max(map(len, parts)) <= 20 < grams.groupby(grams["gram"].to_numpy() >> 32).size().max()
    found = {}
    for part in parts:
        found |= dict(zip(*word_model.score_contexts(part["gram"].to_numpy(), part["n"].to_numpy(), shared.value)))
    whole = word_model.score_contexts(keys, grams["n"].to_numpy(), word_model.shared_contexts(rows, most=1 << 40))
    assert [found[k] for k in whole[0]] == pytest.approx(whole[1].tolist())


@needs_tokenizer
def test_encoding_equals_tiktoken_and_decodes(spark, odd_texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(path).ranks, special_tokens={})
    for row in bpe.decode_ids(bpe.encode_texts(odd_texts, path), path).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == own.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_perfect_hash_has_a_slot_for_each_key():
    keys = [str(k).encode() for k in range(5000)]
    slots = bpe.PerfectHash(keys)
    assert sorted(map(slots.slot, keys)) == list(range(5000))


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@needs_tokenizer
def test_packing_is_whole_and_gapless(spark, odd_texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = odd_texts.union(odd_texts.select(F.col("doc_id") + 100, "text", "score"))
    pieces = packing.pack_documents(docs, path, length=64).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u2").tolist()
        assert ids == [*packing.load_tokenizer(path).encode_ordinary(TEXTS[doc_id % 100] or ""), 1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = own["length"].sum()
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and size <= 64 and size & (size - 1) == 0
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_templates():
    render = templates.compile_template('{% for m in ms %}{% if m.who == "a" %}{% generation %}{{ m.say | up }}{% endgeneration %}{% else %}{{ "<" + m.say }}{% endif %};{% endfor %}', {"up": str.upper})
    out = render({"ms": [{"who": "a", "say": "hi"}, {"who": "b", "say": "yo"}]})
    assert "".join(out.chunks) == "HI;<yo;" and out.spans == [(0, 2)]
    folded = templates.fold(templates.parse('a{% if "x" == "x" %}b{% endif %}{{ "c" + "d" }}'), {})
    assert [p.parts[0].value for p in folded.parts] == ["abcd"]
    for bad in ("{% if a %}", "{{ a( }}", "{{ open('x') }}", "{% import os %}", "{{ a | nothing }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad)


def test_chat_round_trip(spark):
    """Made-up turns whose texts hold the template's own control strings."""
    said = [r"\### Assistant: </turn> ok", "<<turn><text>\\\\</turn>\n<turn>", None, "", "a\\"]
    turns = [(1, k, ("user", "assistant", None)[k % 3], text, 0) for k, text in enumerate(said)] + [(2, 0, "user", "x", 0), (2, 0, "user", "x", 0)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, formatted int")
    done = {r["conv_id"]: r for r in chat.format_conversations(rows).collect()}
    assert chat.read_back(done[1]["formatted"]) == [(t[2] or "", t[3] or "") for t in turns[:5]]
    assert len(chat.read_back(done[2]["formatted"])) == 2 and done[2]["spans"] == []
    digest = chat.conversation_digests(rows).where("conv_id = 1").first()
    assert digest["loss_sha256"] == hashlib.sha256((said[1] + said[4]).encode()).hexdigest()
    assert chat.conversation_digests(rows.limit(0)).count() == 0
