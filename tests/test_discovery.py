"""Search by misspelt names and distances between people against plain versions."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from reelhouse.operators.graphs import shared_group_distances, store_in_buckets
from reelhouse.operators.matching import edit_distance_join
from reelhouse.plans import discovery


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def made_names(seed, n):
    rng = random.Random(seed)
    base = ["", "a", "ab", "éa", "the sea", "episode #1.2", "episode #1.23", "🙂b", "tale of two cities"]
    for _ in range(n):
        name = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "a", "é", " ", "12"])
        base.append("".join(name))
    return [None, *base]


def test_edit_distance_join(spark):
    left, right = made_names(1, 60), made_names(2, 80)
    frames = [spark.createDataFrame([(x,) for x in names], f"{c} string") for names, c in ((left, "asked"), (right, "name"))]
    for most in (1, 2):
        found = sorted(tuple(r) for r in edit_distance_join(*frames, "asked", "name", most).collect())
        pairs = {(a, b, edits(a, b)) for a in left for b in right if a is not None and b is not None}
        assert found == sorted(p for p in pairs if p[2] <= most)


def test_search_keeps_the_best_known_of_equal_names(spark):
    """Made-up titles; 30 share one name, so only the best known of them can be found."""
    rows = [(f"t{k:02}", "the sea") for k in range(30)] + [("t05", "the seas"), ("u1", "he sea"), ("u2", "tha seu"), ("u3", "unlike"), ("u1", "he sex")]
    votes = [(f"t{k:02}", k) for k in range(0, 30, 2)] + [("u2", 5)]
    names, known = spark.createDataFrame(rows, "tconst string, name string"), spark.createDataFrame(votes, "tconst string, num_votes long")
    searches = ["te sea", "he sea", "zzzzzz"]
    found = discovery.search_titles_by_name(spark.createDataFrame([(s,) for s in searches * 2], "search_text string"), names, known)
    expected, held = [], defaultdict(set)
    for title, name in rows:
        held[title].add(name)
    for s in searches:
        near = [(*min((edits(s, n), n) for n in own), title) for title, own in held.items()]
        best = sorted((d, -dict(votes).get(t, -1), t, n) for d, n, t in near if d <= 2)[:10]
        expected += [(s, k, t, n, d) for k, (d, _, t, n) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_every_search_finds_its_title(spark, small_dir):
    found = discovery.search_titles(spark, small_dir)
    assert found.where("rank = 1 and distance > 1").count() == 0 and found.where("rank = 1").count() > 0
    assert found.groupBy("search_text").agg(F.count("*").alias("n"), F.max("rank").alias("last")).where("n <> last or n > 10").count() == 0


def test_distances(spark):
    rng = random.Random(3)
    rows = [(f"p{rng.randrange(60)}", f"g{rng.randrange(50)}") for _ in range(80)] + [("p0", "g0"), ("alone", None), (None, "g0")]
    members = defaultdict(set)
    for m, g in rows:
        if m and g:
            members[g].add(m)
    distance, edge = {"p0": 0}, {"p0"}
    while edge:
        edge = {m for own in members.values() if own & edge for m in own} - distance.keys()
        distance |= dict.fromkeys(edge, max(distance.values()) + 1)
    found = shared_group_distances(spark.createDataFrame(rows * 2, "m string, g string"), "m", "g", "p0").collect()
    assert sorted(map(tuple, found), key=str) == sorted(((m, distance.get(m)) for m in {m for m, _ in rows if m}), key=str)


def test_stored_links_stay_in_place(spark):
    links = spark.range(1000).select((F.col("id") % 50).alias("member"), F.col("id").alias("group"))
    name = store_in_buckets(links, "member")
    asked = spark.range(5).toDF("member").hint("shuffle_hash")
    found = spark.table(name).join(asked, "member", "left_semi")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # only what is asked for moves
    assert found.count() == 100
    spark.sql(f"DROP TABLE {name}")
