"""Filter audits and clusters against brute force, and quality scores on texts kept out of the fit."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm.clusters import assign, cluster_vectors, moved, no_bounds
from chatlens.llm.filter_audit import audit_filter_orders, lehmer_rank, mark_repeats, text_failures
from chatlens.llm.quality import fit_quality, score_quality


def test_ranks_of_beginnings_are_those_of_the_sorted_orders():
    orders = list(permutations(range(4)))
    for place, order in enumerate(orders):
        assert lehmer_rank(order, 4) == place
        assert orders[lehmer_rank(order[:2], 4)][:2] == order[:2]


def _audit(rows, names):
    want, part_rows = {}, {}
    for part, failed, flagged in rows:
        part_rows.setdefault(part, []).append((failed, flagged))
    for part, own in part_rows.items():
        removals, steps = Counter(), []
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                removals[name] += len(gone)
                redundant = sum(name in row[0] for row in own) - len(gone)
                steps.append(("".join(order), step, name, len(left), len(gone), redundant, sum(row[0] == {name} for row in own), sum(row[1] for row in gone)))
        want |= {(part, order, step): (*counts, removals[name]) for order, step, name, *counts in steps}
    return want


@pytest.mark.parametrize("names", ["PQ", "PQRS"])
def test_filter_audit_matches_brute_force(spark, names):
    rng = np.random.default_rng(5)
    rows = [(str(rng.integers(0, 3)), {n for n in names if rng.random() < 0.4}, bool(rng.random() < 0.5)) for _ in range(300)]
    rows += [(None, set(names), True), (None, set(), False)] + [("clean", set(), True)] * 3
    table = spark.createDataFrame([(p, [n in failed or None for n in names], flag, 1) for p, failed, flag in rows], "part string, f array<boolean>, flag boolean, rows int")
    audit = lambda t: audit_filter_orders(t, F.col("part"), {n: F.col("f")[i] for i, n in enumerate(names)}, {"flag": F.col("flag")})
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit(table).collect()}
    assert got == _audit(rows, names)
    assert audit(table.limit(0)).count() == 0


def test_text_rules_and_repeats(spark):
    rows = [(3, "a b  c"), (1, "a b  c"), (1, "a b  c"), (None, "a b  c"), (2, "A|b"), (4, " x x\tx\nx "), (5, ""), (6, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = table.select("doc_id", "text", *[c.alias(n) for n, c in text_failures(F.coalesce("text", F.lit("")), least_words=3).items()])
    by_id = {r.doc_id: tuple(r)[2:] for r in found.collect()}
    assert by_id[1] == (False, False, False, False)
    assert by_id[2] == (True, False, True, True)
    assert by_id[4] == (False, True, False, False)
    assert by_id[5] == by_id[6] == (True, False, False, False)
    marked = mark_repeats(table.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256)), "doc_id", "digest", "again")
    assert sorted((r.doc_id or 0, r.again) for r in marked.collect()) == [(0, False), (1, False), (1, False), (2, False), (3, True), (4, False), (5, False), (6, True)]


def _written(rng, junk):
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzéü"), rng.integers(2, 9))) for _ in range(rng.integers(20, 200))]
    if junk == "signs":
        words = [w + "###" for w in words]
    elif junk == "capitals":
        words = [w.upper() + "!!" for w in words]
    elif junk == "repeats":
        words = [w for w in words for _ in range(9)]
    return " ".join(words).capitalize() + "."


def test_quality_is_learned_without_bad_examples(spark):
    rng = np.random.default_rng(9)
    kinds = [None, None, None, "signs", "capitals", "repeats"]
    texts = [(i, _written(rng, kinds[rng.integers(0, 6)] if i % 4 else None), i % 4) for i in range(1600)]
    docs = spark.createDataFrame(texts + [(None, None, 1), (5000, "", 1)], "doc_id long, text string, quality long").repartition(3)
    good = docs.filter("doc_id % 4 = 0 and doc_id < 1000").select("doc_id")
    model = fit_quality(docs, good.union(good).union(spark.createDataFrame([(None,)], "doc_id long")))
    assert 0.5 < model.prior < 0.75
    fresh = [(i, _written(rng, kinds[i % 6])) for i in range(600)]
    scores = {r.doc_id: r.quality for r in score_quality(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert np.mean([(scores[i] >= 0.7) == (kinds[i % 6] is None) for i in scores]) > 0.95
    whole = score_quality(docs, model)
    assert whole.columns == docs.columns and whole.filter("quality between 0 and 1").count() == docs.count()
    unknown = fit_quality(docs, good.limit(0))
    assert unknown.prior == 0 and score_quality(docs, unknown).filter("quality != 0").isEmpty()
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), good)).count() == 0


def test_bounds_never_change_an_assignment():
    rng = np.random.default_rng(1)
    points = rng.integers(-6, 7, (4000, 3))
    for clusters in (1, 2, 9, 40):
        centroids, bounds, before = points[:clusters].copy(), no_bounds(len(points), clusters), points[:clusters]
        for _ in range(6):
            bounds = assign(points, moved(bounds, before, centroids), centroids)
            squares = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
            assert (bounds.near == squares.argmin(axis=1)).all()
            before = centroids
            centroids = np.stack([points[bounds.near == k].sum(axis=0) // max((bounds.near == k).sum(), 1) for k in range(clusters)])


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 4)).round(2)
    vectors[:200] = vectors[0]  # one vector that occurs very often
    odd = [(900, None), (901, [None] * 4), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [1.0] * 5), (None, [1.0] * 4)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())]
    table = spark.createDataFrame([(*row, 0) for row in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    points = np.floor(np.array([v for _, v in rows]) * 16).astype(int)
    found = cluster_vectors(table, clusters=6, rounds=4, dimensions=4, scale=16)
    got = found.collect()
    first = spark.createDataFrame([(i,) for i, _ in rows], "i long").selectExpr("i", "sha2(concat('3:', i), 256) h").orderBy("h", "i").limit(6).collect()
    centroids = np.array([points[r.i] for r in first])
    for _ in range(5):
        squares = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        near, last = squares.argmin(axis=1), centroids
        centroids = np.stack([points[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c for k, c in enumerate(centroids)])
    best = squares.min(axis=1)
    want = [(i, int(k), int(d), int(best[near == k].sum()), int(best.sum()), last[k].tolist()) for (i, _), k, d in zip(rows, near, best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert cluster_vectors(table.limit(0)).count() == 0
    assert cluster_vectors(table.filter("vec_id = 7"), dimensions=4).count() == 1
