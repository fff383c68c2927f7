"""Operators that compare rows with each other, against brute force on made-up rows."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from chatlens.llm.groups import connected_components
from chatlens.llm.nearest import nearest_neighbours
from chatlens.llm.repeated_passages import remove_repeated_passages, segments_of
from chatlens.llm.similar_texts import drop_similar_texts, similar_text_groups
from chatlens.llm.words import text_slices


def _variants(rng, groups=12, each=9, words=60):
    """Groups of texts with a few changed words each, exact copies, and odd rows."""
    texts = []
    for _ in range(groups):
        base = rng.integers(0, 5000, words)
        for _ in range(each):
            own = base.copy()
            own[rng.integers(0, words, rng.integers(0, 5))] = rng.integers(0, 5000)
            texts.append(" ".join(f"W{w}" for w in own))
    return texts + texts[:5] + [None, "", " \n", "one two", "One  two", "one two three"]


def _components(texts, words, threshold):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_similar_texts_match_brute_force(spark):
    texts = _variants(np.random.default_rng(2))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string").repartition(3)
    want = _components(texts, 4, 0.7)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(docs, words=4, threshold=0.7).collect()} == want
    kept = drop_similar_texts(docs, words=4, threshold=0.7)
    assert {r.doc_id for r in kept.collect()} == {label for _, label in want.values()} and kept.columns == docs.columns


def test_similar_texts_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "v w x y z"), (2, "a b c d e"), (3, "v w x y z"), (None, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in similar_text_groups(docs).collect())
    assert found == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 1)]
    assert similar_text_groups(docs.limit(0)).count() == 0


def test_similar_texts_are_kept_once_when_rows_repeat_or_lack_an_id(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "p q r s t u"), (None, "p q r s t u"),
            (None, "P q r  s t u"), (3, "g h i j k l"), (3, "m n o p q r"), (4, ""), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, (r.text or "").lower().split()) for r in drop_similar_texts(docs).collect()]
    want = [(1, "a b c d e f"), (None, "p q r s t u"), (3, "g h i j k l"), (3, "m n o p q r"), (4, ""), (5, "")]
    assert sorted(kept, key=str) == sorted([(i, t.split()) for i, t in want], key=str)


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(4)
    alphabet = np.array(list("abé \n"))
    shared = ["".join(rng.choice(alphabet, size=n)) for n in (12, 20, 40, 90)]
    texts = ["".join(rng.choice(shared) if rng.random() < 0.4 else "".join(rng.choice(alphabet, size=9)) for _ in range(rng.integers(0, 12))) for _ in range(120)]
    rows = list(enumerate(texts)) + [(500, texts[3]), (500, texts[3]), (501, None), (502, "a" * 3000), (503, "a" * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    length, seen, want = 12, {}, {}
    for doc, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            seen.setdefault(data[k : k + length], doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - length + 1):
            gone[k : k + length] |= seen[data[k : k + length]] < doc
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[doc] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept)
    got = remove_repeated_passages(docs, length=length).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (*tuple(r)[1:5], bytes(r.kept)) for r in got} == want
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_segments_of_one_bucket_differ_in_all_bits_of_their_identifier():
    rng = np.random.default_rng(8)
    filler = lambda: "".join(rng.choice(list("abcdefgh"), size=30))
    (part,) = text_slices(pa.array([f"{filler()}one frequent phrase that everybody writes{filler()}" for _ in range(2000)]))
    segments, _ = segments_of(part, 50)
    buckets, size = np.unique(segments.bucket, return_counts=True)
    codes = segments.code[segments.bucket == buckets[size.argmax()]]
    assert len(codes) > 100
    for shift in (0, 32):
        assert len(np.unique(codes >> np.uint64(shift) & np.uint64(0xFFFFFFFF))) > 0.99 * len(np.unique(codes)) > 100


@pytest.mark.parametrize("length", [2, 3, 7, 50, 120])
def test_refined_buckets_are_equal_for_equal_strings_only(length):
    rng = np.random.default_rng(length)
    (part,) = text_slices(pa.array(["".join(rng.choice(["ab", "b", "abba" * 20], size=400)), "ab" * 400, ""]))
    _, codes = segments_of(part, length)
    strings = [part.data[k : k + length].tobytes() for k in range(len(part.data) - length + 1)]
    assert len(codes) == len(strings)
    assert len(set(zip(strings, codes.tolist()))) == len(set(strings)) == len(set(codes.tolist()))


@pytest.mark.parametrize("length", [2, 3, 5, 50])
def test_copies_are_cut_at_any_length(spark, length):
    rng = np.random.default_rng(9)
    passage = "".join(rng.choice(list("abcdefghij"), size=length))
    docs = spark.createDataFrame([(1, f"0{passage}1"), (2, f"2{passage}3{passage}"), (3, passage[1:])], "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_passages(docs, length=length).collect()}
    assert found == {1: f"0{passage}1", 2: "23", 3: passage[1:]}


def test_neighbours_reach_the_asked_recall_and_break_ties(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 24)).round(3)
    vectors[:300] = vectors[0]  # one vector that occurs very often
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.filter("vec_id % 50 = 0")
    found = {}
    for r in nearest_neighbours(table, asked).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, near in found.items():
        closeness = np.round(unit @ unit[query], 12)
        closeness[query] = -2
        best = np.lexsort((np.arange(len(unit)), -closeness))[:5].tolist()
        hits += len({v for v, _ in near} & set(best))
        if query < 300:
            assert [v for v, _ in near] == best
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * len(found)
    few = nearest_neighbours(table.filter("vec_id in (0, 1000, 2000)"), asked.filter("vec_id = 1000"))
    assert few.count() == 2
    assert nearest_neighbours(table.limit(0), asked).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    result = corpus_pipeline.run(spark, folder)
    assert 0.7 * docs.count() < result.count() < docs.count()
    assert result.filter("n_tokens != size(token_ids)").isEmpty()
