"""Phrase meanings learned from judged pairs: held-out pairs, and clusters across languages."""

import os

import pytest
from pyspark.sql import functions as F

from chatlens.operators.comments import closing_comment_near_duplicates
from chatlens.operators.meanings import comment_meanings, comment_phrases, phrase_meanings
from chatlens.sources.typed import read_table


@pytest.fixture(scope="module")
def judged(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "comment_translations")


@pytest.fixture(scope="module")
def learned(judged):
    return phrase_meanings(judged.filter("pair_id % 4 != 1")).checkpoint()


def test_held_out_pairs_are_judged_far_better_than_by_spelling(spark, judged, learned):
    held_out = judged.filter("pair_id % 4 = 1")
    texts = held_out.select(F.col("comment_a").alias("text")).union(held_out.select("comment_b"))
    means = comment_meanings(texts, learned, "text")
    side = lambda name: means.select(F.col("text").alias(f"comment_{name}"), F.col("meaning").alias(name))
    compared = held_out.join(side("a"), "comment_a", "left").join(side("b"), "comment_b", "left")
    right = lambda guess: compared.agg(F.avg((F.coalesce(guess, F.lit(False)) == F.col("same_meaning")).cast("double"))).first()[0]
    spelling = F.levenshtein(F.lower("comment_a"), F.lower("comment_b")) < 0.5 * F.greatest(F.length("comment_a"), F.length("comment_b"))
    assert right(F.col("a") == F.col("b")) > 0.95 > 0.7 > right(spelling)


def test_comments_of_other_languages_share_a_cluster(spark, learned):
    # Made-up chats with comments as reviewers have judged them.
    texts = ["Timeout", "Session expired", "Tiempo agotado", "Already reported", "повторный запрос", "something else entirely"]
    chats = spark.createDataFrame([("c", f"r{i}", t) for i, t in enumerate(texts)], "client_id string, room_code string, closing_comment string")
    key = {r.closing_comment: r.cluster_key for r in closing_comment_near_duplicates(chats, meanings=learned).collect()}
    assert key["Timeout"] == key["Session expired"] == key["Tiempo agotado"]
    assert key["Already reported"] == key["повторный запрос"] != key["Timeout"]
    assert key["something else entirely"] == "something else entirely"


def test_phrases_of_odd_comments(spark):
    rows = [("Wrong size - SOLVED.",), (" a;\nB (a) ",), ("e-mail sent",), ("",), ("!",), (None,)]
    found = [r[0] for r in spark.createDataFrame(rows, "t string").select(comment_phrases("t")).collect()]
    assert found == [["wrong size", "solved"], ["a", "b"], ["e-mail sent"], [], [], None]
    nothing = spark.createDataFrame([], "comment_a string, comment_b string, same_meaning boolean")
    assert phrase_meanings(nothing).count() == 0
