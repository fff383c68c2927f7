"""What closing comments say, whatever the wording or language, learned from judged pairs of comments.

A comment names an issue, an outcome or both. Two comments that mean the same name the same things,
but a pair does not tell which phrase stands for which. Phrases are therefore aligned as in statistical
translation: each phrase of one side is shared out over those of the other in proportion to
how often they go together in all pairs, until the shares settle. Phrases that are mostly aligned when they meet have one
meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Signs between the phrases of a comment, in Latin and Chinese writing.
PHRASE_BREAK = r"[:;()\n,：；（），]|\s-\s"


def comment_phrases(text: Column | str) -> Column:
    """The different phrases of a comment in lower case, without outer blanks, full stops and exclamation marks."""
    column = F.col(text) if isinstance(text, str) else text
    tidy = lambda phrase: F.regexp_replace(F.regexp_replace(phrase, r"\s+", " "), r"\A[ .!]+|[ .!]+\z", "")
    return F.array_distinct(F.filter(F.transform(F.split(F.lower(column), PHRASE_BREAK), tidy), lambda phrase: phrase != ""))


def _aligned(pairs: DataFrame, rounds: int) -> DataFrame:
    """``(x, y, aligned, together)``: how often two phrases meet in pairs of one meaning, and stand for each other there."""
    alike = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).withColumn("pair", F.struct("a", "b"))
    cells = alike.select("pair", "n", F.explode("a").alias("x"), "b").select("pair", "n", "x", F.explode("b").alias("y")).checkpoint()
    found = cells.select("x", "y", F.lit(1.0).alias("weight")).distinct()
    for _ in range(rounds):
        share = F.col("weight") / F.sum("weight").over(Window.partitionBy("pair", "y"))
        counted = cells.join(found.select("x", "y", "weight"), ["x", "y"]).withColumn("share", share).groupBy("x", "y").agg(
            F.sum(F.col("n") * F.col("share")).alias("aligned"), F.sum("n").alias("together")
        )
        weight = F.col("aligned") / F.sum("aligned").over(Window.partitionBy("x"))
        found = counted.withColumn("weight", weight).checkpoint()
    return found.select("x", "y", "aligned", "together")


def _components(links: DataFrame) -> DataFrame:
    """``(phrase, meaning)`` of linked phrases; a meaning is named by its first phrase."""
    labels = links.groupBy(F.col("x").alias("phrase")).agg(F.least(F.min("y"), F.first("x")).alias("meaning")).checkpoint()
    while True:
        reached = links.join(labels, F.col("y") == F.col("phrase")).groupBy("x").agg(F.min("meaning").alias("reached"))
        moved = labels.join(reached, F.col("phrase") == F.col("x")).select(
            "phrase", F.least("meaning", "reached").alias("meaning"), (F.col("reached") < F.col("meaning")).alias("moved")
        ).checkpoint()
        labels = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return labels


def phrase_meanings(judged: DataFrame, rounds: int = 6) -> DataFrame:
    """``(phrase, meaning)`` learned from ``judged(comment_a, comment_b, same_meaning)``.

    Some judgements are wrong, so a link between two phrases needs support: they are aligned in most of the pairs
    where they meet, single phrases judged to differ counting against them, and either more than one pair or a third
    phrase says so too. Phrases without such a link are absent. Rows with a null are ignored.
    """
    sides = judged.select(comment_phrases("comment_a").alias("a"), comment_phrases("comment_b").alias("b"), "same_meaning")
    sides = sides.filter((F.size("a") > 0) & (F.size("b") > 0))
    both = sides.unionByName(sides.select(F.col("b").alias("a"), F.col("a").alias("b"), "same_meaning"))
    single = both.filter(~F.col("same_meaning") & (F.size("a") == 1) & (F.size("b") == 1))
    against = single.select(F.col("a")[0].alias("x"), F.col("b")[0].alias("y"), F.lit(0.0).alias("aligned"), F.lit(1).cast("bigint").alias("together"))
    counts = _aligned(both.filter("same_meaning"), rounds).unionByName(against)
    ends = (F.least("x", "y").alias("first"), F.greatest("x", "y").alias("last"))
    # Every pair is there from both sides, so each meeting counts twice.
    scored = counts.filter("x != y").groupBy(*ends).agg((F.sum("aligned") / 2).alias("aligned"), (F.sum("together") / 2).alias("together"))
    likely = scored.filter(F.col("aligned") > 0.5 * F.col("together"))
    links = likely.select(F.col("first").alias("x"), F.col("last").alias("y"), "aligned").unionByName(
        likely.select(F.col("last").alias("x"), F.col("first").alias("y"), "aligned")
    ).checkpoint()
    through = links.select("x", F.col("y").alias("third")).join(links.select(F.col("x").alias("third"), "y"), "third").select("x", "y").distinct()
    agreed = links.join(through.withColumn("agreed", F.lit(True)), ["x", "y"], "left")
    return _components(agreed.filter((F.col("aligned") >= 2) | F.col("agreed")).select("x", "y").checkpoint())


def comment_meanings(comments: DataFrame, meanings: DataFrame, text_column: str = "closing_comment") -> DataFrame:
    """``(text_column, meaning)`` of the different comments whose phrases are all known: their meanings in order."""
    phrases = comments.select(text_column).distinct().select(text_column, F.explode(comment_phrases(text_column)).alias("phrase"))
    known = phrases.join(meanings, "phrase", "left").groupBy(text_column).agg(
        F.count(F.when(F.col("meaning").isNull(), 1)).alias("unknown"), F.sort_array(F.collect_set("meaning")).alias("meaning")
    )
    return known.filter("unknown = 0").select(text_column, F.array_join("meaning", " + ").alias("meaning"))
