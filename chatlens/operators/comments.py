"""Closing comments: folded groups, word frequencies, top comments and frequent ones.

Comments are free text, so every operator first counts rows per distinct
(client, comment) and only then works on the text; a comment repeated a million
times is processed once per partition.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from chatlens.config import DEFAULT, ReportConfig
from chatlens.operators.meanings import comment_meanings
from chatlens.operators.reports import bot_closure_reasons

WORD = r"[\p{L}\p{Nd}]+"


def fold_text(text: str | None) -> str | None:
    """Unicode NFKC, then case-folded, then white-space runs made one space and trimmed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _fold_series(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def folded_comment(col):
    """Column of folded comments: an Arrow-batched pandas UDF over ``fold_text``
    (Spark has no built-in NFKC normalization or Unicode case folding)."""
    return pandas_udf(_fold_series, "string")(col)


def closing_comment_groups(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved bot-closed chats per client and folded comment, with the number of
    distinct original texts folded into each group."""
    per_text = (
        chats.filter((F.col("status") == config.resolved_status) & (F.col("closed_by") == config.bot_closer))
        .groupBy("client_id", "closing_comment")
        .agg(F.count("room_code").alias("n"))
    )
    return (
        per_text.withColumn("comment_key", folded_comment("closing_comment"))
        .groupBy("client_id", "comment_key")
        .agg(F.sum("n").cast("bigint").alias("chats"), F.count("closing_comment").alias("variants"))
    )


def closing_comment_terms(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client, closer kind (bot or agent) and word: occurrences and comments.

    Words are maximal runs of Unicode letters or decimal digits after lower-casing."""
    kind = F.when(F.col("closed_by") == config.bot_closer, F.lit("bot")).when(
        F.col("closed_by").isNotNull(), F.lit("agent")
    )
    per_text = (
        chats.filter(F.col("closing_comment").isNotNull())
        .select("client_id", kind.alias("closer_kind"), "closing_comment")
        .filter(F.col("closer_kind").isNotNull())
        .groupBy("client_id", "closer_kind", "closing_comment")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    words = per_text.select(
        "client_id", "closer_kind", "n", F.regexp_extract_all(F.lower("closing_comment"), F.lit(WORD), 0).alias("ws")
    )
    per_word = words.select(
        "client_id", "closer_kind", "n", "ws", F.explode(F.array_distinct("ws")).alias("word")
    ).select(
        "client_id", "closer_kind", "word", "n", F.size(F.filter("ws", lambda w: w == F.col("word"))).alias("occ")
    )
    return per_word.groupBy("client_id", "closer_kind", "word").agg(
        F.sum(F.col("occ") * F.col("n")).cast("bigint").alias("occurrences"),
        F.sum("n").cast("bigint").alias("comments"),
    )


def top_closing_comments(
    chats: DataFrame, month: int, k: int = 5, buckets: int = 64, config: ReportConfig = DEFAULT
) -> DataFrame:
    """The ``k`` most frequent exact closing comments of the month's resolved
    bot-closed chats per client; ties go to the smaller text by code point.

    Two-phase top-k: comments are first ranked within (client, hash bucket of the
    text), keeping ``k`` per bucket, and the final ranking per client sees at most
    ``k * buckets`` candidates. A client with millions of distinct comments is thus
    never sorted in one task. The result equals a direct ranking, because any
    comment in a client's top k is in the top k of its own bucket."""
    order = [F.desc("total_chats"), F.asc("closing_comment")]
    reasons = bot_closure_reasons(chats, month, config).filter(F.col("closing_comment").isNotNull())
    salted = reasons.withColumn("bucket", F.pmod(F.xxhash64("closing_comment"), F.lit(buckets)))
    local = Window.partitionBy("client_id", "bucket").orderBy(*order)
    candidates = salted.withColumn("r", F.row_number().over(local)).filter(F.col("r") <= k)
    final = Window.partitionBy("client_id").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .filter(F.col("rank") <= k)
        .select("client_id", "rank", "closing_comment", "total_chats")
    )


def frequent_closing_comments(chats: DataFrame, share: float = 0.01, config: ReportConfig = DEFAULT) -> DataFrame:
    """Closing comments of bot-closed chats (any status) making up at least ``share``
    of a client's kept rows, with their count and the client's kept-row total.

    One scan with map-side partial counts per (client, comment). The per-client
    totals are an aggregate of those counts (one row per client), joined back by
    client, so a client with many distinct comments is never gathered in one task."""
    counts = (
        chats.filter((F.col("closed_by") == config.bot_closer) & F.col("closing_comment").isNotNull())
        .groupBy("client_id", "closing_comment")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    totals = counts.groupBy("client_id").agg(F.sum("est_count").cast("bigint").alias("kept_rows"))
    return (
        counts.join(totals, "client_id")
        .filter(F.col("est_count") >= F.lit(share) * F.col("kept_rows"))
        .select("client_id", "closing_comment", "est_count", "kept_rows")
    )


def _shingle_text(text: str | None) -> str | None:
    """Folded comment without accents or punctuation, for character shingles."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKD", fold_text(text))
    kept = "".join(ch for ch in folded if not unicodedata.combining(ch))
    return " ".join("".join(ch if ch.isalnum() else " " for ch in kept).split())


def _shingle_series(texts: pd.Series) -> pd.Series:
    return texts.map(_shingle_text, na_action="ignore")


def closing_comment_near_duplicates(
    chats: DataFrame,
    n: int = 3,
    tables: int = 24,
    rows_per_band: int = 4,
    seed: int = 11,
    config: ReportConfig = DEFAULT,
    meanings: DataFrame | None = None,
) -> DataFrame:
    """Cluster each client's closing comments that say nearly the same thing.

    With ``meanings`` of phrases (see ``operators.meanings``), comments that name the same things
    in other words, scripts or languages share a cluster too.

    Comments are folded (NFKC, case, spacing), stripped of accents and punctuation,
    cut into character ``n``-grams and MinHashed. ``tables`` hash values are grouped
    into bands of ``rows_per_band``; two comments sharing any band are likely to have
    high n-gram overlap. Clusters are the connected components of the
    comment-band graph, found by propagating the smallest comment id along
    comment -> band -> comment edges with joins and aggregates (no candidate pairs
    are materialized). One row per client and distinct comment text, with its
    cluster's representative text (the smallest member) and the chats in the cluster.
    """
    from pyspark.ml.feature import HashingTF, MinHashLSH, NGram

    per_text = (
        chats.filter(F.col("closing_comment").isNotNull())
        .groupBy("client_id", "closing_comment")
        .agg(F.count("room_code").alias("chats"))
        .withColumn("shingled", pandas_udf(_shingle_series, "string")("closing_comment"))
    )
    chars = per_text.withColumn(
        "chars", F.split(F.concat(F.lit(" "), F.coalesce("shingled", F.lit("")), F.lit(" ")), "")
    )
    grams = NGram(n=n, inputCol="chars", outputCol="grams").transform(chars)
    tf = HashingTF(inputCol="grams", outputCol="tf", numFeatures=1 << 18, binary=True).transform(grams)
    usable = tf.filter(F.size("grams") > 0)
    model = MinHashLSH(inputCol="tf", outputCol="mh", numHashTables=tables, seed=seed).fit(usable)
    from pyspark.ml.functions import vector_to_array

    hashed = model.transform(usable).select(
        "client_id", "closing_comment", "chats",
        F.transform("mh", lambda v: vector_to_array(v)[0]).alias("h"),
    )
    bands = hashed.select(
        "client_id", "closing_comment",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(tables // rows_per_band - 1)),
            lambda b: F.concat_ws(":", b.cast("string"),
                                  F.array_join(F.slice("h", b * rows_per_band + 1, rows_per_band).cast("array<string>"), ",")),
        )).alias("band"),
    ).distinct()
    if meanings is not None:
        meant = comment_meanings(hashed, meanings).select("closing_comment", F.concat(F.lit("meaning:"), F.col("meaning")).alias("band"))
        bands = bands.unionByName(hashed.select("client_id", "closing_comment").join(meant, "closing_comment"))
    bands = bands.checkpoint()

    labels = hashed.select("client_id", "closing_comment", F.col("closing_comment").alias("label")).checkpoint()
    while True:
        band_min = labels.join(bands, ["client_id", "closing_comment"]).groupBy("client_id", "band").agg(
            F.min("label").alias("label")
        )
        new = (
            bands.join(band_min, ["client_id", "band"])
            .groupBy("client_id", "closing_comment")
            .agg(F.min("label").alias("new_label"))
            .join(labels, ["client_id", "closing_comment"])
            .select("client_id", "closing_comment", F.least("label", "new_label").alias("label"),
                    (F.col("new_label") < F.col("label")).alias("changed"))
            .checkpoint()
        )
        changed = new.filter("changed").limit(1).count()
        labels = new.drop("changed")
        if changed == 0:
            break
    clustered = labels.join(hashed.select("client_id", "closing_comment", "chats"), ["client_id", "closing_comment"])
    leftovers = per_text.join(hashed.select("client_id", "closing_comment"), ["client_id", "closing_comment"], "left_anti")
    clustered = clustered.unionByName(
        leftovers.select("client_id", "closing_comment", F.col("closing_comment").alias("label"), "chats")
    )
    sizes = clustered.groupBy("client_id", "label").agg(
        F.count(F.lit(1)).alias("cluster_texts"), F.sum("chats").alias("cluster_chats")
    )
    return clustered.join(sizes, ["client_id", "label"]).select(
        "client_id", "closing_comment", F.col("label").alias("cluster_key"), "chats",
        "cluster_texts", F.col("cluster_chats").cast("bigint").alias("cluster_chats"),
    )
