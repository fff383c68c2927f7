"""Runnable corpus jobs: each reads tables of a folder and returns one row per document, query or conversation.

They apply the package's operators to whole tables and reduce the operators' outputs
(texts, spans, token ids) to counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import (
    byte_bpe,
    chat_format,
    clusters,
    decontamination,
    filter_audit,
    languages,
    licenses,
    nearest,
    personal_data,
    quality,
    repeated_passages,
    similar_texts,
    toxicity,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents linked by 4-word shingles at a similarity of 0.85."""
    return similar_texts.similar_text_groups(_read(spark, folder, "documents"), words=4, threshold=0.85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in 10-word windows of benchmark texts, and the items they come from."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, _read(spark, folder, "benchmark"), window=10)
    names = F.array_sort(F.transform("overlap.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the bytes they decode to."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode_texts(docs, rank_file=rank_file).select("doc_id", "tokens.ids")
    return byte_bpe.decode_tokens(tokens, "ids", rank_file=rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        byte_bpe.ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(conversations: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Format every conversation, read it back from its tokens and mask, and digest what was read."""
    read = chat_format.read_chats(chat_format.format_chats(conversations, rank_file=rank_file), rank_file=rank_file)
    turns = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join("loss_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, learned from the two thirds of documents that are not held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = languages.fit_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("languages.main").alias("lang_pred"), F.col("languages.share").alias("score")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the three quarters of labels that are not held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    model = toxicity.fit_toxicity(docs, _read(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.REJECT_FROM).cast("int").alias("predicted"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, result="spans").select("doc_id", "spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in each document, with coverage and place of each."""
    found = licenses.scan_licenses(_read(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _read(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte passages that an earlier document has."""
    return repeated_passages.remove_repeated_passages(_read(spark, folder, "documents"), length=50, keep_bytes=False)


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per source, at each step of every order in which they can run.

    The filters are: A under 200 words, B under half of the words distinct, C over 2 % capitals, D odd
    signs, E the text of a smaller id. Losses of labelled good and of toxic documents are counted apart.
    """
    text = F.coalesce("text", F.lit(""))
    rules = filter_audit.text_failures(text).values()
    docs = _read(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        *[failed.alias(name) for name, failed in zip("ABCD", rules)],
    )
    labels = _read(spark, folder, "labels").filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = filter_audit.mark_repeats(docs, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return filter_audit.audit_filter_orders(
        marked, F.col("part"), {name: F.col(name) for name in "ABCDE"}, {name: F.col(name) for name in ("good", "toxic")}
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from unlabelled texts and the good ones among labels that are not held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    model = quality.fit_quality(docs, _read(spark, folder, "labels").filter(~held_out & (F.col("quality") == 1)))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality.ACCEPT_FROM).cast("int").alias("predicted"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each 64-component vector after ten rounds of exact k-means with eight centroids."""
    return clusters.cluster_vectors(_read(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", clusters.centroid_digest("centroid").alias("centroid_sha256")
    )
