"""Turn a documents table into clean, tokenised training text, one written stage after another.

Each stage takes ``(spark, docs, folder)``: the documents its predecessor kept, and the folder
that holds the other tables (``labels``, ``benchmark``). All stages but the last return the
columns of ``docs``; the last adds each text's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import byte_bpe, decontamination, personal_data, similar_texts, toxicity
from chatlens.plans.workspace import fresh_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic, by a lexicon learned from the labelled ones."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    return toxicity.score_toxicity(docs, model, result=score).filter(F.col(score) < toxicity.REJECT_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles at a similarity of 0.8."""
    return similar_texts.drop_similar_texts(docs, words=5, threshold=0.8)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that consist mostly of them."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in the place of the data."""
    return personal_data.mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids and their number."""
    tokens = byte_bpe.encode_texts(docs.select("doc_id", "text"))
    return tokens.select("doc_id", "text", F.col("tokens.ids").alias("token_ids"), F.size("tokens.ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result and reading it again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    output = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
