"""Learned models over chats: survey submission, survey score and agent profiles.

Features are hashed (``FeatureHasher``) from categorical text and bucketed
numbers, so the feature space has a fixed size and no dictionary of categories is
built on the driver, however many clients, channels or comments there are.
Training and scoring are Spark ML jobs over the whole table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.classify import channel_class, device_family, flow_step_count
from chatlens.operators.agents import agent_profiles

SPLIT_AT = "2025-01-01 00:00:00"
HASH_FEATURES = 1 << 12


def _bucket(seconds: Column, edges=(30, 60, 120, 300, 900)) -> Column:
    """A duration as a category: 'none', or the first edge it does not exceed."""
    out = F.when(seconds.isNull(), F.lit("none"))
    for e in edges:
        out = out.when(seconds <= e, F.lit(f"<={e}"))
    return out.otherwise(F.lit(f">{edges[-1]}"))


def survey_features(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Feature columns of triggered surveys (nothing from the submission itself)."""
    closer = (
        F.when(F.col("closed_by") == config.bot_closer, F.lit("bot"))
        .when(F.col("closed_by").isin(*config.excluded_agent_closers), F.lit("persona"))
        .when(F.col("closed_by").isNotNull(), F.lit("agent"))
        .otherwise(F.lit("none"))
    )
    t = F.col("csat_triggered_at")
    return chats.filter(t.isNotNull()).select(
        "client_id",
        "room_code",
        t.alias("triggered_at"),
        F.coalesce(F.col("channel"), F.lit("none")).alias("f_channel"),
        F.coalesce(channel_class("channel", config), F.lit("none")).alias("f_channel_class"),
        F.coalesce(device_family("user_os", config), F.lit("none")).alias("f_device"),
        closer.alias("f_closer"),
        F.coalesce(F.col("status"), F.lit("none")).alias("f_status"),
        _bucket(F.col("first_response_sec")).alias("f_first"),
        _bucket(F.col("total_response_sec"), (60, 300, 900, 3600)).alias("f_total"),
        F.coalesce(F.least(flow_step_count("flow", config), F.lit(10)), F.lit(0)).cast("string").alias("f_depth"),
        F.hour(t).cast("string").alias("f_hour"),
        F.weekday(t).cast("string").alias("f_weekday"),
        F.coalesce(F.lower(F.trim("closing_comment")), F.lit("none")).alias("f_comment"),
        F.coalesce(F.col("recipe_name"), F.lit("none")).alias("f_recipe"),
        "csat_submitted_at",
        "csat_score",
    )


# Hashed into the model. Richer sets (comment text, recipe, hour, path depth) were
# tried and generalized worse to later months than this compact one.
FEATURE_COLUMNS = ["f_channel", "f_closer", "f_first", "f_device"]


def _hasher() -> FeatureHasher:
    return FeatureHasher(inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=HASH_FEATURES)


def _split(df: DataFrame, split_at: str):
    cut = F.lit(split_at).cast("timestamp_ntz")
    return df.filter(F.col("triggered_at") < cut), df.filter(F.col("triggered_at") >= cut)


def train_submission_model(chats: DataFrame, split_at: str = SPLIT_AT) -> tuple[PipelineModel, DataFrame]:
    """Logistic model of P(survey submitted | chat) trained on surveys triggered
    before ``split_at``; returns the model and the later surveys to score."""
    data = survey_features(chats).withColumn("label", F.col("csat_submitted_at").isNotNull().cast("double"))
    train, later = _split(data, split_at)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[_hasher(), lr]).fit(train)
    return model, later


def score_submissions(model: PipelineModel, later: DataFrame) -> DataFrame:
    """Submission probability of each later survey."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(later)
    return scored.select(
        "client_id", "room_code", "triggered_at", vector_to_array("probability")[1].alias("p_submit"), "label"
    )


def predict_scores(model: PipelineModel, later: DataFrame) -> DataFrame:
    """Predicted score of each later submitted survey, clipped to 1-5."""
    scored = model.transform(later)
    clipped = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
    return scored.select("client_id", "room_code", "triggered_at", clipped.alias("predicted_score"), "label")


def train_score_model(chats: DataFrame, split_at: str = SPLIT_AT) -> tuple[PipelineModel, DataFrame]:
    """Linear model of the submitted score (1-5) trained before ``split_at``."""
    data = survey_features(chats).filter(
        F.col("csat_submitted_at").isNotNull() & F.col("csat_score").between(1, 5)
    ).withColumn("label", F.col("csat_score"))
    train, later = _split(data, split_at)
    lin = LinearRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.2)
    model = Pipeline(stages=[_hasher(), lin]).fit(train)
    return model, later


def agent_response_clusters(chats: DataFrame, k: int = 4, seed: int = 7, config: ReportConfig = DEFAULT) -> DataFrame:
    """Agents grouped into ``k`` behaviour profiles by k-means (iterated to
    convergence) over standardized log workload and response-time features."""
    prof = agent_profiles(chats, config)
    cols = ["chats_per_month", "first_p50_sec", "first_p90_sec", "mean_total_sec", "mean_avg_sec"]
    logged = prof.select(
        "*", *[F.log1p(F.coalesce(F.col(c), F.lit(0.0)).cast("double")).alias(f"l_{c}") for c in cols]
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"l_{c}" for c in cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select("client_id", "agent", "cluster", "chats", *cols[:1], *cols[1:])
