"""Held-out quality of the survey models and sanity of agent clusters."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from chatlens.operators import models
from chatlens.sources.typed import load_chats


@pytest.fixture(scope="module")
def chats(spark, data_root):
    return load_chats(spark, os.path.join(data_root, "sf0.01")).cache()


def test_submission_model_ranks_later_surveys(chats):
    model, later = models.train_submission_model(chats)
    scored = models.score_submissions(model, later)
    assert scored.filter(~F.col("p_submit").between(0, 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_submit", labelCol="label").evaluate(scored)
    assert auc >= 0.60


def test_score_model_beats_training_mean(chats):
    model, later = models.train_score_model(chats)
    pred = models.predict_scores(model, later)
    cut = F.lit(models.SPLIT_AT).cast("timestamp_ntz")
    train = models.survey_features(chats).filter(
        F.col("csat_submitted_at").isNotNull() & F.col("csat_score").between(1, 5) & (F.col("triggered_at") < cut)
    )
    mean = train.agg(F.avg("csat_score")).first()[0]
    r = pred.agg(
        F.sqrt(F.avg((F.col("predicted_score") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("mean"),
        F.min("predicted_score").alias("lo"),
        F.max("predicted_score").alias("hi"),
    ).first()
    assert 1 <= r.lo and r.hi <= 5
    assert r.model <= 0.98 * r["mean"]


def test_agent_clusters_cover_every_agent_once(chats):
    clusters = models.agent_response_clusters(chats, k=4)
    assert clusters.count() == clusters.select("client_id", "agent").distinct().count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
