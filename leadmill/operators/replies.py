"""How likely a lead is to reply, learned from the members of past campaigns.

A logistic regression over the lead's segment and the score known when it was
first contacted. Nothing that happened later is used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.campaigns import contacted_members, with_known_score
from leadmill.session import work_dir

LEAD_TEXTS = ("sector", "seniority", "company_size", "source")
SCORE_TEXTS = ("tier", "model_used")
SCORE_NUMBERS = ("score", "fit_score", "intent_score", "timing_score")

HASH_SLOTS = 4096
PENALTY = 0.05


def held_out(lead_id: Column) -> Column:
    """Leads never learned from: three in ten, by the last digit of their key."""
    return F.coalesce(F.substring(lead_id, -1, 1).isin("0", "1", "2"), F.lit(False))


def with_features(rows: DataFrame, leads: DataFrame, scores: DataFrame) -> DataFrame:
    """``rows`` (lead_id, first_sent_at, ...) with the model's inputs; what is unknown stays NULL.

    Of repeated leads the row with the smallest id counts. Numbers beyond 0-100 are
    moved to the nearer end.
    """
    first = leads.groupBy("lead_id").agg(F.min_by(F.struct(*LEAD_TEXTS), "id").alias("_lead_row"))
    known = with_known_score(rows, scores, (*SCORE_NUMBERS, *SCORE_TEXTS)).join(first, "lead_id", "left")
    numbers = [(F.least(F.greatest(F.col(f"_score.{c}"), F.lit(0)), F.lit(100)) / 100).alias(c)
               for c in SCORE_NUMBERS]
    return known.select(*rows.columns, F.col("_score.intent_score").isNotNull().alias("scored"), *numbers,
                        *[f"_score.{c}" for c in SCORE_TEXTS], *[f"_lead_row.{c}" for c in LEAD_TEXTS])


def learn_replies(campaign_leads: DataFrame, events: DataFrame, leads: DataFrame,
                  scores: DataFrame) -> PipelineModel:
    """Fit the model on every contacted member whose lead is not held out.

    Two rows without inputs, one of either answer, are added, so that the model is
    defined when nobody, or everybody, has replied.
    """
    members = contacted_members(campaign_leads, events).filter(~held_out(F.col("lead_id")))
    rows = with_features(members, leads, scores).withColumn("label", F.col("replied").cast("double"))
    prior = leads.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double")
    inputs = ["scored", *SCORE_NUMBERS, *SCORE_TEXTS, *LEAD_TEXTS]
    fitted = Pipeline(stages=[
        FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=HASH_SLOTS),
        LogisticRegression(regParam=PENALTY, maxIter=50),
    ]).fit(rows.select("label", *inputs).unionByName(prior, allowMissingColumns=True))
    # A fitted model refers to its session, which cannot be sent to executors once it has observed a
    # metric. The stored model does not.
    path = f"{work_dir(leads.sparkSession, 'reply-model')}/model"
    fitted.save(path)
    return PipelineModel.load(path)


def reply_chances(model: PipelineModel, campaign_leads: DataFrame, events: DataFrame, leads: DataFrame,
                  scores: DataFrame) -> DataFrame:
    """(lead_id, held_out, reply_chance) of every lead.

    Contacted leads are rated as they were known at their first contact, the others
    by their latest score.
    """
    contacted = (contacted_members(campaign_leads, events).groupBy("lead_id")
                 .agg(F.min("first_sent_at").alias("first_sent_at")))
    rows = leads.select("lead_id").distinct().join(contacted, "lead_id", "left")
    return model.transform(with_features(rows, leads, scores)).select(
        "lead_id", held_out(F.col("lead_id")).alias("held_out"),
        vector_to_array("probability")[1].alias("reply_chance"))
