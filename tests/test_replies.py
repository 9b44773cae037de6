"""The reply model against what it promises on leads it has not seen."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from leadmill.operators import replies
from leadmill.operators.campaigns import contacted_members, with_known_score
from leadmill.plans.outreach import predict_replies
from leadmill.sources.tables import Tables


def _members(t: Tables, events):
    return contacted_members(t.campaign_leads, events)


def test_chances_are_no_worse_than_the_reply_rate(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)
    chances = predict_replies(spark, mid_dir, str(tmp_path)).cache()
    assert chances.count() == t.leads.select("lead_id").distinct().count()
    assert chances.filter("reply_chance IS NULL OR reply_chance NOT BETWEEN 0 AND 1").count() == 0
    rows = _members(t, t.campaign_events).join(chances, "lead_id").collect()
    learned = [r.replied for r in rows if not r.held_out]
    rate = sum(learned) / len(learned)

    def loss(chance, replied):
        return -math.log(chance if replied else 1 - chance)

    unseen = [r for r in rows if r.held_out]
    mean = sum(loss(r.reply_chance, r.replied) for r in unseen) / len(unseen)
    assert mean <= 1.05 * sum(loss(rate, r.replied) for r in unseen) / len(unseen)

    again = replies.reply_chances(PipelineModel.load(f"{tmp_path}/reply_model"), t.campaign_leads,
                                  t.campaign_events, t.leads, t.scores)
    assert again.exceptAll(chances).count() == 0


def test_a_clear_rule_is_found(spark, mid_dir):
    """Events rewritten so that exactly the members with an intent above 50 reply."""
    t = Tables(spark, mid_dir)
    others = t.campaign_events.filter(F.lower("kind") != "replied")
    keen = with_known_score(_members(t, others), t.scores, ("intent_score",)).filter("_score.intent_score > 50")
    answers = keen.select((-F.monotonically_increasing_id() - 1).alias("event_id"), F.col("first_sent_at").alias("ts"),
                          "campaign_id", "lead_id", F.lit("replied").alias("kind"),
                          F.lit(None).cast("string").alias("bounce_reason"))
    inputs = (t.campaign_leads, others.unionByName(answers), t.leads, t.scores)
    chances = replies.reply_chances(replies.learn_replies(*inputs), *inputs)
    rows = _members(t, inputs[1]).join(chances.filter("held_out"), "lead_id").collect()
    yes = [r.reply_chance for r in rows if r.replied]
    no = [r.reply_chance for r in rows if not r.replied]
    assert yes and no
    assert sum(a > b for a in yes for b in no) >= 0.9 * len(yes) * len(no)


@pytest.mark.parametrize("replied", [False, True])
def test_one_kind_of_answer_still_gives_chances(spark, small_dir, replied):
    t = Tables(spark, small_dir)
    events = t.campaign_events.filter(F.lower("kind") == "sent")
    if replied:
        events = events.unionByName(events.withColumns({"event_id": -F.col("event_id"), "kind": F.lit("replied")}))
    inputs = (t.campaign_leads, events, t.leads, t.scores)
    chances = replies.reply_chances(replies.learn_replies(*inputs), *inputs)
    assert chances.filter("reply_chance IS NULL OR isnan(reply_chance)").count() == 0
