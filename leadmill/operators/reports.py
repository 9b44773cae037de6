"""Dashboard statistics and the scored-lead view.

The statistics are defined over stored leads left-joined to their scores (a
lead with two scores counts twice, an unscored lead once). Instead of
materialising that join, scores are first reduced to one row per lead_id
(row count, tier A and B counts, score sum and count) and leads to one row
per lead_id (and sector); both aggregates combine map-side and come out
hash-partitioned on lead_id, so joining them adds no shuffle. Each lead_id
then contributes ``lead_rows * max(1, score_rows)`` joined rows, and so on.
The mean is rounded exactly (see ``functions.numbers``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.numbers import rounded_mean
from leadmill.sources.schemas import FAILED_SCORE


def leads_with_scores(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Every stored lead with each of its scores; unscored leads once with NULLs."""
    lead_rows = leads.select(F.col("id").alias("lead_row_id"), "lead_id")
    score_rows = scores.filter(F.col("lead_id").isNotNull()).select(
        F.col("id").alias("score_id"), "lead_id", "score", "tier")
    return lead_rows.join(score_rows, "lead_id", "left").select(
        "lead_row_id", "lead_id", "score_id", "score", "tier")


def _score_totals(scores: DataFrame) -> DataFrame:
    return (scores.filter(F.col("lead_id").isNotNull())
            .groupBy("lead_id")
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count_if(F.col("tier") == "A").alias("_a"),
                 F.count_if(F.col("tier") == "B").alias("_b"),
                 F.sum(F.col("score").cast("bigint")).alias("_sum"),
                 F.count("score").alias("_scored")))


def lead_stats(leads: DataFrame, scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """total, tier_a, tier_b and avg_score over leads joined to scores,
    overall (one row, also on empty input) or per ``by`` columns of leads."""
    by = list(by)
    lead_counts = leads.groupBy("lead_id", *by).agg(F.count(F.lit(1)).alias("_leads"))
    per_lead = lead_counts.join(_score_totals(scores), "lead_id", "left")
    n = F.col("_leads")

    def weighted(c: str):
        return F.sum(n * F.coalesce(F.col(c), F.lit(0)))

    grouped = per_lead.groupBy(*by) if by else per_lead
    out = grouped.agg(
        F.sum(n * F.greatest(F.coalesce(F.col("_rows"), F.lit(0)), F.lit(1))).alias("total"),
        weighted("_a").alias("tier_a"), weighted("_b").alias("tier_b"),
        weighted("_sum").alias("_sum"), weighted("_scored").alias("_scored"))
    return out.select(*by, F.coalesce("total", F.lit(0)).alias("total"),
                      F.coalesce("tier_a", F.lit(0)).alias("tier_a"),
                      F.coalesce("tier_b", F.lit(0)).alias("tier_b"),
                      rounded_mean(F.col("_sum"), F.coalesce("_scored", F.lit(0))).alias("avg_score"))


def round_mean_by(scores: DataFrame, by: str = "model_used") -> DataFrame:
    """Exact mean score per group, rounded half away from zero to one decimal."""
    return (scores.groupBy(by)
            .agg(F.count("score").alias("scored"),
                 F.sum(F.col("score").cast("bigint")).alias("_sum"))
            .select(by, "scored", rounded_mean(F.col("_sum"), F.col("scored")).alias("avg_score")))


def scored_leads(leads: DataFrame, scores: DataFrame, validations: DataFrame) -> DataFrame:
    """Every stored lead with each of its scores and validations, best score
    first and unscored leads last (order among equal scores is open)."""
    lead_rows = leads.select("lead_id", "full_name", "email", "company", "role", "sector",
                             "created_at")
    score_rows = scores.filter(F.col("lead_id").isNotNull()).select(
        "lead_id", "score", "tier", "personalization_hook")
    validation_rows = validations.filter(F.col("lead_id").isNotNull()).select(
        "lead_id", "deliverable")
    joined = lead_rows.join(score_rows, "lead_id", "left").join(validation_rows, "lead_id", "left")
    return joined.select("lead_id", "full_name", "email", "company", "role", "sector", "score",
                         "tier", "personalization_hook", "deliverable", "created_at") \
        .orderBy(F.col("score").desc_nulls_last())


def is_fallback_score() -> F.Column:
    """True for a row holding exactly the failed-scoring values."""
    cond = F.lit(True)
    for key, value in FAILED_SCORE.items():
        cond = cond & F.coalesce(F.col(key) == F.lit(value), F.lit(False))
    return cond


def rescore_failed(scores: DataFrame) -> DataFrame:
    """Leads whose every score row is a failed-scoring fallback."""
    return (scores.filter(F.col("lead_id").isNotNull())
            .groupBy("lead_id")
            .agg(F.count(F.lit(1)).alias("failed_rows"),
                 F.count_if(is_fallback_score()).alias("_fallbacks"))
            .filter(F.col("failed_rows") == F.col("_fallbacks"))
            .select("lead_id", "failed_rows"))


def derived_tier(score: F.Column) -> F.Column:
    """A for 80 and above, B for 50-79, C below 50; NULL for a NULL score."""
    return (F.when(score >= 80, "A").when(score >= 50, "B").when(score < 50, "C"))


def assign_tier(scores: DataFrame) -> DataFrame:
    """Tier derived from the score, and whether it equals the stored tier exactly."""
    tier = derived_tier(F.col("score"))
    return scores.select("id", "score", "tier", tier.alias("derived_tier"),
                         (tier == F.col("tier")).alias("agrees"))
