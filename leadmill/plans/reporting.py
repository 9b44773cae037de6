"""Reporting jobs over the stored tables: statistics, the scored-lead view,
score audits. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import reports
from leadmill.operators.ordering import with_positions
from leadmill.sources.tables import Tables

# What the dashboard reports, added up per lead. A stored lead counts once for
# each of its scores, and once if it has none.
_PER_LEAD = """
SELECT l.sector, greatest(coalesce(s.scores, 0), 1) AS n, coalesce(s.a, 0) AS a, coalesce(s.b, 0) AS b,
       coalesce(s.points, 0) AS points, coalesce(s.scored, 0) AS scored
FROM leads l LEFT JOIN (
  SELECT lead_id, count(*) AS scores, count_if(tier = 'A') AS a, count_if(tier = 'B') AS b,
         sum(score) AS points, count(score) AS scored
  FROM scores GROUP BY lead_id) s USING (lead_id)
"""
# The exact mean, rounded half away from zero to one decimal.
_MEAN = "CAST(sign({s}) * ((20 * abs({s}) + {n}) // (2 * nullif({n}, 0))) AS DOUBLE) / 10"
_FIGURES = f"""
CAST(coalesce(sum(n), 0) AS BIGINT) AS total, CAST(coalesce(sum(a), 0) AS BIGINT) AS tier_a,
CAST(coalesce(sum(b), 0) AS BIGINT) AS tier_b,
{_MEAN.format(s="CAST(sum(points) AS BIGINT)", n="CAST(sum(scored) AS BIGINT)")} AS avg_score
"""
LEAD_STATS_SQL = f"SELECT {_FIGURES} FROM ({_PER_LEAD})"
STATS_BY_SECTOR_SQL = f"SELECT sector, {_FIGURES} FROM ({_PER_LEAD}) GROUP BY sector"
TOTAL_COUNT_SQL = f"SELECT total FROM ({LEAD_STATS_SQL})"
TIER_COUNTS_SQL = f"SELECT tier_a, tier_b FROM ({LEAD_STATS_SQL})"
AVERAGE_SCORE_SQL = f"SELECT avg_score FROM ({LEAD_STATS_SQL})"

LEADS_WITH_SCORES_SQL = """
SELECT l.id AS lead_row_id, l.lead_id, s.id AS score_id, s.score, s.tier
FROM leads l LEFT JOIN scores s ON l.lead_id = s.lead_id
"""

ROUND_MEAN_SQL = """
WITH t AS (SELECT model_used, COUNT(score) AS n, CAST(SUM(score) AS BIGINT) AS s
           FROM scores GROUP BY model_used)
SELECT model_used, n AS scored,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 END AS avg_score
FROM t
"""

RESCORE_FAILED_SQL = """
SELECT lead_id, COUNT(*) AS failed_rows
FROM scores
WHERE lead_id IS NOT NULL
GROUP BY lead_id
HAVING COUNT(*) = COUNT(CASE WHEN score = 0 AND tier = 'C' AND fit_score = 0
                              AND intent_score = 0 AND timing_score = 0
                              AND rationale = 'Scoring failed'
                              AND personalization_hook = '' THEN 1 END)
"""

ASSIGN_TIER_SQL = """
SELECT id, score, tier,
       CASE WHEN score >= 80 THEN 'A' WHEN score >= 50 THEN 'B' WHEN score < 50 THEN 'C' END AS derived_tier,
       (CASE WHEN score >= 80 THEN 'A' WHEN score >= 50 THEN 'B' WHEN score < 50 THEN 'C' END) = tier AS agrees
FROM scores
"""


def leads_with_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored lead paired with each of its scores, unscored leads kept."""
    t = Tables(spark, tables_dir)
    return reports.leads_with_scores(t.leads, t.scores)


def lead_stats(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """One row: total joined rows, tier A and B counts, exact rounded mean score.

    ``runs_dir`` adds the rows that a job has stored there.
    """
    t = Tables(spark, tables_dir, runs_dir)
    return reports.lead_stats(t.leads, t.scores)


def total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lead-score rows, a lead scored twice counting twice."""
    return lead_stats(spark, tables_dir).select("total")


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-score rows in tier A and in tier B (exact text)."""
    return lead_stats(spark, tables_dir).select("tier_a", "tier_b")


def average_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean of the joined scores, rounded half away from zero to one decimal."""
    return lead_stats(spark, tables_dir).select("avg_score")


def stats_by_sector(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """The lead statistics per exact sector text (NULL and '' apart)."""
    t = Tables(spark, tables_dir, runs_dir)
    return reports.lead_stats(t.leads, t.scores, by=["sector"])


def round_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rounded mean score per scoring model label."""
    return reports.round_mean_by(Tables(spark, tables_dir).scores, "model_used")


def scored_leads(spark: SparkSession, tables_dir: str, view_name: str = "scored_leads") -> DataFrame:
    """The scored-lead view, best score first; also registered as a temp view."""
    t = Tables(spark, tables_dir)
    view = reports.scored_leads(t.leads, t.scores, t.validations)
    view.createOrReplaceTempView(view_name)
    return view


def rank_scored_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 1..n along the scored-lead view's order."""
    t = Tables(spark, tables_dir)
    view = reports.scored_leads(t.leads, t.scores, t.validations).select(
        "lead_id", "score", "tier", "deliverable")
    order = [F.col("score").desc_nulls_last(), F.col("lead_id").asc_nulls_last(),
             F.col("tier").asc_nulls_last(), F.col("deliverable").asc_nulls_last()]
    return with_positions(view, order).select("position", "lead_id", "score")


def rescore_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads whose only scores are failed-scoring fallbacks."""
    return reports.rescore_failed(Tables(spark, tables_dir).scores)


def assign_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier the score bands give, checked against the stored tier."""
    return reports.assign_tier(Tables(spark, tables_dir).scores)
