"""Campaign jobs over the stored tables. Each query takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import campaigns as K
from leadmill.operators import replies
from leadmill.operators.contacts import exportable_leads
from leadmill.session import work_dir
from leadmill.sources.schemas import CAMPAIGN_LEADS
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables

# Default planning clock: schedules start on 1 March 2025 and due touches
# are judged on 1 May 2025 unless a caller passes its own times.
DEFAULT_SCHEDULE_START = dt.datetime(2025, 3, 1)
DEFAULT_AS_OF = dt.datetime(2025, 5, 1)
DEFAULT_MESSAGE = ("Hello {full_name}, {personalization_hook} Can {company} spare an hour? "
                   "{{touch {next_touch}}}")

DEDUPE_CAMPAIGN_EVENTS_SQL = """
SELECT event_id, any_value(ts) AS ts, any_value(campaign_id) AS campaign_id,
       any_value(lead_id) AS lead_id, any_value(kind) AS kind,
       any_value(bounce_reason) AS bounce_reason
FROM campaign_events GROUP BY event_id
"""

APPLY_CAMPAIGN_EVENTS_SQL = """
WITH m AS (
  SELECT DISTINCT campaign_id, lead_id FROM campaign_leads
  WHERE campaign_id IS NOT NULL AND lead_id IS NOT NULL
), e AS (
  SELECT DISTINCT event_id, ts, campaign_id, lead_id, lower(kind) AS kind, bounce_reason
  FROM campaign_events WHERE lower(kind) IN ('sent', 'replied', 'bounced')
), a AS (
  SELECT campaign_id, lead_id,
         COUNT(CASE WHEN kind = 'sent' THEN 1 END) AS sends,
         MAX(CASE WHEN kind = 'sent' THEN ts END) AS last_sent_at,
         MIN(CASE WHEN kind = 'replied' THEN ts END) AS first_replied_at,
         COUNT(CASE WHEN kind = 'replied' THEN 1 END) AS replies,
         COUNT(CASE WHEN kind = 'bounced' THEN 1 END) AS bounces,
         arg_max(bounce_reason, CASE WHEN kind = 'bounced' THEN (ts, event_id) END) AS bounce_reason
  FROM e GROUP BY campaign_id, lead_id
)
SELECT m.campaign_id, m.lead_id,
       CAST(greatest(coalesce(a.sends, 0), 1) AS INTEGER) AS touch_number,
       CASE WHEN coalesce(a.bounces, 0) > 0 THEN 'bounced'
            WHEN coalesce(a.replies, 0) > 0 THEN 'replied'
            WHEN coalesce(a.sends, 0) > 0 THEN 'sent' ELSE 'pending' END AS status,
       a.last_sent_at, a.first_replied_at, a.bounce_reason
FROM m LEFT JOIN a ON m.campaign_id = a.campaign_id AND m.lead_id = a.lead_id
"""

_MEMBERS_CTE = APPLY_CAMPAIGN_EVENTS_SQL.strip()

CAMPAIGN_FUNNEL_SQL = f"""
WITH members AS ({_MEMBERS_CTE}),
enrolled AS (
  SELECT campaign_id, COUNT(DISTINCT lead_id) AS enrolled FROM campaign_leads
  WHERE lead_id IS NOT NULL GROUP BY campaign_id
),
outcomes AS (
  SELECT campaign_id, COUNT(last_sent_at) AS sent,
         COUNT(CASE WHEN status = 'replied' THEN 1 END) AS replied,
         COUNT(CASE WHEN status = 'bounced' THEN 1 END) AS bounced
  FROM members GROUP BY campaign_id
)
SELECT c.campaign_id, coalesce(e.enrolled, 0) AS enrolled, coalesce(o.sent, 0) AS sent,
       coalesce(o.replied, 0) AS replied, coalesce(o.bounced, 0) AS bounced,
       CASE WHEN coalesce(o.sent, 0) > 0 THEN o.replied / o.sent END AS reply_rate
FROM campaigns c
LEFT JOIN enrolled e ON e.campaign_id = c.campaign_id
LEFT JOIN outcomes o ON o.campaign_id = c.campaign_id
"""

DUE_TOUCHES_SQL = f"""
WITH members AS ({_MEMBERS_CTE})
SELECT m.campaign_id, m.lead_id,
       CAST(CASE WHEN m.status = 'pending' THEN 1 ELSE m.touch_number + 1 END AS INTEGER) AS next_touch
FROM members m JOIN campaigns c ON c.campaign_id = m.campaign_id
WHERE c.status = 'active'
  AND (m.status = 'pending'
       OR (m.status = 'sent' AND m.touch_number < c.touch_count
           AND m.last_sent_at + to_days(c.interval_days) <= TIMESTAMP '2025-05-01 00:00:00'))
"""

ENROL_LEADS_SQL = """
WITH leads_in AS (
  SELECT DISTINCT l.lead_id, l.sector
  FROM leads l JOIN scores s ON l.lead_id = s.lead_id JOIN validations v ON l.lead_id = v.lead_id
  WHERE s.tier IN ('A', 'B') AND v.deliverable = TRUE
), pairs AS (
  SELECT DISTINCT c.campaign_id, l.lead_id
  FROM leads_in l JOIN campaigns c ON c.segment = l.sector OR c.segment IS NULL
)
SELECT p.campaign_id, p.lead_id, 1 AS touch_number, 'pending' AS status
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM campaign_leads e
                  WHERE e.campaign_id = p.campaign_id AND e.lead_id = p.lead_id)
"""

TOUCH_SCHEDULE_SQL = """
WITH p AS (SELECT DISTINCT campaign_id, lead_id FROM campaign_leads)
SELECT p.campaign_id, p.lead_id, CAST(t.touch AS INTEGER) AS touch,
       TIMESTAMP '2025-03-01 00:00:00' + to_days(CAST((t.touch - 1) * c.interval_days AS INTEGER)) AS planned_at
FROM p
JOIN campaigns c ON c.campaign_id = p.campaign_id
CROSS JOIN LATERAL (SELECT unnest(range(1, c.touch_count + 1)) AS touch) t
WHERE c.touch_count >= 1 AND c.interval_days IS NOT NULL
"""


def _members(t: Tables) -> DataFrame:
    return K.apply_campaign_events(t.campaign_leads, t.campaign_events)


def dedupe_campaign_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign events with each redelivered event kept once."""
    return K.dedupe_events(Tables(spark, tables_dir).campaign_events).select(
        "event_id", "ts", "campaign_id", "lead_id", "kind", "bounce_reason")


def apply_campaign_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          runs_dir: str | None = None) -> DataFrame:
    """Rewrite the enrolments under ``out_dir`` with the values folded from their
    events; return touch number, status and times of every enrolled pair."""
    t = Tables(spark, tables_dir, runs_dir)
    path = f"{out_dir or work_dir(spark, 'folded-enrolments')}/campaign_leads.parquet"
    K.fold_into_enrolments(t.campaign_leads, t.campaign_events).write.mode("overwrite").parquet(path)
    rows = spark.read.schema(CAMPAIGN_LEADS).parquet(path)
    return rows.filter("campaign_id IS NOT NULL AND lead_id IS NOT NULL").select(
        *K.PAIR, "touch_number", "status", F.col("sent_at").alias("last_sent_at"),
        F.col("replied_at").alias("first_replied_at"), "bounce_reason").distinct()


def campaign_touch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every touch sent to each enrolled lead, with its number and time."""
    t = Tables(spark, tables_dir)
    return K.touch_history(t.campaign_leads, t.campaign_events)


def replies_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many contacted leads replied, per scoring model and tier."""
    t = Tables(spark, tables_dir)
    return K.replies_by_score(t.campaign_leads, t.campaign_events, t.scores)


def predict_replies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each lead's chance of replying, to decide whom to contact first.

    The model is saved as ``<out_dir>/reply_model``; ``PipelineModel.load`` and
    ``replies.reply_chances`` rate later leads with it.
    """
    t = Tables(spark, tables_dir)
    inputs = (t.campaign_leads, t.campaign_events, t.leads, t.scores)
    model = replies.learn_replies(*inputs)
    model.write().overwrite().save(f"{out_dir or work_dir(spark, 'replies')}/reply_model")
    return replies.reply_chances(model, *inputs)


def campaign_messages(spark: SparkSession, tables_dir: str, template: str = DEFAULT_MESSAGE,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The personal message of every touch due at ``as_of``, or what its lead lacks."""
    t = Tables(spark, tables_dir)
    return K.touch_messages(due_touches(spark, tables_dir, as_of), t.leads, t.scores, template)


def touch_schedule(spark: SparkSession, tables_dir: str,
                   start: dt.datetime = DEFAULT_SCHEDULE_START) -> DataFrame:
    """Planned time of every touch of every enrolment."""
    t = Tables(spark, tables_dir)
    return K.touch_schedule(t.campaigns, t.campaign_leads, start)


def due_touches(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                runs_dir: str | None = None) -> DataFrame:
    """Enrolments of active campaigns due for their next touch at ``as_of``;
    ``runs_dir`` adds those that ``enrol_leads`` has stored there."""
    t = Tables(spark, tables_dir, runs_dir)
    return K.due_touches(t.campaigns, _members(t), as_of)


def campaign_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: enrolled, reached, replied and bounced members, and reply rate."""
    t = Tables(spark, tables_dir)
    return K.campaign_funnel(t.campaigns, t.campaign_leads, _members(t))


def enrol_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                run_id: str = "enrol-0") -> DataFrame:
    """Enrol exportable (tier A and B) leads in matching campaigns and append
    the new enrolments; a second run adds nothing.

    Existing enrolments are the stored table plus every earlier run; the run's
    own rows are replaced on rerun.
    """
    t = Tables(spark, tables_dir)
    store = Store(spark, out_dir or work_dir(spark, "enrolments"))
    leads = exportable_leads(t.leads, t.scores, t.validations).select("lead_id", "sector").distinct()
    existing = t.campaign_leads.select(*K.PAIR).unionByName(
        store.others("campaign_leads", run_id, CAMPAIGN_LEADS).select(*K.PAIR))
    new = K.enrol_leads(leads, t.campaigns, existing).withColumn("id", F.lit(0))
    store.write_run_with_ids("campaign_leads", new, run_id, int(t.column_max("campaign_leads", "id") or 0))
    return store.read_run("campaign_leads", run_id, CAMPAIGN_LEADS).select(
        "campaign_id", "lead_id", "touch_number", "status")
