"""Qualification jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds one Parquet table per name (``submissions.parquet``,
``verifier_responses.parquet`` ...). The batch job ``qualify_leads`` gives
one outcome per distinct submission; the other functions expose its stages
for inspection, replay and downstream use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.numbers import rounded_mean
from leadmill.functions.text import render
from leadmill.functions.timestamps import ntz
from leadmill.operators import intake
from leadmill.operators.qualify import LEAD_LINE, Qualification
from leadmill.operators.responses import decode_enrichment as _decode_enrichment
from leadmill.operators.responses import decode_scores as _decode_scores
from leadmill.operators.responses import decode_verification as _decode_verification
from leadmill.operators.responses import latest
from leadmill.operators.responses import latest_responses as _latest_responses
from leadmill.session import checkpoint_root
from leadmill.sources.tables import Tables


# Each request key's latest recorded answer (greatest fetched_at, then
# response_id) and how many answers it has, for the three services.
LATEST_RESPONSES_SQL = """
SELECT 'verifier' AS source, email AS request_key,
       arg_max(response_id, (fetched_at, response_id)) AS response_id, COUNT(*) AS responses
FROM verifier_responses GROUP BY email
UNION ALL
SELECT 'enrichment', company, arg_max(response_id, (fetched_at, response_id)), COUNT(*)
FROM enrichment_responses GROUP BY company
UNION ALL
SELECT 'scoring', CAST(submission_id AS VARCHAR), arg_max(response_id, (fetched_at, response_id)), COUNT(*)
FROM scoring_responses GROUP BY submission_id
"""

# Addresses whose latest verifier answer was fetched more than 90 days before
# 1 July 2025, with that answer's fetch time and its age in whole days.
STALE_VERIFICATIONS_SQL = """
WITH latest AS (
  SELECT email, arg_max(fetched_at, (fetched_at, response_id)) AS fetched_at
  FROM verifier_responses GROUP BY email
)
SELECT email, fetched_at,
       CAST(date_diff('day', CAST(fetched_at AS DATE), DATE '2025-07-01') AS INTEGER) AS age_days
FROM latest
WHERE fetched_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 90 DAY
"""

# Redelivered copies are identical, so any copy's channel and payload will do.
DEDUPE_SUBMISSIONS_SQL = """
SELECT submission_id, min(received_at) AS received_at, any_value(channel) AS channel,
       any_value(payload) AS payload
FROM submissions GROUP BY submission_id
"""


def qualification(spark: SparkSession, tables_dir: str, **params) -> Qualification:
    """The qualification stages over the submissions and recorded answers of a folder."""
    t = Tables(spark, tables_dir)
    return Qualification(t.submissions, t.verifier_responses, t.enrichment_responses,
                         t.scoring_responses, **params)


# --- intake -----------------------------------------------------------------

def dedupe_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per submission id; redelivered copies collapse, earliest arrival kept."""
    return intake.dedupe_submissions(Tables(spark, tables_dir).submissions) \
        .select("submission_id", "received_at", "channel", "payload")


def check_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and ordered error list of every distinct submission."""
    return qualification(spark, tables_dir).checked.select("submission_id", "valid", "errors")


def lead_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead fields of valid submissions after defaults (absent vs explicit null)."""
    return qualification(spark, tables_dir).valid.select(
        "submission_id", "full_name", "email", "company", "role", "sector", "source")


def encode_raw_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored JSON text of every valid submission."""
    return qualification(spark, tables_dir).valid.select("submission_id", "raw_data")


def assign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-safe UUID-shaped lead key of every valid submission."""
    valid = qualification(spark, tables_dir).checked.filter("valid")
    return intake.assign_keys(valid).select("submission_id", "lead_id")


def stamp_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Insert time of every valid submission; ``as_of`` defaults to the run's start."""
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    valid = qualification(spark, tables_dir).checked.filter("valid")
    return intake.stamp_rows(valid, as_of).select("submission_id", "created_at", "updated_at")


def repeat_submitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses submitted by two or more distinct valid submissions."""
    return intake.repeat_submitters(qualification(spark, tables_dir).checked)


def read_leads_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission row with its raw text and the six lead fields as given."""
    subs = Tables(spark, tables_dir).submissions
    parsed = intake.payload_strings(intake.parse_payload(subs))
    return parsed.select("submission_id", "received_at", F.col("payload").alias("raw"),
                         "full_name", "email", "company", "role", "sector", "source")


# --- verification -----------------------------------------------------------

def verification_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of valid submissions with no recorded verifier answer yet."""
    q = qualification(spark, tables_dir)
    answered = q.verifier_responses.select("email")
    return q.valid.select("email").distinct().join(answered, "email", "left_anti")


def decode_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliverable flag, score and status per address, from its latest answer."""
    return _decode_verification(Tables(spark, tables_dir).verifier_responses) \
        .select("email", "deliverable", "hunter_score", "status")


def flag_deliverable(spark: SparkSession, tables_dir: str, threshold: int = 70) -> DataFrame:
    """Deliverable when the decoded score reaches ``threshold``, whatever the status."""
    return _decode_verification(Tables(spark, tables_dir).verifier_responses, threshold) \
        .select("email", "deliverable")


def flag_catch_all(spark: SparkSession, tables_dir: str, statuses=("accept_all",),
                   reject_catch_all: bool = True) -> DataFrame:
    """Catch-all flag per address; with ``reject_catch_all`` those are not deliverable."""
    return _decode_verification(Tables(spark, tables_dir).verifier_responses,
                                catch_all_statuses=statuses, reject_catch_all=reject_catch_all) \
        .select("email", "is_catch_all", "deliverable")


def attach_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verification of every valid submission's exact address."""
    return qualification(spark, tables_dir).verified.select(
        "submission_id", "email", "deliverable", "hunter_score", F.col("email_status").alias("status"))


def route_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'accepted' or 'rejected' (reason 'email_invalid') per valid submission."""
    return qualification(spark, tables_dir).routed.select("submission_id", "route", "reason")


def replay_failed_verifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses rejected only because the verifier answer was missing or unreadable."""
    rejected = qualification(spark, tables_dir).rejected
    cause = (F.when(~F.col("verification_answered"), F.lit("missing"))
             .when(~F.col("verification_readable"), F.lit("unreadable")))
    return (rejected.withColumn("cause", cause).filter(F.col("cause").isNotNull())
            .groupBy("email", "cause").agg(F.count(F.lit(1)).alias("submissions")))


# --- research ---------------------------------------------------------------

def enrichment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One research request per distinct company string among accepted leads."""
    return qualification(spark, tables_dir).enrichment_requests()


def decode_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Research text per exact company string, from its latest answer."""
    return _decode_enrichment(Tables(spark, tables_dir).enrichment_responses) \
        .select("company", "company_desc")


def attach_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Research text of every accepted submission's exact company string."""
    return qualification(spark, tables_dir).researched.select("submission_id", "company", "company_desc")


def truncate_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 600 code points of the research text passed to scoring."""
    return qualification(spark, tables_dir).researched.select("submission_id", "context")


def render_template(spark: SparkSession, tables_dir: str, template: str = LEAD_LINE) -> DataFrame:
    """``template`` filled for every valid submission, NULL fields printed as None."""
    return qualification(spark, tables_dir).valid.select("submission_id", render(template).alias("text"))


def scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring request per accepted lead."""
    return qualification(spark, tables_dir).scoring_requests()


# --- scoring ----------------------------------------------------------------

def decode_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded score per submission, from its latest answer."""
    return _decode_scores(Tables(spark, tables_dir).scoring_responses)


def attach_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded score, or the failed-score fallback, of every accepted submission."""
    return qualification(spark, tables_dir).scored.select(
        "submission_id", "score", "tier", "fit_score", "intent_score", "timing_score",
        "rationale", "personalization_hook", F.col("scoring_failed").alias("failed"), "bad_value")


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning response id and answer count per (service, request key)."""
    t = Tables(spark, tables_dir)
    return _latest_responses(t.verifier_responses, t.enrichment_responses, t.scoring_responses)


# --- outcomes ---------------------------------------------------------------

def _computed(q: Qualification, result: DataFrame) -> DataFrame:
    """``result`` computed and stored now, so that the stages kept for it can go."""
    checkpoint_root(result.sparkSession)
    try:
        return result.checkpoint()
    finally:
        q.release()


def lead_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome record per valid submission: rejected, or processed with key, score, tier."""
    q = qualification(spark, tables_dir, persist=True)
    return _computed(q, q.lead_outcomes())


def qualification_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of received, invalid, rejected, processed and stored submissions."""
    q = qualification(spark, tables_dir, persist=True)
    rows = q.outcome_rows("received_at").withColumn("day", F.to_date("received_at"))
    return _computed(q, rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "processed").alias("processed"),
        F.count_if(F.col("stored")).alias("stored"),
        F.count_if(F.col("stored") & F.col("scoring_failed")).alias("scoring_failed")))


# --- pipeline reports ---------------------------------------------------------

def company_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact company text of valid submissions: how many were received,
    accepted and stored, how many stored leads used the failed-score
    fallback, and the exact mean score of stored leads.

    One aggregate keyed by company; it combines map-side, so the company
    holding a large share of all leads is no hot spot.
    """
    q = qualification(spark, tables_dir, persist=True)
    stored = F.col("stored")
    out = q.outcome_rows("company").filter("status <> 'invalid'").groupBy("company").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("status") == "processed").alias("accepted"),
        F.count_if(stored).alias("stored"),
        F.count_if(stored & F.col("scoring_failed")).alias("scoring_failed"),
        F.sum(F.when(stored, F.col("score").cast("bigint"))).alias("_sum"),
        F.count(F.when(stored, F.col("score"))).alias("_n"))
    return _computed(q, out.select(
        "company", "received", "accepted", "stored", "scoring_failed",
        rounded_mean(F.col("_sum"), F.col("_n")).alias("avg_stored_score")))


def top_companies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most stored leads (ties by company text):
    a top-k report, so the limit is the point of the query."""
    pipeline = company_pipeline(spark, tables_dir)
    return (pipeline.orderBy(F.col("stored").desc(), F.col("company").asc_nulls_last())
            .limit(k).select("company", "stored", "received", "avg_stored_score"))


def stale_verifications(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime = dt.datetime(2025, 7, 1), max_age_days: int = 90
                        ) -> DataFrame:
    """Addresses whose latest verifier answer is older than ``max_age_days`` at
    ``as_of``, so they can be verified again before a campaign uses them."""
    answers = latest(Tables(spark, tables_dir).verifier_responses.select(
        "email", "fetched_at", "response_id"), "email")
    limit = ntz(as_of) - F.make_dt_interval(days=F.lit(max_age_days))
    return (answers.filter(F.col("fetched_at") < limit)
            .select("email", "fetched_at",
                    F.date_diff(ntz(as_of).cast("date"), F.col("fetched_at").cast("date"))
                    .cast("int").alias("age_days")))


def verification_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded verifier status: addresses, deliverable ones and catch-all ones."""
    decoded = _decode_verification(Tables(spark, tables_dir).verifier_responses)
    return decoded.groupBy("status").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_if(F.col("deliverable")).alias("deliverable"),
        F.count_if(F.col("is_catch_all")).alias("catch_all"))
