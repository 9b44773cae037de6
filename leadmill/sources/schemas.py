"""Declared schemas of every table the jobs read or write.

Schemas are always given to the reader; nothing is inferred from the data.
Timestamps are zoneless (``TIMESTAMP_NTZ``). Text columns whose declared
size is checked by the integrity rules are plain strings here.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()

SUBMISSIONS = _schema(
    ("submission_id", L), ("received_at", TS), ("channel", S), ("payload", S))

VERIFIER_RESPONSES = _schema(
    ("response_id", L), ("email", S), ("fetched_at", TS), ("body", S))

ENRICHMENT_RESPONSES = _schema(
    ("response_id", L), ("company", S), ("fetched_at", TS), ("body", S))

SCORING_RESPONSES = _schema(
    ("response_id", L), ("submission_id", L), ("fetched_at", TS), ("body", S))

LEADS = _schema(
    ("id", L), ("lead_id", S), ("full_name", S), ("first_name", S),
    ("last_name", S), ("email", S), ("phone", S), ("linkedin_url", S),
    ("company", S), ("role", S), ("seniority", S), ("sector", S),
    ("company_size", S), ("location", S), ("source", S), ("raw_data", S),
    ("created_at", TS), ("updated_at", TS))

SCORES = _schema(
    ("id", L), ("lead_id", S), ("score", I), ("tier", S), ("fit_score", I),
    ("intent_score", I), ("timing_score", I), ("rationale", S),
    ("personalization_hook", S), ("model_used", S), ("scored_at", TS))

VALIDATIONS = _schema(
    ("id", L), ("lead_id", S), ("email_status", S), ("hunter_score", I),
    ("mbv_score", DecimalType(6, 2)), ("is_catch_all", B), ("mx_found", B),
    ("deliverable", B), ("validated_at", TS))

ENRICHMENTS = _schema(
    ("id", L), ("lead_id", S), ("provider", S), ("company_desc", S),
    ("recent_news", S), ("tech_stack", S), ("funding_info", S),
    ("employee_count", L), ("revenue_range", S), ("raw_response", S),
    ("enriched_at", TS))

CAMPAIGNS = _schema(
    ("id", L), ("campaign_id", S), ("name", S), ("segment", S), ("status", S),
    ("touch_count", I), ("interval_days", I), ("created_at", TS))

CAMPAIGN_LEADS = _schema(
    ("id", L), ("campaign_id", S), ("lead_id", S), ("touch_number", I),
    ("status", S), ("sent_at", TS), ("replied_at", TS), ("bounce_reason", S))

CAMPAIGN_EVENTS = _schema(
    ("event_id", L), ("ts", TS), ("campaign_id", S), ("lead_id", S),
    ("kind", S), ("bounce_reason", S))

TABLES: dict[str, StructType] = {
    "submissions": SUBMISSIONS,
    "verifier_responses": VERIFIER_RESPONSES,
    "enrichment_responses": ENRICHMENT_RESPONSES,
    "scoring_responses": SCORING_RESPONSES,
    "leads": LEADS,
    "scores": SCORES,
    "validations": VALIDATIONS,
    "enrichments": ENRICHMENTS,
    "campaigns": CAMPAIGNS,
    "campaign_leads": CAMPAIGN_LEADS,
    "campaign_events": CAMPAIGN_EVENTS,
}

# Fields of a lead submission payload: the four required ones, then the two
# optional ones with the value an absent key takes.
REQUIRED_LEAD_FIELDS = ("full_name", "email", "company", "role")
OPTIONAL_LEAD_DEFAULTS = {"sector": "", "source": "webhook"}
LEAD_FIELDS = REQUIRED_LEAD_FIELDS + tuple(OPTIONAL_LEAD_DEFAULTS)

# The seven keys a scoring answer must hold, no more and no fewer.
SCORE_KEYS = ("score", "tier", "fit_score", "intent_score", "timing_score",
              "rationale", "personalization_hook")
SCORE_INT_KEYS = ("score", "fit_score", "intent_score", "timing_score")
SCORE_TEXT_KEYS = ("tier", "rationale", "personalization_hook")

# Values stored when a scoring answer cannot be used.
FAILED_SCORE = {"score": 0, "tier": "C", "fit_score": 0, "intent_score": 0,
                "timing_score": 0, "rationale": "Scoring failed",
                "personalization_hook": ""}

# Declared defaults of columns a writer may omit, per table.
COLUMN_DEFAULTS = {
    "campaigns": {"status": ("draft", S), "touch_count": (3, I),
                  "interval_days": (7, I)},
    "campaign_leads": {"touch_number": (1, I), "status": ("pending", S)},
    "validations": {"is_catch_all": (False, B), "mx_found": (False, B),
                    "deliverable": (False, B)},
}

# Declared text sizes (characters, trailing spaces not counted).
TEXT_SIZES = {
    "leads": {"full_name": 255, "first_name": 100, "last_name": 100,
              "email": 255, "phone": 50, "company": 255, "role": 255,
              "seniority": 50, "sector": 100, "company_size": 50,
              "location": 100, "source": 100},
    "scores": {"tier": 1, "model_used": 100},
    "validations": {"email_status": 50},
    "enrichments": {"provider": 50, "revenue_range": 50},
    "campaigns": {"name": 255, "segment": 100, "status": 50},
    "campaign_leads": {"status": 50},
}

# Tables the qualification job writes.
OUTCOMES = _schema(
    ("submission_id", L), ("status", S), ("reason", S), ("lead_id", S), ("score", I),
    ("tier", S), ("scoring_failed", B), ("stored", B))

QUALIFIED = _schema(
    ("submission_id", L), ("lead_id", S), ("full_name", S), ("email", S), ("company", S),
    ("role", S), ("sector", S), ("source", S), ("raw_data", S), ("hunter_score", I),
    ("email_status", S), ("is_catch_all", B), ("deliverable", B), ("company_desc", S),
    ("raw_response", S), ("score", I), ("tier", S), ("fit_score", I), ("intent_score", I),
    ("timing_score", I), ("rationale", S), ("personalization_hook", S), ("scoring_failed", B))

DEAD_LETTERS = StructType([
    StructField("submission_id", L, True), StructField("received_at", TS, True),
    StructField("payload", S, True), StructField("errors", ArrayType(S, True), True)])

# Contact lists kept for comparison with the next one.
CONTACTS = _schema(("EMAIL", S), ("PRENOM", S), ("NOM", S), ("SMS", S), ("LANDLINE_NUMBER", S), ("WHATSAPP", S))

TABLES.update({"contacts": CONTACTS, "outcomes": OUTCOMES, "qualified": QUALIFIED, "dead_letters": DEAD_LETTERS})
