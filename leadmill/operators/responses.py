"""Recorded answers of the three outside services, cut to one per request
and decoded.

Each call to the email verifier, the company-research model or the scoring
model is recorded as a response row (request key, fetch time, body). A
request may have been answered several times; the latest answer wins
(greatest ``fetched_at``, then greatest ``response_id``), whatever its body
says. Decoding follows the exact rules a strict JSON reader would apply, so
unreadable, partial or malformed answers fall back to fixed values instead
of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions import json_values as J
from leadmill.sources.schemas import FAILED_SCORE, SCORE_INT_KEYS, SCORE_KEYS

DEFAULT_THRESHOLD = 70
DEFAULT_CATCH_ALL_STATUSES = ("accept_all",)


def latest(responses: DataFrame, key: str | Sequence[str], count_col: str | None = None) -> DataFrame:
    """One row per request key: the latest answer, plus optionally how many there were.

    A grouped ``max_by`` combines map-side, so a key answered thousands of
    times (a hot company) never gathers its rows in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in responses.columns if c not in keys]
    order = F.struct("fetched_at", "response_id")
    aggs = [F.max_by(F.struct(*others), order).alias("_latest")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = responses.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_latest.*", *([count_col] if count_col else []))


def latest_responses(verifier: DataFrame, enrichment: DataFrame, scoring: DataFrame) -> DataFrame:
    """The winning response id and answer count per (source, request key)."""
    def one(df: DataFrame, source: str, key: str) -> DataFrame:
        return (latest(df.select(key, "fetched_at", "response_id"), key, "responses")
                .select(F.lit(source).alias("source"),
                        F.col(key).cast("string").alias("request_key"),
                        "response_id", "responses"))
    return (one(verifier, "verifier", "email")
            .unionByName(one(enrichment, "enrichment", "company"))
            .unionByName(one(scoring, "scoring", "submission_id")))


# --- email verifier --------------------------------------------------------

def decode_verification_body(df: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                             body: str = "body") -> DataFrame:
    """Decode a verifier answer into ``deliverable``, ``hunter_score`` and ``status``.

    The answer must be one JSON object. Its ``data`` member (absent means an
    empty object) must be an object, and ``data.score``, when present, a
    number; otherwise the call counts as failed: (false, 0, 'unknown').
    Deliverable means score >= threshold; the status plays no part.
    ``score_readable`` tells whether a numeric score was present at all.
    """
    df = J.with_json_object(df, body, "_vb_obj")
    df = J.with_path(df, "_vb_obj", "$.data", "_vb_data")
    df = J.with_members(df, "_vb_data", ["score", "status"], "_vb_")
    data, score, status = J.Member("_vb_data"), J.Member("_vb_score"), J.Member("_vb_status")
    readable = F.col("_vb_obj").isNotNull() & (data.absent | data.is_object) \
        & (score.absent | score.is_number)
    df = df.withColumn("_vb_ok", readable)
    ok = F.col("_vb_ok")
    score_value = F.coalesce(score.as_double(), F.lit(0.0))
    status_text = (F.when(status.absent, F.lit("unknown"))
                   .when(status.is_null, F.lit(None).cast("string"))
                   .when(status.is_string, status.string)
                   .otherwise(F.to_json(status.value)))
    return df.withColumns({
        "deliverable": ok & (score_value >= threshold),
        "hunter_score": F.when(ok, F.coalesce(score.number_as_int(), F.lit(0))).otherwise(0),
        "status": F.when(ok, status_text).otherwise(F.lit("unknown")),
        "score_readable": ok & ~score.absent,
    }).drop("_vb_obj", "_vb_ok", *J.member_columns("_vb_", ["data", "score", "status"]))


def decode_verification(verifier_responses: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                        catch_all_statuses: Sequence[str] = DEFAULT_CATCH_ALL_STATUSES,
                        reject_catch_all: bool = False) -> DataFrame:
    """One decoded verification per address, from its latest answer.

    ``is_catch_all`` is true when the decoded status is one of
    ``catch_all_statuses``; with ``reject_catch_all`` such addresses are
    not deliverable either.
    """
    decoded = decode_verification_body(latest(verifier_responses, "email"), threshold)
    catch_all = F.coalesce(F.col("status").isin(list(catch_all_statuses)), F.lit(False))
    deliverable = F.col("deliverable") & ~(F.lit(reject_catch_all) & catch_all)
    return decoded.select("email", deliverable.alias("deliverable"), "hunter_score", "status",
                          catch_all.alias("is_catch_all"), "score_readable", "body", "fetched_at")


# --- company research ------------------------------------------------------

def decode_research_body(df: DataFrame, body: str = "body", dst: str = "company_desc") -> DataFrame:
    """``choices[0].message.content`` of a chat-completion answer.

    The string as given, NULL when the content is JSON null, and '' for any
    other body (empty choices, error object, plain text, missing member).
    """
    df = J.with_json_object(df, body, "_rb_obj")
    df = J.with_path(df, "_rb_obj", "$.choices[0].message.content", "_rb_content")
    content = J.Member("_rb_content")
    text = (F.when(content.is_string, content.string)
            .when(content.is_null, F.lit(None).cast("string"))
            .otherwise(F.lit("")))
    return df.withColumn(dst, text).drop("_rb_obj", *J.member_columns("_rb_", ["content"]))


def decode_enrichment(enrichment_responses: DataFrame) -> DataFrame:
    """One research text per exact company string, from its latest answer."""
    return (decode_research_body(latest(enrichment_responses, "company"))
            .select("company", "company_desc", F.col("body").alias("raw_response")))


# --- lead scoring ----------------------------------------------------------

def _int_value(m: J.Member) -> Column:
    return (F.when(m.is_number, J.number_to_int(m.value, m.type))
            .when(m.is_string, J.text_to_int(m.string)))


def _text_value(m: J.Member) -> Column:
    return (F.when(m.is_string, m.string)
            .when(m.is_number | m.is_boolean, F.to_json(m.value)))


def decode_score_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Decode a scoring answer strictly.

    The body must be exactly one JSON object with exactly the seven score
    keys. Otherwise ``failed`` is true and the fixed fallback applies. Else
    numbers are rounded half away from zero and integer strings converted;
    a non-null value that cannot be converted sets ``bad_value`` and stays
    NULL, and an explicit null stays NULL.
    """
    df = J.with_json_object(df, body, "_sb_obj")
    df = J.with_members(df, "_sb_obj", SCORE_KEYS, "_sb_")
    members = {k: J.Member(f"_sb_{k}") for k in SCORE_KEYS}
    exact_keys = F.col("_sb_obj").isNotNull() & (J.key_count(F.col("_sb_obj")) == len(SCORE_KEYS))
    for m in members.values():
        exact_keys = exact_keys & ~m.absent
    df = df.withColumn("failed", ~F.coalesce(exact_keys, F.lit(False)))
    converted = {k: (_int_value(m) if k in SCORE_INT_KEYS else _text_value(m))
                 for k, m in members.items()}
    df = df.withColumns({f"_sb_{k}__val": c for k, c in converted.items()})
    bad = F.lit(False)
    for k, m in members.items():
        bad = bad | (F.col(f"_sb_{k}__val").isNull() & ~m.is_null)
    failed = F.col("failed")
    out = {k: F.when(failed, F.lit(FAILED_SCORE[k])).otherwise(F.col(f"_sb_{k}__val"))
           for k in SCORE_KEYS}
    for k in SCORE_INT_KEYS:
        out[k] = out[k].cast("int")
    out["bad_value"] = ~failed & bad
    return df.withColumns(out).drop("_sb_obj", *J.member_columns("_sb_", SCORE_KEYS),
                                     *[f"_sb_{k}__val" for k in SCORE_KEYS])


def decode_scores(scoring_responses: DataFrame) -> DataFrame:
    """One decoded score per submission, from its latest answer."""
    return (decode_score_body(latest(scoring_responses, "submission_id"))
            .select("submission_id", *SCORE_KEYS, "failed", "bad_value"))


def fallback_score_columns() -> dict[str, Column]:
    """The failed-score values, used when no answer exists or no request could be built."""
    cols = {k: F.lit(v) for k, v in FAILED_SCORE.items()}
    for k in SCORE_INT_KEYS:
        cols[k] = cols[k].cast("int")
    cols["failed"] = F.lit(True)
    cols["bad_value"] = F.lit(False)
    return cols
