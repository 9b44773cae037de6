"""Intake of lead submissions: de-duplication, payload validation, defaults.

A submission's payload is JSON text from an outside producer. It is valid
when it is exactly one JSON object whose ``full_name``, ``email``,
``company`` and ``role`` are strings (empty allowed), whose email is well
formed, and whose optional ``sector`` and ``source`` are strings or null
when present. Invalid rows are kept with the list of what is wrong, never
dropped and never thrown on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions import json_values as J
from leadmill.functions import text as T
from leadmill.functions.keys import lead_key
from leadmill.functions.timestamps import ntz
from leadmill.sources.schemas import LEAD_FIELDS, OPTIONAL_LEAD_DEFAULTS, REQUIRED_LEAD_FIELDS

OBJ = "_payload_obj"
PREFIX = "_p_"


def dedupe_submissions(submissions: DataFrame) -> DataFrame:
    """One row per ``submission_id``; redelivered copies collapse into one.

    Copies are identical, so any copy's channel and payload may be kept;
    ``received_at`` is the earliest arrival. A person submitting twice has
    two submission ids and keeps both. The aggregate combines map-side, so
    a heavily redelivered id never gathers its copies in one task.
    """
    return (submissions
            .groupBy("submission_id")
            .agg(F.min("received_at").alias("received_at"),
                 F.any_value("channel").alias("channel"),
                 F.any_value("payload").alias("payload")))


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed payload (variant, NULL unless exactly one JSON object),
    each lead field's JSON value and type, and its text when it is a string."""
    df = J.with_json_object(df, payload, OBJ)
    df = J.with_members(df, OBJ, LEAD_FIELDS, PREFIX)
    return df.withColumns({_text(k): _member(k).string for k in LEAD_FIELDS})


def _member(key: str) -> J.Member:
    return J.Member(PREFIX + key)


def _text(key: str) -> str:
    return f"{PREFIX}{key}__str"


def parsed_columns() -> list[str]:
    """Helper columns added by :func:`parse_payload`."""
    return [OBJ, *J.member_columns(PREFIX, LEAD_FIELDS), *[_text(k) for k in LEAD_FIELDS]]


def payload_errors() -> Column:
    """Ordered list of failed checks for a frame passed through :func:`parse_payload`."""
    checks = []
    for key in REQUIRED_LEAD_FIELDS:
        bad = ~_member(key).is_string
        if key == "email":
            bad = bad | ~F.coalesce(T.email_is_well_formed(F.col(_text(key))), F.lit(False))
        checks.append(F.when(bad, F.lit(key)))
    for key in OPTIONAL_LEAD_DEFAULTS:
        m = _member(key)
        checks.append(F.when(~m.absent & ~m.is_null & ~m.is_string, F.lit(key)))
    field_errors = F.array_compact(F.array(*checks))
    return F.when(F.col(OBJ).isNull(), F.array(F.lit("not_json"))).otherwise(field_errors)


def check_payloads(submissions: DataFrame, keep_fields: bool = True) -> DataFrame:
    """Per submission: ``valid`` and the ordered ``errors`` list.

    Keeps every column of the input. With ``keep_fields`` the lead fields
    after defaults (see :func:`lead_defaults`) are added as plain strings,
    and the parsed JSON helper columns are dropped.
    """
    checked = (parse_payload(submissions)
               .withColumn("errors", payload_errors())
               .withColumn("valid", F.size("errors") == 0))
    if keep_fields:
        checked = lead_defaults(checked)
    return checked.drop(*parsed_columns())


def payload_strings(parsed: DataFrame) -> DataFrame:
    """The six lead fields as given when they are JSON strings, else NULL."""
    return parsed.withColumns({k: F.col(_text(k)) for k in LEAD_FIELDS})


def _optional(key: str, default: str) -> Column:
    m = _member(key)
    return (F.when(m.absent, F.lit(default))
            .when(m.is_null, F.lit(None).cast("string"))
            .otherwise(F.col(_text(key))))


def lead_defaults(checked: DataFrame) -> DataFrame:
    """Lead fields after defaults, for a frame passed through :func:`parse_payload`.

    An absent ``sector`` becomes '' and an absent ``source`` 'webhook'; an
    explicit null stays NULL. The email's domain is lower-cased and nothing
    else is trimmed or re-cased. Meaningful for valid submissions.
    """
    fields = {k: F.col(_text(k)) for k in REQUIRED_LEAD_FIELDS}
    fields["email"] = T.lower_email_domain(fields["email"])
    fields.update({k: _optional(k, d) for k, d in OPTIONAL_LEAD_DEFAULTS.items()})
    return checked.withColumns(fields)


def encode_raw_payload(checked: DataFrame) -> DataFrame:
    """``raw_data``: the submitted JSON object as text, unknown keys and
    explicit nulls included and no defaults added.

    The payload has been checked to be exactly one JSON object, so its own
    text is the exact encoding: strings, numbers and nesting round-trip with
    no re-serialisation.
    """
    return checked.withColumn("raw_data", F.when(F.col("valid"), F.col("payload")))


def assign_keys(checked: DataFrame) -> DataFrame:
    """Replay-safe lead key per valid submission (derived from its id only)."""
    return checked.withColumn("lead_id", lead_key(F.col("submission_id")))


def stamp_rows(df: DataFrame, as_of) -> DataFrame:
    """Set ``created_at`` = ``updated_at`` = the run's insert time.

    ``as_of`` is fixed once per run (a literal), so every row of a run gets
    the same value and a rerun with the same ``as_of`` reproduces it.
    """
    stamp = ntz(as_of)
    return df.withColumns({"created_at": stamp, "updated_at": stamp})


def repeat_submitters(checked: DataFrame) -> DataFrame:
    """Addresses (stripped, lower-cased) that valid submissions used twice or more.

    ``checked`` holds one row per submission id, so a plain count is the
    number of distinct submissions; the aggregate combines map-side.
    """
    email = T.clean_email(F.col("email"))
    return (checked.filter("valid")
            .select(email.alias("email"), "submission_id", "received_at")
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .filter(F.col("submissions") >= 2))
