"""Projection of qualified wide rows into the four stored tables.

A stored lead is written once, as one wide row holding lead, verification,
research and score together. The leads, scores, validations and enrichments
tables are projections of those rows, which bring their surrogate ``id`` along.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.keys import max_id, with_row_ids
from leadmill.functions.timestamps import ntz
from leadmill.sources.schemas import COLUMN_DEFAULTS, TABLES


def _null_text():
    return F.lit(None).cast("string")


def _stamp(as_of: dt.datetime):
    return ntz(as_of)


def typed(rows: DataFrame, table: str) -> DataFrame:
    """Columns in the table's declared order and types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[table].fields])


def lead_rows(wide: DataFrame, as_of: dt.datetime) -> DataFrame:
    """leads rows: seven content columns filled, the others NULL."""
    return wide.select(
        "id", "lead_id", "full_name", "email", "company", "role", "sector", "source", "raw_data",
        *[_null_text().alias(c) for c in ("first_name", "last_name", "phone", "linkedin_url",
                                       "seniority", "company_size", "location")],
        _stamp(as_of).alias("created_at"), _stamp(as_of).alias("updated_at"))


def score_rows(wide: DataFrame, model_label: str, as_of: dt.datetime) -> DataFrame:
    """scores rows: the seven score fields (fallback values included) and the model label."""
    return wide.select(
        "id", "lead_id", "score", "tier", "fit_score", "intent_score", "timing_score", "rationale",
        "personalization_hook", F.lit(model_label).alias("model_used"),
        _stamp(as_of).alias("scored_at"))


def validation_rows(wide: DataFrame, as_of: dt.datetime) -> DataFrame:
    """validations rows: the verification that let the lead through."""
    return wide.select(
        "id", "lead_id", "email_status", "hunter_score", F.lit(None).cast("decimal(6,2)").alias("mbv_score"),
        "is_catch_all", F.lit(False).alias("mx_found"), "deliverable",
        _stamp(as_of).alias("validated_at"))


def enrichment_rows(wide: DataFrame, provider_label: str, as_of: dt.datetime) -> DataFrame:
    """enrichments rows: the full research text and the raw answer it came from."""
    return wide.select(
        "id", "lead_id", F.lit(provider_label).alias("provider"), "company_desc",
        *[_null_text().alias(c) for c in ("recent_news", "tech_stack", "funding_info")],
        F.lit(None).cast("bigint").alias("employee_count"), _null_text().alias("revenue_range"),
        "raw_response", _stamp(as_of).alias("enriched_at"))


def assign_row_ids(new_rows: DataFrame, *existing: DataFrame | None) -> DataFrame:
    """New rows with distinct ``id`` values above every existing id (0 when none).

    Rows with the same lead_id still get different ids. One aggregate per
    existing table reads its maximum; ids are then assigned without a shuffle.
    """
    start = max_id(*[e.select("id") if e is not None else None for e in existing])
    return with_row_ids(new_rows, start)


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Give columns the input omits their declared defaults.

    Only missing columns are added; a column that is present keeps its
    values, so a supplied NULL stays NULL.
    """
    missing = {name: F.lit(value).cast(dtype)
               for name, (value, dtype) in COLUMN_DEFAULTS.get(table, {}).items()
               if name not in rows.columns}
    return rows.withColumns(missing) if missing else rows
