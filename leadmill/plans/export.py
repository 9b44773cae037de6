"""CRM export jobs over the stored tables. Each function takes ``(spark, tables_dir)``.

``export_contacts`` is the end-to-end export: it writes the ranked contact
file and returns its rows; the other functions expose the export's steps.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions import text as T
from leadmill.operators import contacts as C
from leadmill.operators import people
from leadmill.operators.responses import decode_verification
from leadmill.plans.qualify_job import run_batch
from leadmill.plans.reporting import lead_stats
from leadmill.session import work_dir
from leadmill.sources.contacts_csv import (
    export_date_text, read_contacts_csv, read_dated_export, write_contacts_csv, write_dated_export,
)
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables

# Unicode white space and the information separators U+001C..U+001F, as a
# class for SQL engines whose \s only knows ASCII.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

FILTER_EXPORTABLE_SQL = """
SELECT l.id AS lead_row_id, s.id AS score_id, v.id AS validation_id, s.tier
FROM leads l
JOIN scores s ON l.lead_id = s.lead_id
JOIN validations v ON l.lead_id = v.lead_id
WHERE s.tier IN ('A') AND v.deliverable = TRUE
"""

NORMALIZE_PHONE_SQL = """
WITH d AS (SELECT id, phone, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits FROM leads)
SELECT id, phone,
       CASE WHEN length(digits) = 10 AND starts_with(digits, '0') THEN '33' || substr(digits, 2)
            WHEN starts_with(digits, '33') THEN digits
            ELSE '' END AS normalized
FROM d
"""

ANY_PHONE_SQL = """
WITH e AS (
  SELECT regexp_replace(coalesce(l.phone, ''), '[^0-9]', '', 'g') AS digits
  FROM leads l JOIN scores s ON l.lead_id = s.lead_id JOIN validations v ON l.lead_id = v.lead_id
  WHERE s.tier IN ('A', 'B') AND v.deliverable = TRUE
)
SELECT coalesce(bool_or((length(digits) = 10 AND starts_with(digits, '0'))
                        OR starts_with(digits, '33')), FALSE) AS any_phone
FROM e
"""

CLEAN_EMAIL_SQL = f"""
SELECT id, lower(regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g')) AS EMAIL FROM leads
"""

CLEAN_FIRST_NAME_SQL = f"""
SELECT id, regexp_replace(coalesce(first_name, ''), '^{_WS}+|{_WS}+$', '', 'g') AS PRENOM FROM leads
"""

EXPORT_COUNT_SQL = f"""
SELECT COUNT(DISTINCT lower(regexp_replace(l.email, '^{_WS}+|{_WS}+$', '', 'g'))) AS contacts
FROM leads l
JOIN scores s ON l.lead_id = s.lead_id
JOIN validations v ON l.lead_id = v.lead_id
WHERE s.tier IN ('A', 'B') AND v.deliverable = TRUE
  AND lower(regexp_replace(l.email, '^{_WS}+|{_WS}+$', '', 'g')) LIKE '%@%'
"""

DEDUPE_CONTACTS_SQL = f"""
WITH e AS (
  SELECT lower(regexp_replace(l.email, '^{_WS}+|{_WS}+$', '', 'g')) AS EMAIL, s.score,
         l.lead_id, l.id AS lead_row_id, s.id AS score_id, v.id AS validation_id
  FROM leads l JOIN scores s ON l.lead_id = s.lead_id JOIN validations v ON l.lead_id = v.lead_id
  WHERE s.tier IN ('A', 'B') AND v.deliverable = TRUE
), r AS (
  SELECT *, row_number() OVER (PARTITION BY EMAIL ORDER BY score DESC NULLS FIRST, lead_id,
                               score_id, validation_id) AS rn
  FROM e WHERE EMAIL LIKE '%@%'
)
SELECT EMAIL, score, lead_row_id, score_id, validation_id FROM r WHERE rn = 1
"""

RANK_EXPORT_SQL = f"""
WITH e AS (
  SELECT lower(regexp_replace(l.email, '^{_WS}+|{_WS}+$', '', 'g')) AS EMAIL, s.score,
         l.lead_id, s.id AS score_id, v.id AS validation_id
  FROM leads l JOIN scores s ON l.lead_id = s.lead_id JOIN validations v ON l.lead_id = v.lead_id
  WHERE s.tier IN ('A', 'B') AND v.deliverable = TRUE
), r AS (
  SELECT *, row_number() OVER (PARTITION BY EMAIL ORDER BY score DESC NULLS FIRST, lead_id,
                               score_id, validation_id) AS rn
  FROM e WHERE EMAIL LIKE '%@%'
)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS FIRST, lead_id, EMAIL) AS INTEGER) AS position,
       EMAIL, score, lead_id
FROM r WHERE rn = 1
"""


def _tables(spark: SparkSession, tables_dir: str,
            runs_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, tables_dir, runs_dir)
    return t.leads, t.scores, t.validations


def exportable_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier A and B leads with a deliverable validation, with the export's fields."""
    return C.exportable_leads(*_tables(spark, tables_dir))


def filter_exportable(spark: SparkSession, tables_dir: str, tiers=("A",)) -> DataFrame:
    """Joined lead rows with tier in ``tiers`` (non-empty) and a deliverable validation."""
    rows = C.joined_lead_rows(*_tables(spark, tables_dir), tiers=tiers)
    return rows.select(*C.IDS, "tier")


def project_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMAIL, PRENOM and NOM of every exportable row."""
    rows = C.project_contacts(C.exportable_leads(*_tables(spark, tables_dir)))
    return rows.select(*C.IDS, "EMAIL", "PRENOM", "NOM")


def any_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any exportable row has a usable phone."""
    return C.any_phone(C.exportable_leads(*_tables(spark, tables_dir)))


def add_phone_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone columns of every exportable row, present only when some phone is usable."""
    rows = C.add_phone_columns(C.exportable_leads(*_tables(spark, tables_dir)))
    return rows.select(*C.IDS, *[c for c in C.PHONE_COLUMNS if c in rows.columns])


def filter_has_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected contact rows whose EMAIL contains an '@'."""
    rows = C.project_contacts(C.exportable_leads(*_tables(spark, tables_dir)))
    return C.filter_has_at(rows).select(*C.IDS, "EMAIL", "PRENOM", "NOM")


def dedupe_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contact per EMAIL: the best-scored row's ids and score."""
    return C.ranked_contacts(*_tables(spark, tables_dir), phones="never").select("EMAIL", "score", *C.IDS)


def rank_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the contact list: best score first, NULL scores first."""
    ranked = C.ranked_contacts(*_tables(spark, tables_dir), phones="never").select("EMAIL", "score", "lead_id")
    return C.rank_export(ranked).select("position", "EMAIL", "score", "lead_id")


def export_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of contacts the export writes."""
    ranked = C.ranked_contacts(*_tables(spark, tables_dir), phones="never")
    return ranked.agg(F.count(F.lit(1)).alias("contacts"))


def clean_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM form of every stored email."""
    return Tables(spark, tables_dir).leads.select("id", T.clean_email(F.col("email")).alias("EMAIL"))


def clean_first_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM form of every stored first name."""
    return Tables(spark, tables_dir).leads.select(
        "id", T.clean_first_name(F.col("first_name")).alias("PRENOM"))


def clean_last_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM form of every stored last name (upper-cased)."""
    return Tables(spark, tables_dir).leads.select(
        "id", T.clean_last_name(F.col("last_name")).alias("NOM"))


def normalize_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """33-prefixed digit form of every stored phone, or ''."""
    return Tables(spark, tables_dir).leads.select(
        "id", "phone", T.normalize_phone(F.col("phone")).alias("normalized"))


def write_contacts(spark: SparkSession, tables_dir: str, path: str | None = None,
                   single_file: bool = True) -> tuple[str, int, list[str]]:
    """Write the ranked contact file; return its path, contact count and columns."""
    ranked = C.ranked_contacts(*_tables(spark, tables_dir))
    path = path or work_dir(spark, "contacts") + "/contacts_csv"
    written = write_contacts_csv(ranked, path, single_file=single_file)
    return path, written, C.contact_columns(ranked)


def write_contacts_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the contact file and read it back: one row per data line, with line_no."""
    path, _, columns = write_contacts(spark, tables_dir)
    return read_contacts_csv(spark, path, columns)


def export_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ranked contact file; return its contacts."""
    path, _, columns = write_contacts(spark, tables_dir)
    return read_contacts_csv(spark, path, columns).drop("line_no")


def dated_export(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                 root: str | None = None) -> DataFrame:
    """Write the contact list under a folder for the run date; return its rows."""
    run_date = run_date or dt.date.today()
    ranked = C.ranked_contacts(*_tables(spark, tables_dir))
    root = root or work_dir(spark, "dated_exports")
    day = write_dated_export(ranked, root, run_date)
    return read_dated_export(spark, root, day, C.contact_columns(ranked))


def export_by_tier(spark: SparkSession, tables_dir: str, tier_lists=(("A",), ("A", "B")),
                   run_date: dt.date = dt.date(2025, 7, 10), root: str | None = None) -> DataFrame:
    """Write one contact file per tier list under the run date; return their lines.

    Each list decides its phone columns and contacts by itself; the columns that
    its file lacks are NULL.
    """
    root = root or work_dir(spark, "tier_exports")
    day = export_date_text(run_date)
    lists = []
    for tiers in tier_lists:
        name = "+".join(tiers)
        ranked = C.ranked_contacts(*_tables(spark, tables_dir), tiers=tiers)
        path = f"{root}/export_date={day}/tier_list={name}"
        write_contacts_csv(ranked, path)
        columns = C.contact_columns(ranked)
        phones = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in C.PHONE_COLUMNS]
        lists.append(read_contacts_csv(spark, path, columns).select(
            F.lit(day).alias("export_date"), F.lit(name).alias("tier_list"),
            F.col("line_no").alias("position"), "EMAIL", "PRENOM", "NOM", *phones))
    return reduce(DataFrame.unionByName, lists)


def intake_to_contacts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Qualify all submissions, then write contact file and statistics over the
    stored leads and the new ones together; return the contacts with their score."""
    out_dir = out_dir or work_dir(spark, "intake-to-contacts")
    run_batch(spark, tables_dir, out_dir)
    ranked = C.ranked_contacts(*_tables(spark, tables_dir, out_dir))
    ranked.write.mode("overwrite").parquet(f"{out_dir}/contacts")
    contacts = spark.read.parquet(f"{out_dir}/contacts")
    write_contacts_csv(contacts, f"{out_dir}/contacts_csv")
    lead_stats(spark, tables_dir, out_dir).write.mode("overwrite").parquet(f"{out_dir}/lead_stats")
    return contacts.select(*C.contact_columns(contacts), "score")


def _unverified(leads: DataFrame, verified: DataFrame) -> DataFrame:
    """(lead_id, email) of leads without a verification. The row with the smallest id gives the address."""
    return (leads.filter(F.col("lead_id").isNotNull()).groupBy("lead_id")
            .agg(T.lower_email_domain(F.min_by("email", "id")).alias("email"))
            .join(verified.select("lead_id"), "lead_id", "left_anti"))


def backfill_validations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         run_id: str = "backfill-0") -> DataFrame:
    """Store the recorded answer for leads that have no email verification yet;
    return the new validations. A second run adds nothing.

    ``unverified_leads`` lists the addresses that have no recorded answer.
    """
    t = Tables(spark, tables_dir)
    store = Store(spark, out_dir or work_dir(spark, "backfill"))
    verified = t.validations.select("lead_id").unionByName(
        store.others("validations", run_id).select("lead_id"))
    new = _unverified(t.leads, verified).join(decode_verification(t.verifier_responses), "email").select(
        F.lit(0).alias("id"), "lead_id", F.col("status").alias("email_status"), "hunter_score",
        F.lit(None).cast("decimal(6,2)").alias("mbv_score"), "is_catch_all",
        F.lit(False).alias("mx_found"), "deliverable", F.col("fetched_at").alias("validated_at"))
    store.write_run_with_ids("validations", new, run_id, int(t.column_max("validations", "id") or 0))
    return store.read_run("validations", run_id).drop("run_id")


def unverified_leads(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Addresses that need a verifier call before their leads can be exported, with the number of leads.

    These leads have no verification, and no answer is recorded for the address. ``runs_dir`` adds
    what jobs have stored there.
    """
    t = Tables(spark, tables_dir, runs_dir)
    return (_unverified(t.leads, t.validations).filter(F.contains("email", F.lit("@")))
            .groupBy("email").agg(F.count(F.lit(1)).alias("leads"))
            .join(t.verifier_responses.select("email"), "email", "left_anti"))


def keep_export(store: Store, leads: DataFrame, scores: DataFrame, validations: DataFrame,
                run_id: str) -> DataFrame:
    """Keep the contact list of these tables as ``run_id`` of ``contacts``; return it.

    Phone columns that the list lacks are stored as ''.
    """
    contacts = C.export_contacts(leads, scores, validations)
    missing = {c: F.lit("") for c in C.PHONE_COLUMNS if c not in contacts.columns}
    store.write_run("contacts", contacts.withColumns(missing), run_id)
    return store.read_run("contacts", run_id)


def sync_crm(store: Store, leads: DataFrame, scores: DataFrame, validations: DataFrame,
             run_id: str, last_run: str) -> DataFrame:
    """What the CRM must add, change and delete since the contact list ``last_run``.

    The present list is kept as ``run_id``, the basis of the next comparison.
    A ``last_run`` that was never kept counts as an empty list.
    """
    present = keep_export(store, leads, scores, validations, run_id)
    return C.contact_changes(store.read_run("contacts", last_run), present)


def resolve_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each stored lead."""
    return people.resolve_people(Tables(spark, tables_dir).leads)
