"""CRM contact export: stored leads with scores and validations become a
clean, de-duplicated, ranked contact list.

The steps run in a fixed order, because the phone columns are decided over
all exportable rows before the '@' filter and the de-duplication:

1. ``exportable_leads``: leads inner-joined to scores in the wanted tiers and
   to deliverable validations (a lead with m scores and n validations gives
   m*n rows);
2. ``project_contacts``: EMAIL, PRENOM, NOM;
3. ``add_phone_columns``: SMS, LANDLINE_NUMBER and WHATSAPP when any
   exportable row has a usable phone;
4. ``filter_has_at`` and 5. ``dedupe_contacts``: one row per EMAIL, the
   best-scored one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions import text as T
from leadmill.operators.ordering import with_positions

DEFAULT_TIERS = ("A", "B")
PHONE_COLUMNS = ("SMS", "LANDLINE_NUMBER", "WHATSAPP")
IDS = ("lead_row_id", "score_id", "validation_id")


def _tiers(tiers: Sequence[str]) -> list[str]:
    tiers = list(tiers)
    if not tiers:
        raise ValueError("the tier list must not be empty")
    return tiers


def joined_lead_rows(leads: DataFrame, scores: DataFrame, validations: DataFrame,
                     tiers: Sequence[str] = DEFAULT_TIERS) -> DataFrame:
    """Leads inner-joined to scores with tier in ``tiers`` (exact match) and to
    deliverable validations, on equal non-null ``lead_id``.

    The tier and deliverability filters reach the Parquet scans; both joins
    use the same key, so the second join reuses the first one's partitioning.
    """
    tiers = _tiers(tiers)
    lead_rows = leads.filter(F.col("lead_id").isNotNull()).select(
        F.col("id").alias("lead_row_id"), "lead_id", "first_name", "last_name", "email",
        "phone", "company", "sector")
    score_rows = scores.filter(F.col("lead_id").isNotNull() & F.col("tier").isin(tiers)).select(
        F.col("id").alias("score_id"), "lead_id", "score", "tier", "personalization_hook")
    validation_rows = validations.filter(
        F.col("lead_id").isNotNull() & (F.col("deliverable") == F.lit(True))).select(
        F.col("id").alias("validation_id"), "lead_id")
    return lead_rows.join(score_rows, "lead_id").join(validation_rows, "lead_id")


def exportable_leads(leads: DataFrame, scores: DataFrame, validations: DataFrame,
                     tiers: Sequence[str] = DEFAULT_TIERS) -> DataFrame:
    """Exportable rows with their three ids and the fields the export needs."""
    return joined_lead_rows(leads, scores, validations, tiers).select(
        *IDS, "lead_id", "first_name", "last_name", "email", "phone", "company", "sector",
        "score", "tier", "personalization_hook")


def project_contacts(rows: DataFrame) -> DataFrame:
    """Add the CRM fields: EMAIL (stripped, lower-cased), PRENOM and NOM."""
    return rows.withColumns({
        "EMAIL": T.clean_email(F.col("email")),
        "PRENOM": T.clean_first_name(F.col("first_name")),
        "NOM": T.clean_last_name(F.col("last_name")),
    })


def any_phone(rows: DataFrame) -> DataFrame:
    """One row: whether any row has a non-empty normalised phone (false if none)."""
    usable = rows.filter(T.normalize_phone(F.col("phone")) != F.lit(""))
    return usable.agg((F.count(F.lit(1)) > 0).alias("any_phone"))


def add_phone_columns(rows: DataFrame, phones: str = "auto") -> DataFrame:
    """Add SMS, LANDLINE_NUMBER and WHATSAPP, all the normalised phone.

    ``phones='auto'`` adds them only when some row has a usable phone, which
    takes one small aggregate job before the plan is final; ``'always'`` and
    ``'never'`` fix the schema up front, as a stream needs.
    """
    if phones == "auto":
        add = bool(any_phone(rows).head()["any_phone"])
    elif phones in ("always", "never"):
        add = phones == "always"
    else:
        raise ValueError(f"phones must be 'auto', 'always' or 'never', not {phones!r}")
    if not add:
        return rows
    phone = T.normalize_phone(F.col("phone"))
    return rows.withColumns({c: phone for c in PHONE_COLUMNS})


def filter_has_at(rows: DataFrame) -> DataFrame:
    """Keep rows whose EMAIL is not null and contains an '@' anywhere."""
    return rows.filter(F.coalesce(F.col("EMAIL").contains("@"), F.lit(False)))


def _best_first() -> Column:
    """Sort key of a contact row: highest score with NULL above all numbers,
    then smallest lead_id, score id and validation id."""
    return F.struct(F.col("score").isNotNull().alias("k0"),
                    (-F.col("score").cast("bigint")).alias("k1"),
                    F.col("lead_id").alias("k2"), F.col("score_id").alias("k3"),
                    F.col("validation_id").alias("k4"))


def dedupe_contacts(rows: DataFrame) -> DataFrame:
    """One row per EMAIL: the best-scored row.

    A grouped ``min_by`` combines map-side, so an address that appears in a
    third of all rows still reaches the final aggregate as one partial row
    per task.
    """
    others = [c for c in rows.columns if c != "EMAIL"]
    return (rows.groupBy("EMAIL")
            .agg(F.min_by(F.struct(*others), _best_first()).alias("_kept"))
            .select("EMAIL", "_kept.*"))


def contact_columns(rows: DataFrame) -> list[str]:
    """EMAIL, PRENOM, NOM and the phone columns when present."""
    return ["EMAIL", "PRENOM", "NOM", *[c for c in PHONE_COLUMNS if c in rows.columns]]


def ranked_contacts(leads: DataFrame, scores: DataFrame, validations: DataFrame,
                    tiers: Sequence[str] = DEFAULT_TIERS, phones: str = "auto") -> DataFrame:
    """The de-duplicated contact rows, still carrying score, lead_id and ids
    for ranking and auditing."""
    rows = project_contacts(exportable_leads(leads, scores, validations, tiers))
    rows = filter_has_at(add_phone_columns(rows, phones))
    return dedupe_contacts(rows.select(*contact_columns(rows), "score", "lead_id", *IDS))


def export_order() -> list[Column]:
    """Best score first with NULL scores first, then lead_id, then EMAIL: a total order."""
    return [F.col("score").desc_nulls_first(), F.col("lead_id").asc(), F.col("EMAIL").asc()]


def export_contacts(leads: DataFrame, scores: DataFrame, validations: DataFrame,
                    tiers: Sequence[str] = DEFAULT_TIERS, phones: str = "auto") -> DataFrame:
    """The contact list: EMAIL, PRENOM, NOM and, when any phone is usable,
    SMS, LANDLINE_NUMBER and WHATSAPP; one row per EMAIL."""
    contacts = ranked_contacts(leads, scores, validations, tiers, phones)
    return contacts.select(*contact_columns(contacts))


def rank_export(contacts: DataFrame) -> DataFrame:
    """Positions 1..n of ranked contacts in export order."""
    return with_positions(contacts, export_order())


def contact_changes(last: DataFrame, present: DataFrame) -> DataFrame:
    """Contacts 'added', 'removed' or 'changed' between two contact lists.

    Applying them to ``last`` gives ``present``. A missing column or value counts
    as ''; removed contacts carry their last values, all others the present ones.
    """
    fields = ("PRENOM", "NOM", *PHONE_COLUMNS)

    def values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("EMAIL", F.struct(*[
            (F.coalesce(F.col(c), F.lit("")) if c in rows.columns else F.lit("")).alias(c)
            for c in fields]).alias(name))

    change = (F.when(F.col("_last").isNull(), "added").when(F.col("_present").isNull(), "removed")
              .when(F.col("_last") != F.col("_present"), "changed"))
    return (values(last, "_last").join(values(present, "_present"), "EMAIL", "full")
            .withColumn("change", change).filter("change IS NOT NULL")
            .select("EMAIL", "change", F.coalesce("_present", "_last").alias("_c"))
            .select("EMAIL", "change", "_c.*"))
