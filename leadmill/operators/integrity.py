"""Table integrity rules as data-quality jobs.

Parquet tables enforce no NOT NULL, CHECK, size, unique or foreign-key
constraint, so each rule is a job that returns the offending rows with a
reason. Nothing is removed and nothing throws. Deletions that foreign keys
would cascade (or refuse) are explicit rewrites.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leadmill.operators.lookups import broadcast_if_small
from leadmill.sources.schemas import TEXT_SIZES

INT32_MIN, INT32_MAX = -2147483648, 2147483647

# Declared references: (child table, child column, parent table, parent column).
REFERENCES = (
    ("scores", "lead_id", "leads", "lead_id"),
    ("validations", "lead_id", "leads", "lead_id"),
    ("enrichments", "lead_id", "leads", "lead_id"),
    ("campaign_leads", "lead_id", "leads", "lead_id"),
    ("campaign_leads", "campaign_id", "campaigns", "campaign_id"),
)

# Columns declared unique, per table; a tuple is a composite key.
UNIQUE_KEYS = (
    ("leads", ("id",)), ("leads", ("lead_id",)),
    ("scores", ("id",)), ("validations", ("id",)), ("enrichments", ("id",)),
    ("campaigns", ("id",)), ("campaigns", ("campaign_id",)),
    ("campaign_leads", ("id",)), ("campaign_leads", ("campaign_id", "lead_id")),
)

# Required (NOT NULL) content columns, per table.
REQUIRED = (("leads", "full_name"), ("campaigns", "name"))


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored row missing a required value; '' and spaces pass."""
    parts = [tables[t].filter(F.col(c).isNull())
             .select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"),
                     F.lit(c).alias("column_name"))
             for t, c in REQUIRED]
    return parts[0].unionByName(parts[1])


def check_domains(scores: DataFrame) -> DataFrame:
    """Scores outside 0-100 ('score_range') and tiers other than exactly A, B
    or C ('tier_values'); NULL passes both."""
    score_bad = F.col("score").isNotNull() & ~F.col("score").between(0, 100)
    tier_bad = F.col("tier").isNotNull() & ~F.col("tier").isin("A", "B", "C")
    broken = F.array_compact(F.array(
        F.when(score_bad, F.struct(F.lit("score_range").alias("rule"),
                                   F.col("score").cast("string").alias("value"))),
        F.when(tier_bad, F.struct(F.lit("tier_values").alias("rule"),
                                  F.col("tier").alias("value")))))
    return (scores.filter(score_bad | tier_bad)
            .select(F.col("id").alias("row_id"), F.explode(broken).alias("b"))
            .select("row_id", "b.rule", "b.value"))


def _size_violations(df: DataFrame, table: str) -> DataFrame | None:
    checks: list[Column] = []
    for column, limit in TEXT_SIZES.get(table, {}).items():
        if column in df.columns:
            checks.append(F.when(F.length(F.rtrim(F.col(column))) > limit, F.lit(column)))
    if table == "enrichments" and "employee_count" in df.columns:
        c = F.col("employee_count")
        checks.append(F.when((c < INT32_MIN) | (c > INT32_MAX), F.lit("employee_count")))
    if table == "validations" and "mbv_score" in df.columns:
        checks.append(F.when(F.abs(F.col("mbv_score")) >= 100, F.lit("mbv_score")))
    if not checks:
        return None
    broken = F.array_compact(F.array(*checks))
    return (df.select(F.col("id").alias("row_id"), broken.alias("_broken"))
            .filter(F.size("_broken") > 0)
            .select(F.lit(table).alias("table_name"), "row_id",
                    F.explode("_broken").alias("column_name")))


def check_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values longer than their declared size (trailing spaces not counted),
    integers beyond 32 bits and decimals beyond NUMERIC(4,2)."""
    parts = [p for t, df in tables.items() if (p := _size_violations(df, t)) is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values repeated in columns declared unique; NULL never collides.

    Each count is an aggregate that combines map-side, so a key repeated in
    a third of a table does not gather its rows in one task.
    """
    parts = []
    for table, cols in UNIQUE_KEYS:
        df = tables[table]
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        parts.append(df.filter(not_null)
                     .groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
                     .filter(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit("|".join(cols)).alias("key_name"),
                             "key_value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key exactly.

    All children of one parent key are checked by one join, so a parent is read
    once. Campaign keys are broadcast when they are few: one campaign may hold
    a large share of the enrolments.
    """
    children: dict[tuple[str, str], DataFrame] = {}
    for child, column, parent, parent_column in REFERENCES:
        rows = tables[child].filter(F.col(column).isNotNull()).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("id").alias("row_id"), F.col(column).alias("missing_key"))
        known = children.get((parent, parent_column))
        children[parent, parent_column] = rows if known is None else known.unionByName(rows)
    parts = []
    for (parent, column), rows in children.items():
        keys = tables[parent].select(F.col(column).alias("missing_key")).filter("missing_key IS NOT NULL")
        parts.append(rows.join(broadcast_if_small(keys) if parent == "campaigns" else keys,
                               "missing_key", "left_anti"))
    return parts[0].unionByName(parts[1]).select("table_name", "column_name", "row_id", "missing_key")


def row_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that break a rule by their own values: table, rule, row id, detail."""
    not_null = check_not_null(tables).select(
        "table_name", F.lit("not_null").alias("rule"), "row_id", F.col("column_name").alias("detail"))
    domain = check_domains(tables["scores"]).select(
        F.lit("scores").alias("table_name"), F.lit("domain").alias("rule"), "row_id",
        F.concat_ws("=", "rule", "value").alias("detail"))
    size = check_sizes(tables).select(
        "table_name", F.lit("size").alias("rule"), "row_id", F.col("column_name").alias("detail"))
    return not_null.unionByName(domain).unionByName(size)


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every offending row of every rule in one shape: table, rule, row id, detail."""
    dup = duplicate_keys(tables).select(
        "table_name", F.lit("duplicate_key").alias("rule"), F.lit(None).cast("bigint").alias("row_id"),
        F.concat_ws("=", "key_name", "key_value").alias("detail"))
    orphan = orphan_rows(tables).select(
        "table_name", F.lit("orphan").alias("rule"), "row_id",
        F.concat_ws("=", "column_name", "missing_key").alias("detail"))
    return row_violations(tables).unionByName(dup).unionByName(orphan)


def summarize(violation_rows: DataFrame) -> DataFrame:
    """Violations per (table, rule); only rules with at least one."""
    return violation_rows.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


# --- quarantine ----------------------------------------------------------------

# The order in which a row is tested; it is quarantined for the first rule it breaks.
RULE_ORDER = ("not_null", "domain", "size", "duplicate_key", "orphan")


def first_broken_rule(found: DataFrame) -> DataFrame:
    """(table_name, row_id, rule) with the first rule that each row breaks."""
    order = F.array_position(F.array(*[F.lit(r) for r in RULE_ORDER]), F.col("rule"))
    return found.groupBy("table_name", "row_id").agg(F.min_by("rule", order).alias("rule"))


def marked_rows(marks: DataFrame, table: str) -> DataFrame:
    """(id, rule) of the marked rows of one table."""
    return marks.filter(F.col("table_name") == table).select(F.col("row_id").alias("id"), "rule")


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows to drop so that keys are unique and references hold, as (table_name, row_id, rule).

    Of equal keys the row with the smallest id stays. It is found by an aggregate
    and an anti-join on the id, so a key repeated in a third of a table does not
    gather its rows. The repeats share their key with a row that stays, so orphans
    can be judged on ``tables`` as they are.
    """
    found = orphan_rows(tables).select("table_name", "row_id", F.lit("orphan").alias("rule"))
    for table, cols in UNIQUE_KEYS:
        if cols == ("id",):
            continue
        keyed = tables[table].dropna(subset=list(cols)).select("id", *cols)
        first = keyed.groupBy(*cols).agg(F.min("id").alias("id")).select("id")
        found = found.unionByName(keyed.join(first, "id", "left_anti").select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("duplicate_key").alias("rule")))
    return found


# --- deletions ----------------------------------------------------------------

def enrolment_counts(campaign_leads: DataFrame) -> DataFrame:
    """Referring enrolments per lead key and per campaign key, as (kind, key, enrolments)."""
    leads = (campaign_leads.filter(F.col("lead_id").isNotNull())
             .groupBy(F.col("lead_id").alias("key")).agg(F.count(F.lit(1)).alias("enrolments"))
             .select(F.lit("lead").alias("kind"), "key", "enrolments"))
    campaigns = (campaign_leads.filter(F.col("campaign_id").isNotNull())
                 .groupBy(F.col("campaign_id").alias("key")).agg(F.count(F.lit(1)).alias("enrolments"))
                 .select(F.lit("campaign").alias("kind"), "key", "enrolments"))
    return leads.unionByName(campaigns)


def blocked_deletes(requests: DataFrame, campaign_leads: DataFrame) -> DataFrame:
    """Requested (kind, key) deletions that enrolments refer to, with their count.

    Enrolments are counted per key first (map-side combined, so a campaign
    holding a third of all enrolments is no hot spot), then matched with the
    distinct requests. Any row means the whole request must be refused.
    """
    wanted = requests.select("kind", "key").distinct()
    return enrolment_counts(campaign_leads).join(wanted, ["kind", "key"], "inner") \
        .select("kind", "key", "enrolments")


def erase_rows(table: DataFrame, erase_ids: DataFrame, path: str, key: str = "lead_id") -> tuple[int, int]:
    """Write ``table`` without the rows whose ``key`` is in ``erase_ids``; rows
    with a NULL key stay. Returns (rows removed, rows left), counted while writing."""
    marks = broadcast_if_small(erase_ids.select(F.col(key).alias("_erase_key")).distinct()
                               .withColumn("_erase", F.lit(True)))
    keyed = table.filter(F.col(key).isNotNull())
    # Rows without a key skip the join: they would all meet in one task.
    flagged = (keyed.join(marks, keyed[key] == marks["_erase_key"], "left").drop("_erase_key")
               .withColumn("_erase", F.coalesce("_erase", F.lit(False)))
               .unionByName(table.filter(F.col(key).isNull()).withColumn("_erase", F.lit(False))))
    counts = Observation(f"erase_{abs(hash(path))}")
    flagged = flagged.observe(counts, F.count_if("_erase").alias("removed"),
                              F.count_if(~F.col("_erase")).alias("left"))
    flagged.filter(~F.col("_erase")).drop("_erase").write.mode("overwrite").parquet(path)
    got = counts.get
    return int(got["removed"]), int(got["left"])
