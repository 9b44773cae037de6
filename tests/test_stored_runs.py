"""Jobs read what other jobs have stored, and new rows reach exports and reports."""

from __future__ import annotations

import datetime as dt
import glob
from itertools import groupby

from pyspark.sql import functions as F

from leadmill.operators import campaigns as K
from leadmill.plans import export, outreach, qualification, qualify_job, reporting
from leadmill.session import session_settings, work_dir
from leadmill.sources.schemas import TABLES
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables


def test_contacts_and_statistics_include_qualified_leads(spark, small_dir):
    out = work_dir(spark, "test-intake")
    contacts = {r["EMAIL"]: r for r in export.intake_to_contacts(spark, small_dir, out).collect()}
    before = {r["EMAIL"] for r in export.dedupe_contacts(spark, small_dir).collect()}
    stored = spark.read.parquet(f"{out}/qualified").filter("tier IN ('A', 'B')")
    added = {r["e"] for r in stored.select(F.lower("email").alias("e")).collect()}
    assert added and before | added == set(contacts)
    leads = spark.read.parquet(f"{out}/leads").count()
    total = reporting.lead_stats(spark, small_dir).head()["total"]
    assert reporting.lead_stats(spark, small_dir, out).head()["total"] == total + leads


def test_new_enrolments_get_ids_and_become_due(spark, small_dir):
    out = work_dir(spark, "test-enrol")
    new = outreach.enrol_leads(spark, small_dir, out).count()
    t = Tables(spark, small_dir, out)
    ids = t.campaign_leads.select("id")
    assert new > 0 and ids.filter("id IS NULL").count() == 0
    assert ids.distinct().count() == Tables(spark, small_dir).campaign_leads.select("id").distinct().count() + new
    due = outreach.due_touches(spark, small_dir)
    assert outreach.due_touches(spark, small_dir, runs_dir=out).count() > due.count()


def test_backfill_twice_adds_nothing(spark, small_dir):
    out = work_dir(spark, "test-backfill")
    first = export.backfill_validations(spark, small_dir, out)
    verified = {r["lead_id"] for r in Tables(spark, small_dir).validations.select("lead_id").collect()}
    rows = first.collect()
    assert rows and not verified & {r["lead_id"] for r in rows}
    assert len({r["lead_id"] for r in rows}) == len({r["id"] for r in rows}) == len(rows)
    assert export.backfill_validations(spark, small_dir, out, "backfill-1").count() == 0


def test_one_stage_leaves_nothing_cached(spark, small_dir):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    qualification.attach_score(spark, small_dir).count()
    qualification.company_pipeline(spark, small_dir).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached


def test_touches_are_numbered_by_time(spark, mid_dir):
    history = outreach.campaign_touch_history(spark, mid_dir)
    last = history.groupBy(*K.PAIR).agg(F.max("touch").alias("n"), F.max("sent_at").alias("at"))
    folded = outreach.apply_campaign_events(spark, mid_dir).filter("last_sent_at IS NOT NULL")
    assert {tuple(r) for r in last.collect()} == {
        tuple(r) for r in folded.select(*K.PAIR, "touch_number", "last_sent_at").collect()}


def test_replies_count_the_score_known_at_first_contact(spark):
    day = dt.datetime(2025, 3, 1)
    later = dt.datetime(2025, 4, 1)
    members = spark.createDataFrame([("c", "x"), ("c", "y"), ("c", None)], "campaign_id string, lead_id string")
    events = spark.createDataFrame(
        [(1, day, "c", "x", "Sent", None), (1, day, "c", "x", "Sent", None), (2, later, "c", "x", "replied", None),
         (3, day, "c", "y", "sent", None), (4, day, "c", "z", "sent", None)],
        "event_id bigint, ts timestamp_ntz, campaign_id string, lead_id string, kind string, bounce_reason string")
    scores = spark.createDataFrame(
        [(1, "x", day, "m", "B"), (2, "x", later, "m", "A"), (3, "y", later, "m", "A")],
        "id bigint, lead_id string, scored_at timestamp_ntz, model_used string, tier string")
    got = {tuple(r) for r in K.replies_by_score(members, events, scores).collect()}
    assert got == {("m", "B", 1, 1, 1.0), (None, None, 1, 0, 0.0)}


def test_messages_are_filled_or_say_what_is_missing(spark):
    due = spark.createDataFrame([("c", "x", 2), ("c", "y", 1), ("c", "z", 1)],
                                "campaign_id string, lead_id string, next_touch int")
    # Made-up people.
    leads = spark.createDataFrame(
        [(1, "x", "Ann {A}", "Ann", "A", " Ann@Example.com ", "Co %s", "CEO", None),
         (2, "x", "Old", "Old", "O", "old@example.com", "Old", "CEO", None),
         (3, "y", "Bo", "Bo", "B", "none", "  ", "CTO", None)],
        "id bigint, lead_id string, " + ", ".join(f"{c} string" for c in K.LEAD_VALUES))
    scores = spark.createDataFrame([(1, "x", None, "Hi.")],
                                   "id bigint, lead_id string, scored_at timestamp_ntz, personalization_hook string")
    text = "{full_name} at {company}: {{{next_touch}}}"
    got = {r["lead_id"]: (r["EMAIL"], r["message"], r["missing"])
           for r in K.touch_messages(due, leads, scores, text).collect()}
    assert got == {"x": ("ann@example.com", "Ann {A} at Co %s: {2}", []),
                   "y": ("none", None, ["email", "company"]),
                   "z": (None, None, ["email", "full_name", "company"])}


def test_tier_lists_are_exported_apart(spark, small_dir):
    root = work_dir(spark, "test-tiers")
    rows = export.export_by_tier(spark, small_dir, (("A",), ("A", "B"), ("none",)), root=root).collect()
    lists = {name: {r["EMAIL"] for r in rows if r["tier_list"] == name} for name in ("A", "A+B", "none")}
    assert lists["A"] and lists["A"] < lists["A+B"] and not lists["none"]
    header = spark.read.text(f"{root}/export_date=20250710/tier_list=none").collect()
    assert [r["value"] for r in header] == ["EMAIL;PRENOM;NOM"]


def test_stream_sized_batches_decode_only_their_own_answers(spark, small_dir):
    t = Tables(spark, small_dir)
    results = []
    for own in (False, True):
        store = qualify_job.Store(spark, work_dir(spark, "test-own-answers"))
        qualify_job.qualify_batch(spark, t.submissions, t, store, qualify_job.RunSettings(), own_answers=own)
        results.append({tuple(r) for r in store.read("outcomes").collect()})
    assert results[0] == results[1]


def test_leads_of_a_company_are_stored_side_by_side(spark, tmp_path):
    """Made-up leads, two for each company. Research too large to broadcast must not be shuffled again after its join."""
    rows = spark.range(400).select(F.col("id").alias("n"), F.concat(F.lit("Made-up "), F.col("id") % 200).alias("company"),
                                   F.format_string("p%s@made-up.example", "id").alias("email"))
    made = {
        "submissions": rows.select(F.col("n").alias("submission_id"), F.to_json(F.struct(
            F.lit("P").alias("full_name"), "email", "company", F.lit("R").alias("role"))).alias("payload")),
        "verifier_responses": rows.select(F.col("n").alias("response_id"), "email", F.lit('{"data":{"score":90}}').alias("body")),
        "enrichment_responses": rows.filter("n < 200").select(F.col("n").alias("response_id"), "company", F.lit("{}").alias("body")),
        "scoring_responses": rows.select(F.col("n").alias("response_id"), F.col("n").alias("submission_id"), F.lit("{}").alias("body")),
    }
    for name, df in made.items():
        df.select(*[(F.col(f.name) if f.name in df.columns else F.lit("2025-01-01" if "_at" in f.name else None)).cast(f.dataType).alias(f.name)
                    for f in TABLES[name]]).write.parquet(f"{tmp_path}/{name}.parquet")
    store = Store(spark, f"{tmp_path}/out")
    with session_settings(spark, {"leadmill.broadcast.maxBytes": 0, "spark.sql.adaptive.autoBroadcastJoinThreshold": -1}):
        qualify_job.qualify_batch(spark, Tables(spark, str(tmp_path)).submissions, Tables(spark, str(tmp_path)), store, qualify_job.RunSettings())
    files = glob.glob(f"{tmp_path}/out/qualified/*/*/*.parquet")
    companies = [company for f in files for company, _ in groupby(r["company"] for r in spark.read.parquet(f).collect())]
    assert len(companies) == len(set(companies)) == 200
