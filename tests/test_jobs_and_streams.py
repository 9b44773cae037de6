"""Batch runs, incremental runs and streams: same results, no duplicates on
rerun or restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from leadmill.functions.timestamps import ntz
from leadmill.operators.ordering import with_positions
from leadmill.plans.export import export_contacts as export_from_folder
from leadmill.plans.qualification import qualification
from leadmill.plans.qualify_job import RunSettings, qualify_batch, qualify_new_submissions, run_batch
from leadmill.plans.reporting import lead_stats
from leadmill.session import session_settings, work_dir
from leadmill.sources.schemas import LEADS, OUTCOMES, SCORES
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables
from leadmill.operators import contacts as C
from leadmill.streaming import qualify_stream, stats_stream

COLS = ["submission_id", "status", "reason", "lead_id", "score", "tier", "scoring_failed", "stored"]


def _rows(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.collect())


def _local(path):
    return path.replace("file:", "", 1)


def _land(spark, df, dest, chunks, first=0, count=None):
    """Copy a table into ``dest`` as ordered chunk files (arrival order)."""
    staged = dest + "-staged"
    if not os.path.isdir(_local(staged)):
        positioned = with_positions(df.withColumn("_row", F.monotonically_increasing_id()),
                                    [F.col("_row").asc()], "_pos")
        n = positioned.count()
        (positioned.withColumn("_chunk", F.floor((F.col("_pos") - 1) * chunks / F.lit(n)))
         .drop("_pos", "_row").write.partitionBy("_chunk").parquet(staged))
    os.makedirs(_local(dest), exist_ok=True)
    for k in range(first, chunks if count is None else first + count):
        for i, part in enumerate(sorted(glob.glob(f"{_local(staged)}/_chunk={k}/*.parquet"))):
            shutil.copyfile(part, f"{_local(dest)}/chunk-{k:03d}-{i:03d}.parquet")


def test_rerunning_a_run_adds_no_rows(spark, small_dir):
    out = work_dir(spark, "test-rerun")
    first = run_batch(spark, small_dir, out)
    counts = {t: first.table(t).count() for t in ("leads", "scores", "validations", "enrichments")}
    second = run_batch(spark, small_dir, out)
    assert {t: second.table(t).count() for t in counts} == counts
    assert second.outcomes().count() == Tables(spark, small_dir).submissions \
        .select("submission_id").distinct().count()
    ids = second.table("leads").select("id")
    assert ids.distinct().count() == ids.count()
    assert ids.agg(F.min("id")).head()[0] > Tables(spark, small_dir).leads.agg(F.max("id")).head()[0]


def test_stored_tables_feed_a_non_empty_export(spark, small_dir):
    run = run_batch(spark, small_dir, work_dir(spark, "test-export-after-run"))
    stored = run.qualified().filter(F.col("tier").isin("A", "B")).count()
    contacts = C.export_contacts(run.table("leads"), run.table("scores"), run.table("validations"))
    assert stored == 0 or contacts.count() > 0


def test_incremental_run_equals_full_run(spark, small_dir):
    t = Tables(spark, small_dir)
    store = Store(spark, work_dir(spark, "test-incremental"))
    cutoff = ntz(dt.datetime(2025, 4, 1))
    qualify_batch(spark, t.submissions.filter(F.col("received_at") < cutoff), t, store,
                  RunSettings(run_id="a"), base=t)
    qualify_new_submissions(spark, t.submissions, t, store, RunSettings(run_id="b"), base=t)
    merged = store.read("outcomes", OUTCOMES)
    assert merged.count() == merged.select("submission_id").distinct().count()
    assert _rows(merged) == _rows(qualification(spark, small_dir).outcomes)


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir):
    t = Tables(spark, small_dir)
    root = work_dir(spark, "test-stream")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    _land(spark, t.submissions, landing, 4, 0, 2)
    qualify_stream.start_qualify_stream(spark, landing, t, out, ckpt).awaitTermination()
    commits = sorted(glob.glob(f"{_local(ckpt)}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    for made in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(made):
            os.remove(made)
    _land(spark, t.submissions, landing, 4, 2, 2)
    qualify_stream.start_qualify_stream(spark, landing, t, out, ckpt).awaitTermination()
    streamed = qualify_stream.stream_outcomes(spark, out)
    assert streamed.count() == streamed.select("submission_id").distinct().count()
    assert _rows(streamed) == _rows(qualification(spark, small_dir).outcomes)
    dead = qualify_stream.stream_dead_letters(spark, out)
    invalid = qualification(spark, small_dir).invalid
    assert sorted(r["submission_id"] for r in dead.collect()) == \
        sorted(r["submission_id"] for r in invalid.collect())


def test_stats_stream_equals_batch(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = work_dir(spark, "test-stats-stream")
    _land(spark, t.leads, f"{root}/leads", 3)
    _land(spark, t.scores, f"{root}/scores", 3)
    stats_stream.start_stats_stream(spark, f"{root}/leads", f"{root}/scores", f"{root}/out",
                                    f"{root}/ckpt").awaitTermination()
    got = [tuple(r) for r in stats_stream.read_stats(spark, f"{root}/out").collect()]
    assert got == [tuple(r) for r in lead_stats(spark, odd_dir).collect()]


def test_export_of_folder_is_deduplicated(spark, mid_dir):
    rows = export_from_folder(spark, mid_dir)
    assert rows.count() == rows.select("EMAIL").distinct().count()


def test_campaign_event_stream_equals_batch(spark, odd_dir):
    from leadmill.operators.campaigns import apply_campaign_events
    from leadmill.streaming import campaign_stream
    t = Tables(spark, odd_dir)
    root = work_dir(spark, "test-event-stream")
    _land(spark, t.campaign_events, f"{root}/events", 4)
    campaign_stream.start_campaign_event_stream(spark, f"{root}/events", t.campaign_leads,
                                                f"{root}/out", f"{root}/ckpt").awaitTermination()
    streamed = campaign_stream.read_members(spark, f"{root}/out", t.campaign_leads)
    batch = apply_campaign_events(t.campaign_leads, t.campaign_events)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())


def test_stats_stream_follows_late_leads_and_scores_without_python(spark, tmp_path):
    """Made-up rows: a score before its lead, a second score, and a second row of the same lead."""
    files = {"leads": [["b"], ["a"], ["a"]], "scores": [[("a", 80, "A")], [("a", 50, "B")], [("b", 20, "C"), ("x", 90, "A")]]}
    for table, schema in (("leads", LEADS), ("scores", SCORES)):
        for k, rows in enumerate(files[table]):
            values = [dict(zip(("lead_id", "score", "tier"), r if isinstance(r, tuple) else (r,))) for r in rows]
            df = spark.createDataFrame(values, "lead_id string" + (", score long, tier string" if table == "scores" else ""))
            df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
    query = stats_stream.start_stats_stream(spark, f"{tmp_path}/leads", f"{tmp_path}/scores", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    query.awaitTermination()
    assert [tuple(r) for r in stats_stream.read_stats(spark, f"{tmp_path}/out").collect()] == [(5, 2, 2, 56.0)]
    assert "Pandas" not in query._jsq.explainInternal(False)


def test_stream_batches_have_no_more_tasks_than_the_cores_need(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    t.submissions.coalesce(1).write.parquet(f"{tmp_path}/landing")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 60}):
        qualify_stream.start_qualify_stream(spark, f"{tmp_path}/landing", t, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    assert len(glob.glob(f"{tmp_path}/ckpt/state/0/[0-9]*")) == 4 * spark.sparkContext.defaultParallelism
    assert _rows(qualify_stream.stream_outcomes(spark, f"{tmp_path}/out")) == _rows(qualification(spark, small_dir).outcomes)
