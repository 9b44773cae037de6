"""The batch qualification job and the tables it writes.

``qualify_batch`` runs one batch (a run) end to end and writes, under an
output folder, one partition per run of each table:

* ``qualified``    - the wide row of every stored lead (lead, verification,
  research and score together: a batch is visible whole or not at all);
* ``outcomes``     - one outcome per distinct submission of the batch;
* ``dead_letters`` - invalid submissions with their errors;
* ``leads``, ``scores``, ``validations``, ``enrichments`` - projections of
  the wide rows with surrogate ids above every existing id.

All tables of a run appear at the same moment, once the last one is complete.
Rerunning a run replaces its rows, so it never adds any.
Research and scoring are only looked up for accepted (deliverable) leads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import storage
from leadmill.operators.qualify import (
    DEFAULT_MODEL_LABEL, DEFAULT_PROVIDER_LABEL, Qualification,
)
from leadmill.session import session_settings, work_dir
from leadmill.sources.schemas import DEAD_LETTERS, OUTCOMES, QUALIFIED
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables

# Fixed insert time of the registered runs, so reruns reproduce their rows.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)

# Stages kept for several results get as few tasks as their data needs, like all others.
KEPT_STAGES = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

STORED_TABLES = ("leads", "scores", "validations", "enrichments")


@dataclass
class RunSettings:
    run_id: str = "batch-0"
    as_of: dt.datetime = DEFAULT_AS_OF
    model_label: str = DEFAULT_MODEL_LABEL
    provider_label: str = DEFAULT_PROVIDER_LABEL
    threshold: int = 70
    reject_catch_all: bool = False


def qualify_batch(spark: SparkSession, submissions: DataFrame, responses: Tables, store: Store,
                  settings: RunSettings, base: Tables | None = None,
                  own_answers: bool = False, checked: DataFrame | None = None) -> Store:
    """Qualify one batch of submissions and write its run to ``store``.

    ``responses`` supplies the three recorded-response tables; ``base``
    (optional) holds already stored tables whose ids new rows must exceed.
    ``own_answers`` suits a batch far smaller than the response tables.
    ``checked`` passes the batch's payloads if they have already been checked.
    """
    q = Qualification(submissions, responses.verifier_responses, responses.enrichment_responses,
                      responses.scoring_responses, threshold=settings.threshold,
                      reject_catch_all=settings.reject_catch_all, model_label=settings.model_label,
                      persist=True, own_answers=own_answers, checked=checked)
    try:
        with session_settings(spark, KEPT_STAGES), store.run(settings.run_id) as run:
            run.write("qualified", q.wide)
            run.write("outcomes", q.outcomes)
            run.write("dead_letters", q.invalid.select("submission_id", "received_at", "payload", "errors"))
            taken = base.column_maxima(list(STORED_TABLES), "id") if base is not None else {}
            # One number per stored lead, used as id in each of the four tables.
            wide = run.numbered(run.read("qualified", QUALIFIED), max(taken.values(), default=0))
            projections = {
                "leads": storage.lead_rows(wide, settings.as_of),
                "scores": storage.score_rows(wide, settings.model_label, settings.as_of),
                "validations": storage.validation_rows(wide, settings.as_of),
                "enrichments": storage.enrichment_rows(wide, settings.provider_label, settings.as_of),
            }
            for table, rows in projections.items():
                run.write(table, storage.typed(rows, table))
    finally:
        q.release()
    return store


def qualify_new_submissions(spark: SparkSession, submissions: DataFrame, responses: Tables,
                            store: Store, settings: RunSettings,
                            base: Tables | None = None) -> Store:
    """Incremental run: qualify only submission ids with no stored outcome yet.

    An anti-join on ``submission_id`` against every earlier run's outcomes
    removes ids already qualified, redelivered copies included; the rest is
    qualified exactly as a full run and appended as a new run, leaving old
    runs untouched.
    """
    done = store.others("outcomes", settings.run_id, OUTCOMES).select("submission_id")
    fresh = submissions.join(done, "submission_id", "left_anti")
    return qualify_batch(spark, fresh, responses, store, settings, base)


@dataclass
class BatchRun:
    """A finished run: its store and settings, for reading the written tables."""
    store: Store
    settings: RunSettings

    def outcomes(self) -> DataFrame:
        return self.store.read_run("outcomes", self.settings.run_id, OUTCOMES).drop("run_id")

    def qualified(self) -> DataFrame:
        return self.store.read_run("qualified", self.settings.run_id, QUALIFIED).drop("run_id")

    def dead_letters(self) -> DataFrame:
        return self.store.read_run("dead_letters", self.settings.run_id, DEAD_LETTERS).drop("run_id")

    def table(self, name: str) -> DataFrame:
        return self.store.read_run(name, self.settings.run_id).drop("run_id")


def run_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              settings: RunSettings | None = None) -> BatchRun:
    """Run the batch job over a folder of tables into ``out_dir`` (a fresh
    folder under the shared checkpoint root when not given)."""
    settings = settings or RunSettings()
    out_dir = out_dir or work_dir(spark, "qualify")
    tables = Tables(spark, tables_dir)
    store = Store(spark, out_dir)
    qualify_batch(spark, tables.submissions, tables, store, settings, base=tables)
    return BatchRun(store, settings)


# --- registered queries -------------------------------------------------------

def qualify_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job; return the written outcome of every distinct submission."""
    return run_batch(spark, tables_dir).outcomes()


def store_qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job; return the written wide row of every stored lead."""
    return run_batch(spark, tables_dir).qualified().drop("raw_response")


def append_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job; return the leads rows it appended."""
    return run_batch(spark, tables_dir).table("leads").select(
        "id", "lead_id", "full_name", "email", "company", "role", "sector", "source",
        "raw_data", "created_at", "updated_at")


def append_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job; return the scores rows it appended."""
    return run_batch(spark, tables_dir).table("scores")


def append_validations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job; return the validations rows it appended."""
    return run_batch(spark, tables_dir).table("validations")


def append_enrichments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job; return the enrichments rows it appended."""
    return run_batch(spark, tables_dir).table("enrichments").select(
        "id", "lead_id", "provider", "company_desc", "raw_response", "enriched_at")
