"""Qualify submissions by calling the verifier, research and scoring services.

Each service is asked only for what the answers before it leave open: research
and scoring for deliverable addresses only. The answers are saved in the form of
the recorded-response tables, and the batch job then qualifies from them.

Calls cost money, so every task saves its answers as soon as it ends. A job that
was broken off, even without a chance to tidy up, goes on from there when it is
started again with the same output folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.fetch import RESPONSE_SCHEMA, Client, fetch_responses
from leadmill.operators.qualify import Qualification
from leadmill.plans.qualify_job import KEPT_STAGES, RunSettings, qualify_batch
from leadmill.session import session_settings, work_dir
from leadmill.sources.files import SharedFolder
from leadmill.sources.schemas import TABLES
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables

# Takes (request_key, request) rows and a timeout in seconds (None: no limit);
# returns the rows of ``fetch_responses``.
Service = Callable[[DataFrame, float | None], DataFrame]

DEFAULT_TIMEOUTS = {"verifier": 10.0, "research": 15.0, "scoring": None}

# The table and key column that hold a service's answers.
ANSWERS = {"verifier": ("verifier_responses", "email"), "research": ("enrichment_responses", "company"),
           "scoring": ("scoring_responses", "submission_id")}


# Finished tasks move their files to the output folder themselves, instead of
# leaving that to the end of the job.
SAVE_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def save_answers(spark: SparkSession, requests: DataFrame, service: Service, timeout: float | None,
                 path: str) -> DataFrame:
    """Call ``service`` for the ``requests`` without a saved answer under ``path``; return all answers.

    A failed call counts as answered. At most the calls of unfinished tasks are repeated after a
    stop, so a service with more ``partitions`` loses fewer of them.
    """
    if SharedFolder(spark, path).names():
        saved = spark.read.schema(RESPONSE_SCHEMA).parquet(path).select("request_key")
        requests = requests.join(saved, "request_key", "left_anti")
    service(requests, timeout).write.mode("append").options(**SAVE_PER_TASK).parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def remote_service(client_factory: Callable[[], Client], partitions: int | None = None,
                   min_interval: float = 0.0) -> Service:
    """A service reached through a client that each task builds for itself."""
    def ask(requests: DataFrame, timeout: float | None) -> DataFrame:
        return fetch_responses(requests, client_factory, "request_key", "request", partitions=partitions,
                               min_interval=min_interval, timeout=timeout)
    return ask


def qualify_live(spark: SparkSession, submissions: DataFrame, services: Mapping[str, Service],
                 out_dir: str | None = None, timeouts: Mapping[str, float | None] = DEFAULT_TIMEOUTS,
                 settings: RunSettings | None = None, base: Tables | None = None) -> DataFrame:
    """Call 'verifier', 'research' and 'scoring', then qualify from their answers.

    Writes the three response tables and the tables of the batch job under
    ``out_dir``; answers already saved there are used again. Returns one row per call: (service, request_key, body, failed). A
    failed call has no answer and never stops the others. Payloads are parsed
    once, for all services and the batch job.
    """
    out_dir = out_dir or work_dir(spark, "qualify-live")
    settings = settings or RunSettings()
    answers = Tables(spark, out_dir)
    known = {table: spark.createDataFrame([], TABLES[table]) for table, _ in ANSWERS.values()}
    calls = []
    intake = Qualification(submissions, **known, persist=True)

    def stages() -> Qualification:
        return Qualification(submissions, **known, threshold=settings.threshold,
                             reject_catch_all=settings.reject_catch_all, checked=intake.checked)

    def ask(service: str, requests: DataFrame) -> None:
        table, key = ANSWERS[service]
        rows = requests.select(F.col(key).cast("string").alias("request_key"), "request")
        done = save_answers(spark, rows, services[service], timeouts.get(service), f"{out_dir}/calls/{service}")
        done.filter("error IS NULL").select(
            F.monotonically_increasing_id().alias("response_id"),
            F.col("request_key").cast(TABLES[table][key].dataType).alias(key), "fetched_at", "body",
        ).write.mode("overwrite").parquet(f"{out_dir}/{table}.parquet")
        known[table] = answers[table]
        calls.append(done.select(F.lit(service).alias("service"), "request_key", "body",
                                 F.col("error").isNotNull().alias("failed")))

    try:
        with session_settings(spark, KEPT_STAGES):
            ask("verifier", stages().valid.select("email").distinct().withColumn("request", F.col("email")))
            ask("research", stages().enrichment_requests())
            ask("scoring", stages().scoring_requests().filter("request IS NOT NULL"))
            qualify_batch(spark, submissions, answers, Store(spark, out_dir), settings, base, checked=intake.checked)
    finally:
        intake.release()
    return reduce(DataFrame.unionByName, calls)
