"""Continuous qualification of lead submissions as files land.

Submissions are read from a folder of Parquet files with a declared schema
(file-stream source, checkpointed offsets). Each micro-batch is qualified
exactly as the batch job and written as its own run (``batch-<id>``): a batch
replayed after a failure overwrites its own output, so a restart never
duplicates leads.

Redelivered submissions are removed across batches by a state-store
de-duplication on ``submission_id``. It is exact whatever the lateness: the
state keeps every id seen.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadmill.plans.qualify_job import RunSettings, qualify_batch
from leadmill.session import session_settings
from leadmill.sources.schemas import DEAD_LETTERS, OUTCOMES, SUBMISSIONS
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables


def read_submission_stream(spark: SparkSession, source_dir: str,
                           max_files_per_trigger: int = 1) -> DataFrame:
    """Submissions landing in ``source_dir``, each submission_id once."""
    stream = (spark.readStream.schema(SUBMISSIONS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    return stream.dropDuplicates(["submission_id"])


def batch_partitions(spark: SparkSession) -> int:
    """Four tasks for each core, or the session's shuffle partitions where these are fewer."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def start_qualify_stream(spark: SparkSession, source_dir: str, responses: Tables, out_dir: str,
                         checkpoint_dir: str, settings: RunSettings | None = None,
                         max_files_per_trigger: int = 1,
                         available_now: bool = True, processing_time: str | None = None,
                         base: Tables | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start the qualification stream; outcomes, wide rows, dead letters and
    the four stored tables go to ``out_dir``, one run per micro-batch.

    Each batch reads the response tables anew, so it sees answers recorded since
    the last one, and decodes only the answers to its own requests. New ids
    exceed those of the stored tables in ``base``.

    ``partitions`` is the number of tasks that share a batch, four for each core by default. Every
    task of a batch writes state and output files of its own, however few rows it has. A
    checkpoint keeps the number that it began with.
    """
    settings = settings or RunSettings()
    store = Store(spark, out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        qualify_batch(spark, batch, responses, store,
                      replace(settings, run_id=f"batch-{batch_id:08d}"), base, own_answers=True)

    writer = (read_submission_stream(spark, source_dir, max_files_per_trigger)
              .writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "10 seconds")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions or batch_partitions(spark)}):
        return writer.start()  # the stream goes on with a copy of the settings


def stream_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every outcome the stream has committed, across batches."""
    return Store(spark, out_dir).read("outcomes", OUTCOMES).drop("run_id")


def stream_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every dead letter the stream has written: invalid submissions with their errors."""
    return Store(spark, out_dir).read("dead_letters", DEAD_LETTERS).drop("run_id")
