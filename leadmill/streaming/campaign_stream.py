"""Campaign delivery events applied continuously, days-late ones included.

Events are de-duplicated on ``event_id`` in the state store across batches
(exact, whatever the lateness), then folded per (campaign,
lead) into mergeable totals: send count, last send, first reply, any reply
or bounce and the latest bounce's reason. Arrival order and lateness do not
change the totals.

The aggregation runs in update mode: each micro-batch writes only the
(campaign, lead) totals it changed, as its own partition of a change log
(replays overwrite their partition). Reading takes the latest totals per
pair from the log and applies them to the static enrolments, so a batch's
work grows with the pairs it touches, not with all pairs seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadmill.operators.campaigns import apply_events, event_totals
from leadmill.sources.schemas import CAMPAIGN_EVENTS


def start_campaign_event_stream(spark: SparkSession, events_dir: str, campaign_leads: DataFrame,
                                out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``out_dir/members`` holds every enrolment's folded state."""
    events = (spark.readStream.schema(CAMPAIGN_EVENTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(events_dir))
    events = events.dropDuplicates(["event_id"])

    def run(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{out_dir}/totals_log"))

    writer = (event_totals(events).writeStream.outputMode("update").foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per (campaign, lead): the last logged change of each pair.

    A grouped ``max_by`` over the log combines map-side.
    """
    log = spark.read.parquet(f"{out_dir}/totals_log")
    others = [c for c in log.columns if c not in ("campaign_id", "lead_id", "batch")]
    return (log.groupBy("campaign_id", "lead_id")
            .agg(F.max_by(F.struct(*others), F.col("batch")).alias("_t"))
            .select("campaign_id", "lead_id", "_t.*"))


def read_members(spark: SparkSession, out_dir: str, campaign_leads: DataFrame) -> DataFrame:
    """Every enrolment with its folded state from the logged totals."""
    return apply_events(campaign_leads, latest_totals(spark, out_dir))
