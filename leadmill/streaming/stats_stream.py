"""Live lead statistics while stored leads and scores arrive as streams.

The statistics count leads joined to scores: a lead_id contributes
``lead_rows * max(1, score_rows)`` joined rows, ``lead_rows * tier_a`` tier A
rows, and so on. That is not additive over raw rows, so a streaming aggregate
keeps the parts of every lead_id (lead rows, score rows, tier A and B counts,
score sum and count; a score may arrive before or after its lead). Each
micro-batch gives, for the lead_ids it touches, their parts so far and the parts
that it added itself; the difference is what was there before. The change of all
contributions is added to the running totals of the previous batch and written
under the batch's own id, so a replayed batch overwrites its own totals. Work per
batch grows with the lead_ids it touches, not with all lead_ids seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadmill.functions.numbers import rounded_mean
from leadmill.sources.schemas import LEADS, SCORES

STATS_COLUMNS = ["total", "tier_a", "tier_b", "avg_score"]
PARTS = ["_leads", "_rows", "_a", "_b", "_sum", "_scored"]
DELTAS = ["d_total", "d_tier_a", "d_tier_b", "d_sum", "d_scored"]
TOTALS_SCHEMA = ", ".join(f"{d} long" for d in DELTAS)


def tagged_rows(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Both streams as one: per row, its additive parts for its lead_id."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    lead_rows = leads.select("lead_id", one.alias("_leads"), zero.alias("_rows"), zero.alias("_a"),
                             zero.alias("_b"), zero.alias("_sum"), zero.alias("_scored"))
    score_rows = scores.filter(F.col("lead_id").isNotNull()).select(
        "lead_id", zero.alias("_leads"), one.alias("_rows"),
        F.coalesce((F.col("tier") == "A").cast("bigint"), zero).alias("_a"),
        F.coalesce((F.col("tier") == "B").cast("bigint"), zero).alias("_b"),
        F.coalesce(F.col("score").cast("bigint"), zero).alias("_sum"),
        F.col("score").isNotNull().cast("bigint").alias("_scored"))
    return lead_rows.unionByName(score_rows)


def touched_leads(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Per micro-batch, the parts so far of each lead_id it touched, and the rows that it added.

    The parts of the added rows are in columns of their own, named ``new`` and the part.
    """
    rows = tagged_rows(leads, scores)
    zero = F.lit(0).cast("bigint")
    so_far = rows.groupBy("lead_id").agg(*[F.sum(p).alias(p) for p in PARTS])
    return so_far.select("lead_id", *PARTS, *[zero.alias(f"new{p}") for p in PARTS]).unionByName(
        rows.select("lead_id", *[zero.alias(p) for p in PARTS], *[F.col(p).alias(f"new{p}") for p in PARTS]))


def _contribution(leads: Column, rows: Column, a: Column, b: Column, total: Column, scored: Column) -> list[Column]:
    return [leads * F.greatest(rows, F.lit(1)), leads * a, leads * b, leads * total, leads * scored]


def contribution_changes(touched: DataFrame) -> DataFrame:
    """One row per lead_id of a micro-batch of ``touched_leads``: how its contribution changes."""
    parts = touched.groupBy("lead_id").agg(*[F.sum(c).alias(c) for p in PARTS for c in (p, f"new{p}")])
    after = _contribution(*[F.col(p) for p in PARTS])
    before = _contribution(*[F.col(p) - F.col(f"new{p}") for p in PARTS])
    return parts.select("lead_id", *[(a - b).alias(d) for d, a, b in zip(DELTAS, after, before)])


def _totals_path(out_dir: str) -> str:
    return f"{out_dir}/totals"


def _batch_path(out_dir: str, batch_id: int) -> str:
    return f"{_totals_path(out_dir)}/batch={batch_id}"


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def _totals(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = _totals_path(out_dir)
    if not _exists(spark, path):
        return None
    return spark.read.schema(f"{TOTALS_SCHEMA}, batch long").parquet(path)


def start_stats_stream(spark: SparkSession, leads_dir: str, scores_dir: str, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the statistics stream; ``read_stats`` returns the current row."""
    leads = (spark.readStream.schema(LEADS).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(leads_dir))
    scores = (spark.readStream.schema(SCORES).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(scores_dir))

    def run(touched: DataFrame, batch_id: int) -> None:
        running = contribution_changes(touched).select(*DELTAS)
        if batch_id > 0:  # batches are numbered without gaps
            running = running.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(_batch_path(out_dir, batch_id - 1)))
        totals = running.agg(*[F.coalesce(F.sum(d), F.lit(0)).cast("bigint").alias(d) for d in DELTAS])
        totals.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (touched_leads(leads, scores).writeStream.outputMode("update")
              .foreachBatch(run).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current statistics row: the totals of the latest committed batch."""
    totals = _totals(spark, out_dir)
    if totals is None:
        return spark.createDataFrame([(0, 0, 0, None)], "total long, tier_a long, tier_b long, avg_score double")
    latest = totals.agg(*[F.max_by(d, "batch").alias(d) for d in DELTAS])
    return latest.select(F.col("d_total").alias("total"), F.col("d_tier_a").alias("tier_a"),
                         F.col("d_tier_b").alias("tier_b"),
                         rounded_mean(F.col("d_sum"), F.col("d_scored")).alias("avg_score"))
