"""Global positions (1..n) over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned and sorted by the order keys,
checkpointed (so later passes see exactly the same partitions), counted per
partition, and each row's position is its partition's offset plus its index
inside the partition. Only the per-partition counts, one row per partition,
are combined in a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.session import checkpoint_root


def sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` globally sorted by ``order`` and checkpointed to shared storage."""
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def with_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Add ``position``: 1 for the first row in ``order``, n for the last.

    The order must be total (ties broken down to a unique key) for positions
    to be reproducible.
    """
    ordered = sorted_checkpoint(df, order)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_offset"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(position, (F.col("_offset") + local_index + 1).cast("int"))
            .drop("_pid", "_mid", "_offset"))
