"""Replay-safe keys and surrogate row ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uuid_key(namespace: str, natural_key: Column) -> Column:
    """A lower-case 8-4-4-4-12 hexadecimal key derived from a natural key.

    The same natural key gives the same key in every run, on any cluster and
    partitioning, so a replayed submission reproduces its lead key. The
    namespace keeps lead and campaign keys apart. Different inputs collide
    only with the probability of an MD5 collision.
    """
    digest = F.md5(F.concat(F.lit(namespace + ":"), natural_key.cast("string")))
    return F.when(natural_key.isNotNull(), F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
        F.substring(digest, 13, 4), F.substring(digest, 17, 4),
        F.substring(digest, 21, 12)))


def lead_key(submission_id: Column) -> Column:
    """Key of the lead stored for a submission; the email plays no part."""
    return uuid_key("lead", submission_id)


def max_id(*tables: DataFrame | None, id_col: str = "id") -> int:
    """Largest surrogate id over the given tables, 0 when all are empty or absent.

    Each table is aggregated on its own, so with Parquet aggregate pushdown
    (``spark.sql.parquet.aggregatePushdown``) the maximum of a stored table is
    read from file footers instead of scanning the column.
    """
    best = 0
    for table in tables:
        if table is None:
            continue
        value = table.agg(F.max(id_col)).head()[0]
        best = max(best, int(value or 0))
    return best


def with_row_ids(rows: DataFrame, start_after: int, id_col: str = "id") -> DataFrame:
    """Give each row a distinct id above ``start_after``, without a shuffle.

    ``monotonically_increasing_id`` is unique across partitions (partition
    index in the upper bits), so ids have gaps but never collide; it is
    computed once, when the rows are written.
    """
    return rows.withColumn(id_col, F.monotonically_increasing_id() + F.lit(start_after + 1))
