"""Joining large tables to keyed lookups without blowing up on size or skew.

A lookup (one row per key: a decoded verifier answer per address, research
text per company, a campaign per id) is broadcast only after its size has
been measured: the lookup is persisted, one aggregate counts its rows and
bytes, and only a lookup under the bound is broadcast. A larger lookup is
joined with a shuffle; adaptive query execution then splits any partition a
hot key has made too large (``spark.sql.adaptive.skewJoin.enabled``), so one
company holding a third of the leads does not end up in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, BinaryType

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_MAX_BROADCAST_ROWS = 5_000_000
_CONF_KEY = "leadmill.broadcast.maxBytes"


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of a row: string lengths plus 8 per field."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(8)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Exact row count and approximate bytes of ``df`` (one aggregate job)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).head()
    return int(row["n"] or 0), int(row["b"] or 0)


def measure_lookup(lookup: DataFrame, max_bytes: int | None = None,
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   keep: list | None = None) -> tuple[DataFrame, bool]:
    """Persist ``lookup``, measure it, and tell whether it is small enough to broadcast.

    The lookup is persisted first so the measurement and the join share one
    computation; persisted frames are added to ``keep`` for later release.
    """
    spark = lookup.sparkSession
    if max_bytes is None:
        max_bytes = int(spark.conf.get(_CONF_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)))
    if not lookup.storageLevel.useMemory and not lookup.storageLevel.useDisk:
        lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
        if keep is not None:
            keep.append(lookup)
    rows, size = measured_size(lookup)
    return lookup, rows <= max_rows and size <= max_bytes


def measure_lookups(lookups: dict[str, DataFrame], max_bytes: int | None = None,
                    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                    keep: list | None = None) -> dict[str, tuple[DataFrame, bool]]:
    """:func:`measure_lookup` for several lookups at once, in a single job."""
    spark = next(iter(lookups.values())).sparkSession
    if max_bytes is None:
        max_bytes = int(spark.conf.get(_CONF_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)))
    kept = {}
    for name, lookup in lookups.items():
        if not lookup.storageLevel.useMemory and not lookup.storageLevel.useDisk:
            lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
            if keep is not None:
                keep.append(lookup)
        kept[name] = lookup
    parts = [df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n"),
                    F.sum(_row_bytes(df)).alias("b")) for name, df in kept.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    sizes = {r["name"]: (int(r["n"] or 0), int(r["b"] or 0)) for r in union.collect()}
    return {name: (df, sizes[name][0] <= max_rows and sizes[name][1] <= max_bytes)
            for name, df in kept.items()}


def broadcast_if_small(lookup: DataFrame, max_bytes: int | None = None,
                       max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       keep: list | None = None) -> DataFrame:
    """``broadcast(lookup)`` when its measured size is under the bound, else ``lookup``."""
    lookup, small = measure_lookup(lookup, max_bytes, max_rows, keep)
    return F.broadcast(lookup) if small else lookup


def skew_safe_join(big: DataFrame, lookup: DataFrame, key: str, salt_by: str,
                   how: str = "left", max_bytes: int | None = None,
                   hot_fraction: float = 0.01, salt_buckets: int = 32,
                   keep: list | None = None, small: bool | None = None,
                   keys: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to a lookup keyed by ``key`` without a hot key landing in one task.

    A lookup under the measured size bound is broadcast. Otherwise keys that
    hold more than ``hot_fraction`` of ``big``'s rows are salted: their big
    rows spread over ``salt_buckets`` buckets (by a hash of ``salt_by``) and
    their lookup rows are copied into every bucket, so each bucket is its own
    join partition. At most ``1 / hot_fraction`` keys can be hot. Other keys join
    with a plain shuffle. ``small`` passes a size decision already made by
    :func:`measure_lookups`; ``keys`` are rows cheaper than ``big`` to count
    keys in, such as a stored column.
    """
    if small is None:
        measured, small = measure_lookup(lookup, max_bytes, keep=keep)
    else:
        measured = lookup
    if small:
        return big.join(F.broadcast(measured), key, how)
    hot = hot_keys(big if keys is None else keys, key, hot_fraction)
    if not hot:
        return big.join(measured, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    salted_big = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(salt_by), F.lit(salt_buckets)))
                                .otherwise(F.lit(0)).cast("int"))
    buckets = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = measured.withColumn("_salt", F.explode(buckets))
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def hot_keys(rows: DataFrame, key: str, fraction: float) -> list:
    """Keys that hold more than ``fraction`` of ``rows``: fewer than ``1 / fraction`` of them."""
    threshold = max(1, int(rows.count() * fraction))
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[key] for r in counts.filter(F.col("_n") > threshold).collect()]
