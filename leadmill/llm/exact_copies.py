"""Exact duplicate documents, found through an extendible-hash index.

The index is a directory of buckets over the leading bits of a 64-bit text
hash. A bucket that would hold more than ``capacity`` distinct hashes is split
in two by one more bit, and the directory doubles when its deepest bucket
splits. Each bucket is one key range, owned by whichever tasks hold its keys:
they chain the texts of one hash and compare their bytes. The finished index
is a Parquet table in shared storage with one row per distinct text.

Copies are combined before any shuffle, so a text that makes up a third of
the corpus costs one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.session import work_dir

# The directory never has more than 2**16 slots: small enough to keep on the
# driver and to broadcast whatever the size of the corpus.
MAX_DEPTH = 16


def split_buckets(slot_sizes: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """Bucket number of every directory slot.

    ``slot_sizes`` counts the hashes under each ``max_depth``-bit prefix.
    Buckets are numbered in key order, so each one is a contiguous key range.
    """
    slots = [0] * (1 << max_depth)
    for slot, size in slot_sizes.items():
        slots[slot] = size
    before = [0]
    for size in slots:
        before.append(before[-1] + size)
    starts, pending = [], [(0, len(slots))]
    while pending:
        start, end = pending.pop()
        if before[end] - before[start] > capacity and end - start > 1:
            middle = (start + end) // 2
            pending += [(middle, end), (start, middle)]
        else:
            starts.append((start, end))
    return [bucket for bucket, (start, end) in enumerate(starts) for _ in range(start, end)]


def _hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("hash"))


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = 1_000_000) -> DataFrame:
    """Write the index of all texts to ``path`` and return it.

    One row per distinct text: ``bucket``, ``hash``, ``text_sha256``,
    ``keep_id`` (largest id among the copies) and ``group_size``. Null texts
    count as empty; an empty table gives an empty index.
    """
    spark = docs.sparkSession
    rows = _hashed(docs, id_col, text_col)
    slot = F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int")
    sizes = rows.select("hash").distinct().groupBy(slot.alias("slot")).count().collect()
    buckets = split_buckets({r["slot"]: r["count"] for r in sizes}, capacity)
    directory = spark.createDataFrame(list(enumerate(buckets)), "slot int, bucket int")
    # Grouping by the text itself is the byte comparison of a hash's chain.
    chains = (rows.groupBy("hash", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size", slot.alias("slot")))
    (chains.join(F.broadcast(directory), "slot").drop("slot")
     .repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      capacity: int = 1_000_000) -> DataFrame:
    """For every document, the copy that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Texts are equal when their bytes are; null equals empty. Of equal texts
    the row with the largest id stays. Rows that repeat an id with the same
    text are all counted and share their flag; a null id stays only if every
    copy has a null id. Other columns of ``docs`` are not read.
    """
    index = build_index(docs, f"{work_dir(docs.sparkSession, 'exact-copies')}/index", id_col, text_col, capacity)
    members = _hashed(docs, id_col, text_col).select(
        "doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return (members.join(index.drop("bucket"), ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have an equal text under a larger id."""
    dropped = find_exact_copies(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
