"""Packing of tokenised documents into training sequences of fixed length.

The documents of each source form a queue, and every sequence takes tokens
from all queues in proportion to their sizes. What a queue is owed or has had
too much after one sequence is carried to the next (deficit round-robin).
Sources too small for two tokens in each sequence share one queue in random
order, which spreads the documents of each evenly over all sequences. The
amount a queue has been granted after n sequences has a closed form, so a
partition can cut its documents for any stretch of sequences by itself, and
the deficits carry over from partition to partition.

No token is dropped or padded: the last, incomplete sequence is dealt out to
sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from leadmill.llm.word_codes import tokenizer_file
from leadmill.session import work_dir

TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
MAX_BROADCAST_ROWS = 1_000_000  # of four numbers each


@lru_cache(maxsize=1)
def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """One tokenizer per Python worker. Names of special tokens are ordinary text."""
    ranks = {piece: rank for rank, piece in enumerate(read_ranks(rank_file))}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Mixture:
    """How much of each queue goes into each sequence.

    A queue too small for one token per sequence follows the largest queue.
    """

    def __init__(self, queue_tokens: list[int], length: int = SEQUENCE_TOKENS):
        self.length = length
        self.total = sum(queue_tokens)
        self.full = self.total // length
        largest = max(range(len(queue_tokens)), key=queue_tokens.__getitem__)
        sizes = list(queue_tokens)
        self.place = {}  # queue -> the queue it follows and the tokens ahead of it
        for queue, tokens in enumerate(queue_tokens):
            if queue != largest and tokens * length < self.total:
                self.place[queue] = largest, sizes[largest]
                sizes[largest] += tokens
                sizes[queue] = 0
        self.before = [0]
        for tokens in sizes:
            self.before.append(self.before[-1] + tokens)

    def boundary(self, queue: int, sequence: int) -> int:
        """Tokens of all queues before ``queue`` that lie in sequences before ``sequence``."""
        if sequence > self.full:
            return self.before[queue]
        return sequence * self.length * self.before[queue] // self.total

    def cuts(self, queue: int, start: int, tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces (start in document, length, sequence, offset) of a document
        that begins ``start`` tokens into its queue."""
        queue, ahead = self.place.get(queue, (queue, 0))
        start += ahead
        size = self.before[queue + 1] - self.before[queue]
        end, at = start + tokens, start
        sequence = min(max(start * self.total // (size * self.length) - 2, 0), self.full)
        granted = self.boundary(queue + 1, sequence) - self.boundary(queue, sequence)
        while at < end:
            first = self.boundary(queue, sequence)
            after = self.boundary(queue, sequence + 1)
            next_granted = self.boundary(queue + 1, sequence + 1) - after
            if next_granted > at:
                stop = min(end, next_granted)
                offset = after - first + at - granted
                if sequence < self.full:
                    yield at - start, stop - at, sequence, offset
                else:
                    yield from self._last(at - start, stop - at, offset)
                at = stop
            granted = next_granted
            sequence += 1

    def _last(self, start: int, tokens: int, offset: int) -> Iterator[tuple[int, int, int, int]]:
        """Deal the remaining tokens to sequences of 1024, 512, ... tokens."""
        rest = self.total - self.full * self.length
        begin, sequence = 0, self.full
        for size in (1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1):
            low, high = max(offset, begin), min(offset + tokens, begin + size)
            if low < high:
                yield start + low - offset, high - low, sequence, low - begin
            begin += size
            sequence += 1


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, to bound what is held per step."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]


def _queues(docs: DataFrame, length: int) -> tuple[dict[str | None, int], bool]:
    """Queue numbers of the sources that fill about two tokens or more of each sequence (at most
    ``length / 2`` sources), and whether there are smaller ones, which share queue 0."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    total, sources = sizes.agg(F.sum("size"), F.count(F.lit(1))).head()
    large = sizes.filter(F.col("size") * length >= (total or 0) * 2).orderBy("source").collect()
    return {r["source"]: i + 1 for i, r in enumerate(large)}, len(large) < sources


def _mix_small_sources(docs: DataFrame, own_queue: list[str | None]) -> DataFrame:
    """``docs`` with the documents of all sources but ``own_queue`` last, in random order."""
    has_own = F.coalesce(F.col("source").isin([s for s in own_queue if s is not None]), F.lit(None in own_queue))
    return docs.filter(has_own).unionByName(docs.filter(~has_own).orderBy(F.xxhash64("doc_id", "source")))


def pack_documents(docs: DataFrame, rank_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all documents into pieces and place each piece in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (int array), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each document ends with
    the id 1, so null and empty texts have one token. Documents without a
    source count as one more source. Repeated rows are packed each;
    an empty table gives no pieces. Token ids are written once to shared storage.
    """
    spark = docs.sparkSession
    if "source" not in docs.columns:
        docs = docs.withColumn("source", F.lit(None).cast("string"))
    docs = docs.select("doc_id", "text", "source")
    queue_of, small_sources = _queues(docs, length)
    if small_sources:
        docs = _mix_small_sources(docs, list(queue_of))

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, partition = load_tokenizer(rank_file), TaskContext.get().partitionId()
        begun = [0] * (len(queue_of) + 1)  # tokens of each queue so far in this partition
        for batch in small_batches(batches):
            rows = []
            for doc_id, text, source in zip(batch["doc_id"], batch["text"], batch["source"]):
                ids = np.array([*tokenizer.encode_ordinary(text or ""), END_OF_DOCUMENT], "<u4")
                queue = queue_of.get(source, 0)
                small = ids.max() < 1 << 16
                rows.append((doc_id, partition, queue, begun[queue], len(ids),
                             (ids.astype("<u2") if small else ids).tobytes()))
                begun[queue] += len(ids)
            yield pd.DataFrame(rows, columns=["doc_id", "part", "queue", "begin", "tokens", "ids"])

    path = f"{work_dir(spark, 'packing')}/tokens"
    (docs.mapInPandas(tokenize, "doc_id bigint, part int, queue int, begin bigint, tokens bigint, ids binary")
     .write.option("compression", "zstd").parquet(path))
    tokens = spark.read.parquet(path)

    sizes = tokens.groupBy("part", "queue").agg(F.sum("tokens").alias("size"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", "queue", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    per_queue = sizes.groupBy("queue").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("parts")).collect()
    totals = {r["queue"]: r["size"] for r in per_queue}
    if sum(r["parts"] for r in per_queue) <= MAX_BROADCAST_ROWS:
        bases = F.broadcast(bases)
    mixture = Mixture([totals.get(q, 0) for q in range(len(queue_of) + 1)], length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, queue, start, n, packed in zip(*(batch[c] for c in ("doc_id", "queue", "start", "tokens", "ids"))):
                ids = np.frombuffer(packed, f"<u{len(packed) // n}").astype("<i4")
                rows += [(doc_id, at, size, ids[at:at + size], n, sequence, offset)
                         for at, size, sequence, offset in mixture.cuts(queue, start, n)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (tokens.join(bases, ["part", "queue"])
            .select("doc_id", "queue", (F.col("base") + F.col("begin")).alias("start"), "tokens", "ids")
            .mapInPandas(cut, "doc_id bigint, start bigint, length bigint, ids array<int>, doc_tokens bigint, "
                              "sequence_id bigint, offset bigint"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids."""
    @F.pandas_udf("bigint")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))

    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file(TOKENIZER))
    return pieces.select("doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
