"""Removal of long byte strings that an earlier document already contains.

Every string of 50 bytes that also starts in a document with a smaller id is
cut out, wherever the copies lie in the corpus. Equal strings are found by
sorting suffixes, in the manner of external induced sorting:

* A sample of suffixes is chosen by content: in every 50-byte window, the
  16-byte string with the smallest hash marks its anchor. Equal windows have
  equal anchors, so each shard (a range of anchors) can be sorted by itself.
* Only the anchored suffixes are sorted outright, with the lengths of their
  common prefixes. The order of the suffixes that start one byte earlier is
  induced from it by that byte, which also extends the common prefixes, and so
  on to the left, until every window has had its place.
* Suffixes travel as tuples of position and context through Spark's shuffle,
  which sorts on disk; a task holds one shard, and shards are kept to a
  bounded size by their number. The corpus passes in several rounds, each
  with its part of the anchors, which bounds the disk in use.

Equal contexts are merged before the shuffle: only the document with the
smallest id goes on, so a passage in a third of all documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.session import work_dir

WINDOW = 50                    # bytes of a repeated string
ANCHOR = 16                    # bytes of an anchor
REACH = WINDOW - ANCHOR        # most bytes between a window's start and its anchor
CONTEXT = REACH + WINDOW       # bytes that windows with one anchor can cover
ROUNDS = 4
BLOCK_BYTES = 8 << 20          # text searched for anchors at once
SHARD_BYTES = 48 << 20         # contexts sorted at once


def find_anchors(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all windows within the documents ``[starts, ends)`` of ``text``.

    Returns each anchor's position and hash, and the first and last start of
    the windows it stands for. ``text`` must end in ``CONTEXT`` spare bytes.
    """
    n = len(text) - CONTEXT
    words = np.ndarray((n + REACH + 1,), "<u8", text.data, strides=(1,))
    after = np.ndarray((n + REACH + 1,), "<u8", text.data, offset=8, strides=(1,))
    mixed = words * np.uint64(0x9E3779B97F4A7C15) ^ (after * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    hashes = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    # Leftmost minimum over REACH + 1 positions, by doubling.
    low, place, span = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while span < REACH + 1:
        step = min(span, REACH + 1 - span)
        later = low[step:] < low[:-step]
        place = np.where(later, place[step:], place[:-step])
        low = np.minimum(low[step:], low[:-step])
        span += step
    place = place[:n]
    inside = np.zeros(n + 1, np.int8)
    long = ends - starts >= WINDOW
    inside[starts[long]] += 1
    inside[ends[long] - WINDOW + 1] -= 1
    place = np.where(np.cumsum(inside[:-1]) > 0, place, -1)
    change = np.flatnonzero(np.diff(place, prepend=-2))
    last = np.append(change[1:], n) - 1
    own = place[change] >= 0
    anchor = place[change][own]
    return anchor, hashes[anchor], change[own], last[own]


def _smallest_owner(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For sorted group numbers, the smallest document of each row's group."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    return np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(group))))


def merge_equal_contexts(context: np.ndarray, near: np.ndarray, far: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows whose whole context also occurs in a smaller document of this batch."""
    key = (near << 8 | far).astype(np.uint64)
    words = np.ascontiguousarray(np.pad(context, ((0, 0), (0, -CONTEXT % 8)))).view("<u8")
    for column in words.T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = ((key[order][1:] == key[order][:-1]) & (near[order][1:] == near[order][:-1])
                & (far[order][1:] == far[order][:-1]))
    check = np.flatnonzero(same)
    same[check] = (words[order[check]] == words[order[check - 1]]).all(axis=1)
    covered = np.zeros(len(order), bool)
    if len(order):
        covered[order] = doc[order] > _smallest_owner(np.cumsum(~same), doc[order])
    return covered


def induce_matches(context: np.ndarray, near: np.ndarray, far: np.ndarray,
                   doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest and farthest window start, in bytes left of the anchor, at which
    each row equals a smaller document; -1 where it never does.

    A row stands for the windows that start ``near`` to ``far`` bytes left of
    its anchor, which lies at ``REACH`` in its context.
    """
    first = np.full(len(doc), -1, np.int16)
    last = np.full(len(doc), -1, np.int16)
    right = np.pad(context[:, REACH:], ((0, 0), (0, -WINDOW % 8)))
    keys = np.ascontiguousarray(right).view(">u8")
    # Rows whose anchor bytes no other row has cannot match.
    rows = np.lexsort((keys[:, 1], keys[:, 0]))
    alike = np.concatenate([[False], (keys[rows[1:], :2] == keys[rows[:-1], :2]).all(axis=1), [False]])
    rows = rows[alike[1:] | alike[:-1]]
    if not len(rows):
        return first, last
    rows = rows[np.lexsort(keys[rows].T[::-1])]
    # common[i]: bytes that suffix i shares with the one sorted before it.
    differs = right[rows[1:], :WINDOW] != right[rows[:-1], :WINDOW]
    common = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), WINDOW)])
    for left in range(REACH + 1):
        # A shared prefix grows by one byte per step, so shorter ones never reach a window.
        joined = common >= ANCHOR + left
        paired = joined | np.append(joined[1:], False)
        paired &= far[rows] >= left
        if left and not paired.all():
            # Dropping a row joins its neighbours by the shorter of both prefixes.
            kept = np.flatnonzero(paired)
            if not len(kept):
                break
            common = np.minimum.reduceat(common[:kept[-1] + 1], np.append([0], kept[:-1] + 1))
            rows = rows[kept]
            joined = common >= ANCHOR + left
        elif not paired.any():
            break
        equal = np.cumsum(common < WINDOW)
        active = (near[rows] <= left) & (far[rows] >= left)
        owner = np.where(active, doc[rows], np.iinfo(np.int64).max)
        hit = rows[active & (doc[rows] > _smallest_owner(equal, owner))]
        last[hit] = left
        first[hit[first[hit] < 0]] = left
        if left == REACH:
            break
        # Induce the order one byte further left: stable by that byte within a group.
        group = np.cumsum(~joined).astype(np.int64) << 8 | context[rows, REACH - left - 1]
        order = np.argsort(group, kind="stable")
        group = group[order]
        follows = np.flatnonzero(group[1:] == group[:-1]) + 1
        grown = np.zeros(len(rows), common.dtype)
        if len(follows):
            between = np.column_stack([order[follows - 1] + 1, order[follows] + 1]).ravel()
            grown[follows] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        rows, common = rows[order], np.minimum(grown, WINDOW)
    return first, last


def _packed(shard: int, doc, anchor, near, far, context) -> tuple:
    return (shard, doc.astype("<i8").tobytes(), anchor.astype("<i4").tobytes(), near.astype(np.uint8).tobytes(),
            far.astype(np.uint8).tobytes(), pa.compress(context.tobytes(), "zstd", asbytes=True))


_SHARD = "shard int, doc binary, anchor binary, near binary, far binary, context binary"
_SPANS = "doc_id bigint, span bigint"


def _contexts(texts: list[bytes], ids: np.ndarray, turn: int, shards: int) -> Iterator[tuple]:
    """Packed suffix tuples of one round by shard; spans already known to repeat have shard -1."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join([bytes(REACH), *texts, bytes(CONTEXT)]), np.uint8)
    anchor, hashes, low, high = find_anchors(text[REACH:], ends - sizes, ends)
    spread = (hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
    mine = spread % np.uint64(ROUNDS) == turn
    anchor, low, high = anchor[mine], low[mine], high[mine]
    shard = (spread[mine] // np.uint64(ROUNDS) % np.uint64(shards)).astype(np.int64)
    near, far = anchor - high, anchor - low
    context = np.ndarray((len(text) - CONTEXT + 1, CONTEXT), np.uint8, text.data, strides=(1, 1))[anchor]
    column = np.arange(CONTEXT)
    context *= (column >= (REACH - far)[:, None]) & (column < (REACH - near + WINDOW)[:, None])
    owner = np.searchsorted(ends, anchor, "right")
    doc, place = ids[owner], anchor - (ends - sizes)[owner]
    known = merge_equal_contexts(context, near, far, doc)
    yield _packed(-1, doc[known], place[known], near[known], far[known], context[:0])
    order = np.flatnonzero(~known)
    order = order[np.argsort(shard[order], kind="stable")]
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(part):
            yield _packed(int(shard[part[0]]), doc[part], place[part], near[part], far[part], context[part])


def _spans(doc: np.ndarray, anchor: np.ndarray, near: np.ndarray, far: np.ndarray) -> pd.DataFrame:
    """Bytes covered by the windows from ``far`` to ``near``: start and end in one integer."""
    start, end = anchor.astype(np.int64) - far, anchor.astype(np.int64) - near + WINDOW
    return pd.DataFrame({"doc_id": doc, "span": start << 32 | end})


def repeated_spans(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``span`` (start << 32 | end, in bytes) of all repeated strings, written to ``path``."""
    spark = docs.sparkSession
    texts = docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW)).select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    # A context of up to CONTEXT bytes stands for some REACH / 2 bytes of text.
    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
                 size * 2 * CONTEXT // REACH // ROUNDS // SHARD_BYTES + 1)

    def cut(turn: int):
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def tuples(texts: list[bytes], ids: list[int]) -> pd.DataFrame:
                return pd.DataFrame(_contexts(texts, np.array(ids, np.int64), turn, shards),
                                    columns=["shard", "doc", "anchor", "near", "far", "context"])

            texts, ids, held = [], [], 0
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    texts.append(text.encode("utf-8", "surrogatepass"))
                    ids.append(doc_id)
                    held += len(texts[-1])
                    if held >= BLOCK_BYTES:
                        yield tuples(texts, ids)
                        texts, ids, held = [], [], 0
            if texts:
                yield tuples(texts, ids)
        return search

    def sort_shard(rows: pd.DataFrame) -> pd.DataFrame:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name]), kind)

        doc, anchor = column("doc", "<i8"), column("anchor", "<i4")
        near, far = column("near", np.uint8), column("far", np.uint8)
        if rows["shard"].iloc[0] < 0:
            return _spans(doc, anchor, near, far)
        counts = rows["near"].map(len)
        context = np.frombuffer(b"".join(
            pa.decompress(c, n * CONTEXT, "zstd", asbytes=True) for c, n in zip(rows["context"], counts)),
            np.uint8).reshape(-1, CONTEXT)
        first, last = induce_matches(context, near, far, doc)
        hit = last >= 0
        return _spans(doc[hit], anchor[hit], first[hit], last[hit])

    for turn in range(ROUNDS):
        # Spans found before the shuffle are dealt out by document.
        part = F.when(F.col("shard") < 0, -1 - F.pmod(F.xxhash64("doc"), F.lit(shards))).otherwise(F.col("shard"))
        (texts.mapInPandas(cut(turn), _SHARD).withColumn("shard", part.cast("int"))
         .groupBy("shard").applyInPandas(sort_shard, _SPANS)
         .write.option("compression", "zstd").parquet(f"{path}/round={turn}"))
    return spark.read.schema(_SPANS).parquet(path)


def without_spans(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int]:
    """What is left of ``text``, and the number of maximal removed runs."""
    if spans is None or not len(spans):
        return text, 0
    spans = np.sort(np.asarray(spans, np.int64))
    start, end = spans >> 32, np.maximum.accumulate(np.minimum(spans & 0xFFFFFFFF, len(text)))
    begins = np.append(True, start[1:] > end[:-1])
    starts, ends = start[begins], end[np.append(np.flatnonzero(begins)[1:] - 1, len(end) - 1)]
    kept = [text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])]
    return b"".join(kept), len(starts)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) per document.

    A byte goes if any 50-byte string over it also starts in a document with a
    smaller id; all strings are judged on the original texts. Null texts count
    as empty. Rows that repeat an id are one document for this purpose, and
    rows without an id are returned whole. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, f"{work_dir(docs.sparkSession, 'repeated-passages')}/spans")
    cuts = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
            left = [without_spans(t, s) for t, s in zip(texts, batch["spans"])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_bytes": [len(t) for t in texts],
                "n_removed": [len(t) - len(k) for t, (k, _) in zip(texts, left)],
                "n_spans": [n for _, n in left], "kept": [k for k, _ in left]})

    return docs.join(cuts, "doc_id", "left").mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
