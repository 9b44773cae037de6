"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A document's fingerprint has 64 bits. Two fingerprints that differ in at most
four bits differ in at most one bit of some third of them. In each third, the
codewords of a covering code (a Hamming code on 15 bits, every value on the
others) serve as anchors: each fingerprint lies within one bit of its home
anchor, so any partner lies within two bits of that anchor. Every fingerprint
is copied to all anchors within two bits, and compared there with those at home.

Equal fingerprints are merged first, and an anchor passes on a spanning set of
links instead of all pairs, so large groups of copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.components import connected_components
from leadmill.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4  # the anchor radii below rest on it

THIRDS = ((0, 21), (21, 21), (42, 22))  # first bit and width
CODE_BITS = 15
# Anchors with more than this share of all fingerprints are dealt to several tasks.
HOT_SHARE = 0.001
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles: a bit is set if most shingle hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased; repeated
    shingles count each time. A text shorter than one shingle counts as one;
    a text without words, or a null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(first, last)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit integer) per row."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "bits": np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.int64)})

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id bigint, bits bigint")


def _syndromes() -> np.ndarray:
    """Hamming syndrome of every 15-bit value: the bit to flip (from 1), or 0 for a codeword."""
    values = np.arange(1 << CODE_BITS)
    out = np.zeros(len(values), np.int64)
    for bit in range(CODE_BITS):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return out


def home_anchors(bits: np.ndarray, third: int, syndromes: np.ndarray) -> np.ndarray:
    """The anchor within one bit of each fingerprint, in one third of its bits."""
    first, width = THIRDS[third]
    value = (bits.view(np.uint64) >> np.uint64(first)).astype(np.int64) & (1 << width) - 1
    flip = syndromes[value & (1 << CODE_BITS) - 1]
    return value ^ np.where(flip > 0, 1 << np.maximum(flip - 1, 0), 0) | third << 32


def guest_anchors(bits: np.ndarray, third: int, syndromes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits: positions in ``bits`` and the anchors."""
    first, width = THIRDS[third]
    value = (bits.view(np.uint64) >> np.uint64(first)).astype(np.int64) & (1 << width) - 1
    flip = syndromes[value & (1 << CODE_BITS) - 1]
    free = [1 << b for b in range(CODE_BITS, width)]
    rows, anchors = [], []
    for s in range(CODE_BITS + 1):
        at = np.flatnonzero(flip == s)
        if s:
            changes = [1 << s - 1, *((1 << s - 1) | f for f in free),
                       *((1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, CODE_BITS + 1) if i < i ^ s)]
        else:
            changes = [0, *free, *(a | b for i, a in enumerate(free) for b in free[:i])]
        for change in changes:
            rows.append(at)
            anchors.append(value[at] ^ change | third << 32)
    return np.concatenate(rows), np.concatenate(anchors)


def spanning_links(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects the same nodes as all the given links."""
    ids, ends = np.unique(np.concatenate([nodes[left], nodes[right]]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (label[a], label[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def _compare(anchor: np.ndarray, home: np.ndarray, bits: np.ndarray, node: np.ndarray,
             max_distance: int) -> Iterator[pd.DataFrame]:
    """Links between those at home and all rows of the same anchor; rows are sorted by anchor."""
    begin = np.searchsorted(anchor, anchor[home], "left")
    count = np.searchsorted(anchor, anchor[home], "right") - begin
    total = np.concatenate([[0], np.cumsum(count)])
    for at in range(0, int(total[-1]), PAIRS_AT_ONCE):
        pair = np.arange(at, min(at + PAIRS_AT_ONCE, int(total[-1])))
        own = np.searchsorted(total, pair, "right") - 1
        a, b = home[own], begin[own] + pair - total[own]
        near = (np.bitwise_count(bits[a] ^ bits[b]) <= max_distance) & (node[a] != node[b])
        if near.any():
            left, right = spanning_links(node, a[near], b[near])
            yield pd.DataFrame({"left": left, "right": right})


def link_fingerprints(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``left``, ``right`` that connect all ``node``s whose ``bits`` lie near.

    Fingerprints must be distinct. ``max_distance`` is at most 4.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances up to {MAX_DISTANCE}")
    syndromes = _syndromes()

    def at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy()
            yield pd.DataFrame({"anchor": np.concatenate([home_anchors(bits, t, syndromes) for t in range(3)])})

    total = nodes.count()
    # Each fingerprint has one home per third, so at most 3 / HOT_SHARE anchors are hot.
    hot = {r["anchor"]: min(32, 1 + int(r["count"] / total / HOT_SHARE)) for r in
           nodes.select("bits").mapInPandas(at_home, "anchor bigint").groupBy("anchor").count()
           .filter(F.col("count") > max(1000, HOT_SHARE * total)).collect()}

    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits, node = batch["bits"].to_numpy(), batch["node"].to_numpy()
            for third in range(3):
                home = home_anchors(bits, third, syndromes)
                rows, anchors = guest_anchors(bits, third, syndromes)
                # A hot anchor's guests are dealt to lanes; its residents go to every lane.
                lanes = np.ones(len(anchors), np.int64)
                for a, n in hot.items():
                    lanes[anchors == a] = n
                resident = home[rows] == anchors
                lane = node[rows] % lanes
                extra = np.flatnonzero(resident & (lanes > 1))
                again = np.repeat(extra, lanes[extra])
                every = np.arange(len(again)) - np.repeat(np.cumsum(lanes[extra]) - lanes[extra], lanes[extra])
                rest = np.flatnonzero(~(resident & (lanes > 1)))
                take = np.concatenate([rest, again])
                yield pd.DataFrame({
                    "anchor": anchors[take] << 5 | np.concatenate([lane[rest], every]),
                    "resident": resident[take], "bits": bits[rows[take]], "node": node[rows[take]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            last = batch["anchor"].iloc[-1] if len(batch) else None
            if last is None or batch["anchor"].iloc[0] == last:
                continue  # this anchor goes on
            rows = pd.concat(waiting)
            whole = rows["anchor"] != last
            yield from links_of(rows[whole])
            waiting = [rows[~whole]]
        if waiting:
            yield from links_of(pd.concat(waiting))

    def links_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        yield from _compare(rows["anchor"].to_numpy(), np.flatnonzero(rows["resident"].to_numpy()),
                            rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy(), max_distance)

    return (nodes.select("node", "bits").mapInPandas(copies, "anchor bigint, resident boolean, bits bigint, node bigint")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "left bigint, right bigint"))


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Texts
    without words share fingerprint 0 and are linked like any other. Repeated
    rows are returned each. A null id is never a component's name; a document
    whose whole component has null ids gets a null ``component_id``. An empty
    table gives an empty result; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    signed = fingerprints(docs, shingle_words).checkpoint()
    nodes = signed.groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(
        link_fingerprints(nodes.filter("node is not null"), max_distance), "left", "right")
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the smallest id, of each group of near copies."""
    dropped = (find_near_copies(docs).filter("doc_id <> component_id")
               .select(F.col("doc_id").alias("dropped_id")))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return find_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
