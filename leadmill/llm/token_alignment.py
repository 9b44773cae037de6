"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the bytes of a text. Tokens that overlap belong together:
every token points to the farthest-right token it overlaps, and following the
pointers leads to the last token of its group. All pointers of many texts are
doubled at once, so the longest chain takes a logarithmic number of steps.

Tokens of one group are linked. How many documents link two ids is counted over
the whole corpus. Documents are dealt with in chunks: each chunk sends each of
its id pairs once, and gets each count back once, however often a pair occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from leadmill.llm.word_codes import tokenizer_file
from leadmill.session import work_dir

RANK_FILE = "byte_bpe_50k.tiktoken"  # the vocabulary of byte_bpe_50k.json as ranks
PIECE_FILE = "piece_bpe_32k.model"
# Texts are encoded together up to this size, and chunks closed from this many id pairs on. No text is split.
BATCH_CHARS = 1 << 20
CHUNK_PAIRS = 1 << 20


class Tokenizers(NamedTuple):
    """Both encoders with the bytes of every id."""
    ranks: tiktoken.Encoding
    rank_bytes: list[bytes]
    rank_lengths: np.ndarray
    pieces: sentencepiece.SentencePieceProcessor
    piece_bytes: list[bytes]
    piece_lengths: np.ndarray

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text with a blank before it; none if either side doesn't give its bytes back."""
        whole = f" {text}".encode()
        a, b = self.ranks.encode_ordinary(f" {text}"), self.pieces.encode(text, num_threads=1)
        if b"".join(map(self.rank_bytes.__getitem__, a)) != whole or b"".join(map(self.piece_bytes.__getitem__, b)) != whole:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def load_tokenizers(rank_file: str, piece_file: str) -> Tokenizers:
    """One pair per Python worker. Names of special tokens are ordinary text."""
    rank_bytes = read_ranks(rank_file)
    ranks = tiktoken.Encoding("alignment", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={piece: rank for rank, piece in enumerate(rank_bytes)})
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    piece_bytes = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                   for i, name in enumerate(names)]
    return Tokenizers(ranks, rank_bytes, np.array([len(p) for p in rank_bytes]),
                      pieces, piece_bytes, np.array([len(p) for p in piece_bytes]))


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both sides, the token of the second side that ends its group.

    Tokens are given by where they end, in bytes; both sides cover the same bytes.
    """
    # The token over another's last byte is the farthest-right one that overlaps it.
    a_next = np.searchsorted(b_ends, a_ends)
    b_next = np.searchsorted(a_ends, b_ends)
    ends_here = a_ends[b_next] == b_ends
    # One numbering for both: the second side, then the first.
    following = np.concatenate([np.where(ends_here, np.arange(len(b_ends)), len(b_ends) + b_next), a_next])
    while True:
        further = following[following]
        if (further == following).all():
            return following[len(b_ends):], following[:len(b_ends)]
        following = further


class Groups:
    """Tokens of several texts with their groups, which are numbered over all of them.

    Both sides end with every text, so texts never share a group.
    """

    def __init__(self, encoded: list[tuple[np.ndarray, np.ndarray]], tokenizers: Tokenizers):
        self.a_ids, self.b_ids = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
        self.a_begin, self.b_begin = (np.cumsum([0, *(len(ids[side]) for ids in encoded)]) for side in (0, 1))
        a_last, b_last = group_ends(np.cumsum(tokenizers.rank_lengths[self.a_ids]),
                                    np.cumsum(tokenizers.piece_lengths[self.b_ids]))
        number = np.cumsum(b_last == np.arange(len(b_last))) - 1
        self.a_group, self.b_group = number[a_last], number[b_last]
        self.a_size, self.b_size = np.bincount(self.a_group), np.bincount(self.b_group)
        self.begin = self.b_group[self.b_begin[:-1]]  # first group of each text

    def written(self) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        a_before, b_before = np.cumsum(self.a_size) - self.a_size, np.cumsum(self.b_size) - self.b_size
        out = np.empty(len(self.a_ids) + len(self.b_ids), np.int64)
        for ids, group, own, before, mark in ((self.a_ids, self.a_group, a_before, b_before, 1),
                                              (self.b_ids, self.b_group, b_before, a_before + self.a_size, 2)):
            place = np.arange(len(ids))
            out[place + before[group]] = ids + len(ID_NAMES) // 3 * np.where(place == own[group], mark, 0)
        begin = (self.a_begin + self.b_begin).tolist()
        codes = out.tolist()
        return ["".join(map(ID_NAMES.__getitem__, codes[x:y]))[1:] for x, y in zip(begin, begin[1:])]

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Distinct id pairs of each text (first id shifted by 16 bits, plus the second) and how often each is linked."""
        a_begin, b_begin = np.cumsum(self.a_size) - self.a_size, np.cumsum(self.b_size) - self.b_size
        wide = self.a_size * self.b_size > WIDE_GROUP
        # Every token of the first side meets all tokens of the second side in its group.
        a = np.flatnonzero(~wide[self.a_group])
        times = self.b_size[self.a_group[a]]
        left = np.repeat(a, times)
        right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + b_begin[self.a_group[left]]
        text = np.searchsorted(self.a_begin, left, "right") - 1
        keys = [text << 32 | self.a_ids[left] << 16 | self.b_ids[right]]
        counts = [np.ones(len(left), np.int64)]
        for group in np.flatnonzero(wide):  # long runs of a few ids: combine equal ones first
            a_ids, a_times = np.unique(self.a_ids[a_begin[group]:][:self.a_size[group]], return_counts=True)
            b_ids, b_times = np.unique(self.b_ids[b_begin[group]:][:self.b_size[group]], return_counts=True)
            text = np.searchsorted(self.a_begin, a_begin[group], "right") - 1
            keys.append((text << 32 | a_ids[:, None] << 16 | b_ids).ravel())
            counts.append((a_times[:, None] * b_times).ravel())
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        totals = np.add.reduceat(np.concatenate(counts)[order], first)
        keys = keys[order[first]]
        cuts = np.searchsorted(keys >> 32, np.arange(len(self.a_begin))).tolist()
        for x, y in zip(cuts, cuts[1:]):
            yield keys[x:y] & 0xFFFF_FFFF, totals[x:y]


# Every id after each of the separators, to write groups without formatting numbers.
ID_NAMES = [f"{mark}{i}" for mark in ",;|" for i in range(1 << 16)]
WIDE_GROUP = 4096  # links from which equal ids of a group are combined before they are paired

DOC_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
LISTS = ["at", "times", "pairs", "n_docs"]
NO_TOKENS = (0, 0, 0, 0, "")


def align_texts(texts: list[str | None], tokenizers: Tokenizers) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Figures of each text (``DOC_NAMES`` without the id), its id pairs and how often each is linked."""
    encoded = [tokenizers.encode(text) if text else None for text in texts]
    known = [ids for ids in encoded if ids]
    if known:
        groups = Groups(known, tokenizers)
        ends = [*groups.begin[1:].tolist(), len(groups.a_size)]
        results = zip(known, groups.begin.tolist(), ends, groups.written(), groups.links())
    for ids in encoded:
        if ids is None:
            yield NO_TOKENS, np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            (a, b), begin, end, written, (pairs, times) = next(results)
            yield (len(a), len(b), end - begin, int(times.sum()),
                   hashlib.sha256(written.encode()).hexdigest()), pairs, times


def text_batches(texts: list[str | None], size: int = BATCH_CHARS) -> Iterator[list[str | None]]:
    """The same texts in lists that end as soon as they hold ``size`` characters."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text or "")
        if chars >= size:
            yield held
            held, chars = [], 0
    yield held


def align_documents(docs: DataFrame, rank_file: str, piece_file: str, chunk_pairs: int = CHUNK_PAIRS) -> DataFrame:
    """Groups and links between two tokenizers' tokens, per document.

    ``rank_file`` is a byte-level BPE rank file (side A), ``piece_file`` a sentencepiece model that puts
    a blank before each text (side B); A gets the same blank. Returns ``doc_id``; numbers of tokens ``n_a``
    and ``n_b``, of ``n_groups`` and of ``n_links`` (pairs of tokens in one group); ``n_best``, links whose
    pair of ids is linked in as many documents as any pair with the same A id; ``count_sum``, the number of
    documents that link the pair, added up over all links; ``groups_sha256`` of the groups as
    ``a1,a2|b1;a3|b2,b3``. A null or empty text, or one that either side cannot give back, has no tokens.
    Repeated rows count as documents of their own. An empty table gives no rows; other columns are not read.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = load_tokenizers(rank_file, piece_file), TaskContext.get().partitionId() << 32
        rows, pairs, times, linked = [], [], [], 0

        def chunk() -> Iterator[pa.RecordBatch]:
            # Each pair once with the number of its documents; documents refer to its place.
            known, at, n_docs = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            ends = np.cumsum([0, *map(len, pairs)])
            yield stored_batch(rows, number, at=(ends, at), times=(ends, np.concatenate(times)))
            whole = np.array([0, len(known)])
            yield stored_batch([(None,) * len(DOC_NAMES)], number, pairs=(whole, known), n_docs=(whole, n_docs))

        def stored_batch(rows: list[tuple], number: int, **lists: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            values = [pa.array([number] * len(rows), pa.int64()),
                      *(pa.array(column, field.type) for column, field in zip(zip(*rows), doc_fields)),
                      *(pa.ListArray.from_arrays(pa.array(lists[name][0], pa.int32()), pa.array(lists[name][1], pa.int64()))
                        if name in lists else pa.nulls(len(rows), pa.list_(pa.int64())) for name in LISTS)]
            return pa.RecordBatch.from_arrays(values, ["chunk", *DOC_NAMES, *LISTS])

        for batch in batches:
            doc_fields = [batch.schema.field("doc_id"), *[pa.field(n, pa.int64()) for n in DOC_NAMES[1:-1]],
                          pa.field(DOC_NAMES[-1], pa.string())]
            ids = iter(batch["doc_id"].to_pylist())
            for texts in text_batches(batch["text"].to_pylist()):
                for figures, own_pairs, own_times in align_texts(texts, tokenizers):
                    rows.append((next(ids), *figures))
                    pairs.append(own_pairs)
                    times.append(own_times)
                    linked += len(own_pairs) + 1
                if linked >= chunk_pairs:
                    yield from chunk()
                    rows, pairs, times, linked, number = [], [], [], 0, number + 1
        if rows:
            yield from chunk()

    path = f"{work_dir(spark, 'token-alignment')}/chunks"
    (docs.select("doc_id", "text").mapInArrow(
        chunks, f"chunk long, {columns}, " + ", ".join(f"{name} array<long>" for name in LISTS))
     .write.option("compression", "zstd").parquet(path))
    pairs = (spark.read.parquet(path).filter("pairs is not null")
             .select("chunk", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("at", "pair"))
             .select("chunk", "at", F.col("pair.pairs").alias("pair"), F.col("pair.n_docs").alias("n_docs")))
    counts = pairs.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    a_id = F.shiftright("pair", 16)
    best = counts.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("best"))  # at most one row per id of the vocabulary
    known = (pairs.join(counts.join(F.broadcast(best), a_id == F.col("a_id")), "pair")
             .select("chunk", "at", "n", (F.col("n") == F.col("best")).alias("is_best")))

    def rate(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("at")
        n, is_best = known["n"].to_numpy(np.int64), known["is_best"].to_numpy(bool)
        docs["n_best"] = [int(times[is_best[at]].sum()) for at, times in zip(docs["at"], docs["times"])]
        docs["count_sum"] = [int((times * n[at]).sum()) for at, times in zip(docs["at"], docs["times"])]
        return docs[[*DOC_NAMES, "n_best", "count_sum"]]

    return (spark.read.parquet(path).filter("pairs is null").drop("pairs", "n_docs").groupBy("chunk").cogroup(known.groupBy("chunk"))
            .applyInPandas(rate, f"{columns}, n_best long, count_sum long")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tokenizers' groups and links over all documents."""
    return align_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           tokenizer_file(RANK_FILE), tokenizer_file(PIECE_FILE))
