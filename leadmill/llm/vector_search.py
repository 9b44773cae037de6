"""Exact search for the highest inner products on a bit-sliced index.

Vectors are quantised to integers and stored by bit: slice b of an attribute
is a bitmap over rows. A query's scores are built for all rows of a block at
once by adding the slices that its own bits select, with bitmap arithmetic
(carry-save adders). The top rows are then read off from the most significant
score slice down, and rows that tie at the boundary are resolved by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUANTA = 1024
TOP = 10
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 128


class BitSlicedIndex:
    """Bitmaps of a block of integer vectors, by attribute and bit."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        rows, self.width = vectors.shape
        self.words = -(-rows // 64)
        self.low = self.vectors.min(axis=0, initial=0)
        shifted = self.vectors - self.low
        bits = max(1, int(shifted.max(initial=0)).bit_length())
        padded = np.zeros((self.width, self.words * 64), np.int64)
        padded[:, :rows] = shifted.T
        self.slices = np.stack([self._pack(padded >> b & 1) for b in range(bits)])  # (bit, attribute, word)
        self.present = self._pack((np.arange(self.words * 64) < rows)[None])[0]

    @staticmethod
    def _pack(flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags.astype(bool), axis=-1, bitorder="little").view("<u8")

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of every row's score plus one constant.

        A negative weight adds the complement of a slice, which changes all
        scores by the same amount.
        """
        columns: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for j in range(int(size.max(initial=0)).bit_length()):
            chosen = size >> j & 1 == 1
            for b in range(len(self.slices)):
                columns.setdefault(j + b, []).extend(
                    [self.slices[b, chosen & (query > 0)], ~self.slices[b, chosen & (query < 0)]])
        result, weight = [], 0
        while columns:
            stack = np.concatenate(columns.pop(weight, []) or [np.zeros((1, self.words), np.uint64)])
            if not len(stack):
                stack = np.zeros((1, self.words), np.uint64)
            while len(stack) > 1:
                thirds = max(1, len(stack) // 3)
                a, b = stack[:thirds], stack[thirds:2 * thirds]
                c = stack[2 * thirds:3 * thirds] if len(stack) >= 3 else np.zeros_like(a)
                half = a ^ b
                columns.setdefault(weight + 1, []).append(a & b | c & half)
                stack = np.concatenate([half ^ c, stack[3 * thirds:]])
            result.append(stack[0])
            weight += 1
        return result

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray | None = None) -> np.ndarray:
        """Rows of the ``k`` highest scores and all rows that tie with the last of them."""
        sure = np.zeros(self.words, np.uint64)
        open_rows = self.present if allowed is None else self.present & allowed
        for bits in reversed(self.score_slices(query)):
            higher = open_rows & bits
            found = int(np.bitwise_count(sure | higher).sum())
            if found >= k:
                open_rows = higher
            else:
                sure |= higher
                open_rows = open_rows & ~bits
        return np.flatnonzero(np.unpackbits((sure | open_rows).view(np.uint8), bitorder="little"))


def _usable(vector: Column) -> Column:
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, fine)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows as integers; shorter vectors are continued with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def top_products(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each query by integer inner product.

    Both tables hold ``vec_id`` and ``embedding``. Components become
    ``floor(1024 * x)``. A query never finds its own id; ties go to the
    smaller id. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    Vectors that are null or hold a null or non-finite component take no part;
    of different lengths, the shorter counts as continued with zeros. Repeated
    rows count each.

    Rows and queries are dealt into blocks of bounded size, and each pair of
    blocks is one unit of work that passes on ``k`` rows per query.
    """
    def integers(df: DataFrame) -> DataFrame:
        return df.filter(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * QUANTA)).alias("v"))

    rows, asked = integers(vectors), integers(queries)
    row_blocks = -(-max(vectors.count(), 1) // ROWS_PER_BLOCK)
    query_blocks = -(-max(queries.count(), 1) // QUERIES_PER_BLOCK)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            width = int(max(rows["v"].map(len).max(), asked["v"].map(len).max()))
            rows = rows.sort_values("vec_id")
            ids = rows["vec_id"].to_numpy()
            index = BitSlicedIndex(_matrix(rows["v"], width))
            for query_id, query in zip(asked["vec_id"], _matrix(asked["v"], width)):
                others = np.zeros(index.words * 64, bool)
                others[:len(ids)] = ids != query_id
                best = index.top(query, k, index._pack(others[None])[0])
                scores = index.vectors[best] @ query
                for at in np.lexsort((ids[best], -scores))[:k]:
                    found.append((query_id, ids[best[at]], scores[at]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = (dealt(asked, "query_block", query_blocks, "row_block", row_blocks)
            .groupBy("row_block", "query_block")
            .cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
                     .groupBy("row_block", "query_block"))
            .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every hundredth embedding among all the others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
