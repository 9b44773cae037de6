"""Removal of passages of several lines that repeat across the corpus.

Texts are cut into chunks of lines where a rolling hash over the hashes of two
lines is smaller than at the lines around. The same passage is therefore cut in
the same places, wherever it stands in a document. Chunks that occur more than
once are compared by their bytes. The first occurrence stays; the others are
removed, together with the lines before and after them that are repeated too.

Only lines with a letter or digit count as lines of a passage, and every chunk
has two of them or more. Single headings, brackets and blank lines thus stay
unless they belong to a longer repeated passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.columns import bind

# At either end of a passage, one boundary may depend on what surrounds it. The
# rest of the passage thus lies within this many chunks of an equal chunk.
REACH = 2


def _lines(text: str = "text") -> Column:
    return F.split(text, "\n", -1)


def _chunk_ends(lines: Column) -> Column:
    """Index of the last line of every chunk; none if fewer than two lines count."""
    counted = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"[\p{L}\p{N}]"), F.struct(
        i.alias("line"), F.xxhash64(line).alias("hash")))), lambda x: x.isNotNull())

    def ends(counted: Column) -> Column:
        rolled = F.transform(counted, lambda x, i: F.xxhash64(F.get(counted, i - 1)["hash"], x["hash"]))

        def is_end(r: Column) -> Column:
            # At least two lines lie between two minima, before the first and after the last one.
            return F.filter(F.transform(counted, lambda x, i: F.when(
                (i > 0) & (i < F.size(counted) - 2) & (F.get(r, i) < F.get(r, i - 1)) & (F.get(r, i) <= F.get(r, i + 1)),
                x["line"])), lambda line: line.isNotNull())
        return F.when(F.size(counted) > 1, F.concat(bind(rolled, is_end), F.array(F.size(lines) - 1))).otherwise(
            F.array().cast("array<int>"))
    return bind(counted, ends)


def line_chunks(docs: DataFrame) -> DataFrame:
    """All chunks: ``doc_id``, ``first`` and ``last`` line, ``body``, and hashes of the lines ``before``
    (backwards) and ``after`` it, ``REACH`` chunks far.

    Texts in which fewer than two lines count have no chunk, nor have null texts.
    """
    def chunks(lines: Column) -> Column:
        def with_hashes(hashes: Column) -> Column:
            def cut(ends: Column) -> Column:
                def first(n: Column) -> Column:
                    return F.coalesce(F.get(ends, n - 1) + 1, F.lit(0))

                def between(array: Column, start: Column, end: Column) -> Column:
                    return F.slice(array, start + 1, F.greatest(end - start, F.lit(0)))

                return F.transform(ends, lambda last, n: F.struct(
                    first(n).alias("first"), last.alias("last"),
                    F.array_join(between(lines, first(n), last + 1), "\n").alias("body"),
                    F.reverse(between(hashes, first(n - REACH), first(n))).alias("before"),
                    between(hashes, last + 1, F.coalesce(F.get(ends, n + REACH), F.element_at(ends, -1)) + 1).alias("after")))
            return bind(_chunk_ends(lines), cut)
        return bind(F.transform(lines, lambda line: F.xxhash64(line)), with_hashes)

    return docs.filter(F.contains("text", F.lit("\n"))).select("doc_id", F.inline(bind(_lines(), chunks)))


def _equal_lines(a: str, b: str) -> Column:
    """How many lines two lists of hashes have in common from their beginning."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return bind(F.array_position(same, False), lambda other: F.when(other > 0, other - 1).otherwise(F.size(a))).cast("int")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_lines`` and ``n_removed`` lines.

    The occurrence with the smallest id, then the first line, stays. Every
    document is returned; one that consists of repeated passages only gets an
    empty text, and a null text stays null. Rows that repeat an id count as
    one document, and rows without an id are returned unchanged. Other columns
    of ``docs`` are not read.
    """
    docs = docs.select("doc_id", "text")
    place = F.struct("doc_id", "first")
    chunks = line_chunks(docs.filter("doc_id is not null"))
    # Grouping by the body compares the bytes of all chunks; map-side combined.
    repeated = (chunks.groupBy("body").agg(
                    F.min(F.struct("doc_id", "first", "before", "after")).alias("kept"), F.max(place).alias("other"))
                .filter(F.struct("kept.doc_id", "kept.first") != F.col("other"))
                .select(F.sha2("body", 256).alias("digest"), F.struct("kept.doc_id", "kept.first").alias("kept"),
                        F.col("kept.before").alias("kept_before"), F.col("kept.after").alias("kept_after")))
    removed = (chunks.withColumn("digest", F.sha2("body", 256)).drop("body")
               .join(repeated, "digest").filter(place != F.col("kept"))
               .select("doc_id", (F.col("first") - _equal_lines("before", "kept_before")).alias("first"),
                       (F.col("last") + _equal_lines("after", "kept_after")).alias("last"))
               .groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("cut")))
    left = F.array_except(F.sequence(F.lit(0), F.size(_lines()) - 1),
                          F.flatten(F.transform("cut", lambda c: F.sequence(c["first"], c["last"]))))
    return (docs.join(removed, "doc_id", "left")
            .withColumn("left", F.when(F.col("cut").isNotNull(), left))
            .select("doc_id",
                    F.when(F.col("left").isNull(), F.col("text")).otherwise(bind(_lines(), lambda lines: F.array_join(
                        F.transform("left", lambda i: F.get(lines, i)), "\n"))).alias("text"),
                    F.coalesce(F.size(_lines()), F.lit(0)).alias("n_lines"),
                    F.when(F.col("left").isNull(), 0).otherwise(F.size(_lines()) - F.size("left")).alias("n_removed")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of lines that they repeat."""
    return remove_repeated_chunks(spark.read.parquet(f"{tables_dir}/documents.parquet"))
