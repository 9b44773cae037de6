"""Byte-level BPE through a sentencepiece model written from a rank file.

A rank file lists the byte strings of a vocabulary in merge order. They become
the pieces of a sentencepiece BPE model: bytes are mapped to printable
characters, a piece's score is its negative rank, and normalisation is the
identity. Texts are cut into parts by the tokenizer's split pattern, and the
model encodes each part. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.word_codes import WordCodes, tokenizer_file

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Each byte as one character that no text normalisation touches.
BYTE_CHARS = {b: chr(0x4E00 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of the vocabulary; the position of each is its id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    pieces = [b""] * len(pairs)
    for piece, rank in pairs:
        pieces[int(rank)] = base64.b64decode(piece)
    return pieces


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a serialised protocol-buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in ``pieces``."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    body = [piece("".join(BYTE_CHARS[b] for b in p), -float(rank), normal) for rank, p in enumerate(pieces)]
    body.append(piece("<unk>", 0.0, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    # Identity: no character map, no added or removed or escaped spaces.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(body) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, pieces: list[bytes], pattern: str = SPLIT_PATTERN):
        self.pieces = pieces
        self.ranks = {p: i for i, p in enumerate(pieces)}
        self.parts = regex.compile(pattern)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self.codes = WordCodes(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # A word of letters only, with the space before it, is a single part.
        parts = [[p.encode("utf-8", "surrogatepass") for p in
                  ([w] if w.removeprefix(" ").isalpha() else self.parts.findall(w))] for w in words]
        # A part that is itself in the vocabulary is one token.
        merged = sorted({p for word in parts for p in word if p not in self.ranks})
        mapped = ["".join(map(BYTE_CHARS.__getitem__, p)) for p in merged]
        ids = dict(zip(merged, self.model.encode(mapped, num_threads=1))) if merged else {}
        return [[i for p in word for i in ([self.ranks[p]] if p in self.ranks else ids[p])] for word in parts]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        return self.codes.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def load_bpe(rank_file: str) -> ByteBpe:
    """One encoder per Python worker, so that its word memory outlives a task."""
    return ByteBpe(read_ranks(rank_file))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    Null and empty texts have no ids. Repeated rows are encoded each; other
    columns are not read. Every executor reads ``rank_file``.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(rank_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": bpe.encode(part["text"])})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``bytes``, the text that the ``ids`` stand for, to encoded documents."""
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(load_bpe(rank_file).decode)

    return encoded.withColumn("bytes", F.pandas_udf(decode, "binary")("ids"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    ranks = tokenizer_file(RANK_FILE)
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
