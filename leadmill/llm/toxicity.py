"""Toxicity classifier: a small convolutional network over hashed words.

Every word has an embedding found through two independent hashes, so that one
colliding bucket alone cannot make a harmless word look toxic. Filters of
several widths slide over the whole text, the strongest response of each is
kept (max pooling), and a logistic layer turns those into a score. The network
is trained in numpy on a bounded sample of labelled documents; thresholds for
the final decision are calibrated by language on documents held back from it.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 18  # per hash; bucket 0 is padding
DIM = 4            # per hash
WIDTHS = (1, 2, 3)
FILTERS = 8        # per width
SEGMENT = 100_000  # words convolved at once; longer texts run in overlapping segments

#: Labelled documents of each class that the model is trained on, at most,
#: and the longest text among them in bytes. Scoring has no such bounds.
SAMPLE_PER_CLASS = 6_000
SAMPLE_TEXT_BYTES = 200_000


class WordBuckets(dict):
    """Both hash buckets of a word, packed in one integer and remembered."""

    def __missing__(self, word: str) -> int:
        key = word.strip(string.punctuation).encode("utf-8", "surrogatepass")
        first = zlib.crc32(key) % (BUCKETS - 1) + 1
        second = zlib.crc32(key[::-1]) % (BUCKETS - 1) + 1
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = code = first << 20 | second
        return code


def encode_texts(texts: Iterable[str | None], buckets: WordBuckets) -> list[np.ndarray]:
    """Word codes of each text; a text without words is one padding word."""
    codes = []
    for text in texts:
        words = (text or "").lower().split()
        codes.append(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
                     if words else np.zeros(1, np.int64))
    return codes


@dataclass
class ToxicityModel:
    """Weights of the network and the decision thresholds."""

    embedding: np.ndarray             # (2 * BUCKETS, DIM)
    filters: dict[int, np.ndarray]    # width -> (width * 2 * DIM, FILTERS)
    bias: np.ndarray                  # (len(WIDTHS) * FILTERS,)
    dense: np.ndarray                 # (len(WIDTHS) * FILTERS,)
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)  # on the score, by language

    def _responses(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Filter responses at every position of a padded run of words, by width."""
        x = np.hstack([self.embedding[codes >> 20], self.embedding[BUCKETS + (codes & (1 << 20) - 1)]])
        for width in WIDTHS:
            w = self.filters[width].reshape(width, 2 * DIM, FILTERS)
            n = len(codes) - width + 1
            yield sum(x[k:k + n] @ w[k] for k in range(width))

    def logits(self, docs: list[np.ndarray]) -> np.ndarray:
        """Unsquashed score of each document, whatever its length."""
        pad = np.zeros(max(WIDTHS) - 1, np.int64)
        runs, owner = [], []
        for i, codes in enumerate(docs):
            for start in range(0, len(codes), SEGMENT):
                runs.append(np.concatenate([codes[start:start + SEGMENT + len(pad)], pad]))
                owner.append(i)
        out = np.empty((len(runs), len(self.dense)), np.float32)
        sizes = np.array([len(r) for r in runs])
        first = 0
        while first < len(runs):
            last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), SEGMENT, "right")))
            codes = np.concatenate([*runs[first:last], pad])
            starts = np.cumsum(sizes[first:last]) - sizes[first:last]
            for k, r in enumerate(self._responses(codes)):
                out[first:last, k * FILTERS:(k + 1) * FILTERS] = np.maximum.reduceat(r, starts)
            first = last
        pooled = np.maximum.reduceat(out, np.searchsorted(owner, np.arange(len(docs)))) if docs else out
        return np.maximum(pooled + self.bias, 0) @ self.dense + self.intercept

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(docs).astype(float).clip(-50, 50)))


def _initial_model(docs: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Start from each bucket's smoothed log-odds between the classes.

    Words that the sample does not hold keep a zero embedding: they are neutral.
    """
    counts = np.zeros((2, 2 * BUCKETS), np.float32)
    for codes, y in zip(docs, labels):
        seen = np.concatenate([np.unique(codes >> 20), BUCKETS + np.unique(codes & (1 << 20) - 1)])
        counts[int(y), seen] += 1
    share = np.maximum(np.array([(labels == 0).sum(), (labels == 1).sum()], np.float32), 1)[:, None]
    smoothed = counts / share + 4 / share.max()
    embedding = np.zeros((2 * BUCKETS, DIM), np.float32)
    embedding[:, 0] = np.log(smoothed[1] / smoothed[0]) / 4
    filters = {}
    for width in WIDTHS:
        w = rng.normal(0, 0.1, (width, 2 * DIM, FILTERS)).astype(np.float32)
        w[:, [0, DIM]] = np.abs(w[:, [0, DIM]]) + 1 / width
        filters[width] = w.reshape(width * 2 * DIM, FILTERS)
    size = len(WIDTHS) * FILTERS
    return ToxicityModel(embedding, filters, np.full(size, -0.5, np.float32), np.full(size, 4 / size, np.float32), -1.0)


def train(docs: list[np.ndarray], labels: np.ndarray, epochs: int = 4, batch: int = 32,
          rate: float = 0.01, seed: int = 7) -> ToxicityModel:
    """Fit the network by mini-batch Adam steps; embeddings take plain steps."""
    rng = np.random.default_rng(seed)
    model = _initial_model(docs, labels, rng)
    if len(set(labels.tolist())) < 2:
        return model  # nothing to tell apart
    pad = np.zeros(max(WIDTHS) - 1, np.int64)
    params = [model.bias, model.dense, *model.filters.values()]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = np.array([len(docs[i]) + len(pad) for i in chosen])
            starts = np.cumsum(sizes) - sizes
            codes = np.concatenate([*(x for i in chosen for x in (docs[i], pad)), pad])
            peaks, pooled = [], []
            for r in model._responses(codes):
                where = np.array([s + r[s:s + n].argmax(axis=0) for s, n in zip(starts, sizes)])
                peaks.append(where)
                pooled.append(np.take_along_axis(r, where, axis=0))
            raw = np.hstack(pooled) + model.bias
            hidden = np.maximum(raw, 0)
            p = 1 / (1 + np.exp(-(hidden @ model.dense + model.intercept).clip(-50, 50)))
            error = ((p - labels[chosen]) * balance[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None] * model.dense * (raw > 0)
            grads = [back.sum(axis=0), error @ hidden]
            for k, width in enumerate(WIDTHS):
                g = back[:, k * FILTERS:(k + 1) * FILTERS]
                w = model.filters[width].reshape(width, 2 * DIM, FILTERS)
                dw = np.empty_like(w)
                for offset in range(width):
                    hit = codes[peaks[k] + offset]  # (docs, FILTERS)
                    rows = np.stack([hit >> 20, BUCKETS + (hit & (1 << 20) - 1)], axis=-1)
                    x = model.embedding[rows].reshape(*hit.shape, 2 * DIM)
                    dw[offset] = np.einsum("nf,nfd->df", g, x)
                    dx = g[..., None] * w[offset].T
                    real = hit > 0
                    np.subtract.at(model.embedding, rows[real],
                                   20 * rate * dx[real].reshape(-1, 2, DIM))
                grads.append(dw.reshape(-1, FILTERS))
            model.intercept -= rate * float(error.sum())
            step += 1
            for value, grad, (m, v) in zip(params, grads, moments):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)
    return model


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Cut with the highest F1, in the middle of the gap it lies in; 0 if a class is missing."""
    positives = int(labels.sum())
    if positives in (0, len(labels)):
        return 0.0
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(labels) + 1) + positives)
    cut = int(f1.argmax())
    values = logits[order]
    return float((values[cut] + values[min(cut + 1, len(values) - 1)]) / 2)


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class.

    Documents in the held-out fifth are never read. Labels that are null or
    name no document are ignored; without both classes the model is neutral.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    chosen = [usable.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for y in (0, 1)]
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = (docs.filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
             .select("doc_id", "text", language.alias("lang"))
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = WordBuckets()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "lang": batch["lang"],
                                "words": [c.tobytes() for c in encode_texts(batch["text"], buckets)]})

    sample = (texts.mapInPandas(hashed, "doc_id bigint, toxic int, lang string, words binary")
              .toPandas().sort_values(["doc_id", "toxic"]).reset_index(drop=True))
    words = [np.frombuffer(w, np.int64) for w in sample["words"]]
    toxic = sample["toxic"].to_numpy(np.int64)
    calibrating = np.arange(len(words)) % 5 == 0
    model = train([w for w, c in zip(words, calibrating) if not c], toxic[~calibrating])
    logits = model.logits([w for w, c in zip(words, calibrating) if c])
    known, langs = toxic[calibrating], sample["lang"].to_numpy()[calibrating]
    shift = best_threshold(logits, known)
    model.intercept -= shift  # a score of 0.5 is the best cut over all languages
    for lang in sorted({x for x in langs if x is not None}):
        own = langs == lang
        if known[own].sum() >= 20:
            cut = best_threshold(logits[own] - shift, known[own])
            model.thresholds[lang] = float(1 / (1 + np.exp(-np.clip(cut, -50, 50))))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic``, the decision at the
    threshold of the document's language (0.5 for other languages).

    Whole texts are scored; null and empty texts get the score of no words.
    Repeated rows are scored each; columns beyond id, text and lang are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, own = WordBuckets(), shared.value
        for batch in batches:
            scores = own.scores(encode_texts(batch["text"], buckets))
            limits = np.array([own.thresholds.get(x, 0.5) for x in batch["lang"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "toxic": scores >= limits})

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", language.alias("lang")).mapInPandas(
        score, f"doc_id {id_type}, score double, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model trained on ``labels`` rejects.

    All columns pass through the scoring tasks, so no join brings them back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, model = WordBuckets(), shared.value
        for batch in batches:
            scores = model.scores(encode_texts(batch["text"].to_pylist(), buckets))
            langs = batch["lang"].to_pylist() if "lang" in batch.schema.names else [None] * len(scores)
            keep = [bool(s < model.thresholds.get(x, 0.5)) for s, x in zip(scores, langs)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, flagged where no label was learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
