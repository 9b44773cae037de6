"""Language identification by words, with character n-grams for unknown ones.

A model counts words and their n-grams per language in a sample of labelled
texts. A text's words are looked up one by one: a known word scores by its log
frequency in each language. For any other word, the longest n-grams of which
the model knows some decide; shorter ones are tried only if it knows none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 5
# Text that is learned from, per language: whole documents, this many characters in all on average.
SAMPLE_CHARS = 1_000_000
KNOWN_FROM = 3       # occurrences that make a word or n-gram known
LONGEST_WORD = 40    # longer runs of letters are no words to learn
REMEMBERED = 300_000  # words whose scores a worker keeps

WORD = r"\p{L}[\p{L}\p{M}]*"


def _words(text: str = "text") -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _count_grams(words: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of all n-grams of up to ``LONGEST_GRAM`` characters in counted words between blanks."""
    for batch in words:
        counts: Counter[tuple[str, str]] = Counter()
        for lang, word, n in zip(batch["lang"], batch["text"], batch["n"]):
            framed = f" {word} "
            for size in range(1, LONGEST_GRAM + 1):
                for at in range(len(framed) - size + 1):
                    counts[lang, framed[at:at + size]] += n
        yield pd.DataFrame([(lang, gram, len(gram), n) for (lang, gram), n in counts.items()],
                           columns=["lang", "text", "size", "n"])


class LanguageModel:
    """Log frequencies of known words and n-grams, one row each and one column per language.

    ``counts`` has ``text``, ``size`` (0 for a whole word, else the length of an n-gram) and ``n``, the
    occurrences in each of ``languages``.
    """

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        self.languages = languages
        n = np.array(counts["n"].tolist(), np.float64).reshape(len(counts), len(languages))
        size = counts["size"].to_numpy(np.int64)
        totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
        np.add.at(totals, size, n)
        scores = np.log((n + 0.5) / (totals[size] + 1)).astype(np.float32)
        self.scores = scores[size == 0]
        self.words = {text: row for row, text in enumerate(counts["text"][size == 0])}
        self.grams = dict(zip(counts["text"][size > 0], scores[size > 0].tolist()))

    @cached_property
    def memory(self) -> WordScores:
        """Scores of the words seen so far; a Python worker keeps them from task to task."""
        return WordScores(self)

    def guess(self, word: str) -> list[float]:
        """Scores of an unknown word by the longest of its n-grams that are known; equal if none is."""
        framed = f" {word} "
        for size in range(LONGEST_GRAM, 0, -1):
            scores = map(self.grams.get, [framed[at:at + size] for at in range(len(framed) - size + 1)])
            found = [known for known in scores if known]
            if found:
                return [sum(scores) / len(found) for scores in zip(*found)]
        return [0.0] * len(self.languages)


class WordScores(dict):
    """Row number of every word seen so far; an unknown word gets its row when it is first asked for."""

    def __init__(self, model: LanguageModel, remembered: int = REMEMBERED):
        super().__init__(model.words)
        self.model, self.remembered = model, remembered
        self.table = np.zeros((len(model.scores) + remembered, len(model.languages)), np.float32)
        self.table[:len(model.scores)] = model.scores
        self.used = len(model.scores)

    def __missing__(self, word: str) -> int:
        self.table[self.used] = self.model.guess(word)
        self[word] = self.used
        self.used += 1
        return self[word]

    def forget(self) -> None:
        self.clear()
        self.update(self.model.words)
        self.used = len(self.model.scores)

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language of a whole text and its share among all languages, by the mean score of a word."""
        words = regex.findall(WORD, (text or "").lower())
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.model.languages))
        step = min(self.remembered, 100_000)
        for at in range(0, len(words), step):
            if self.used + step > len(self.table):
                self.forget()
            total += self.table[[self[word] for word in words[at:at + step]]].sum(axis=0, dtype=np.float64)
        share = np.exp((total - total.max()) / len(words))
        best = int(total.argmax())
        return self.model.languages[best], float(share[best] / share.sum())


def fit_languages(docs: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Of a language with more text than ``sample_chars``, whole documents are chosen by a hash of
    their text so that about that much is read. This bounds the model whatever the corpus size.
    """
    labelled = docs.filter("text is not null and lang is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    rate = F.lit(sample_chars) / F.greatest("chars", F.lit(1))
    words = (labelled.join(F.broadcast(sizes), "lang")  # one row per language
             .filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rate * 1_000_000)
             .select("lang", F.explode(_words()).alias("text"))
             .filter(F.length("text") <= LONGEST_WORD)
             .groupBy("lang", "text").agg(F.count(F.lit(1)).alias("n")))
    grams = words.mapInPandas(_count_grams, "lang string, text string, size int, n long")
    languages = sorted(row["lang"] for row in sizes.select("lang").collect())
    counts = (words.withColumn("size", F.lit(0)).unionByName(grams).groupBy("size", "text")
              .agg(F.array(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]).alias("n"),
                   F.sum("n").alias("all"))
              .filter(F.col("all") >= KNOWN_FROM).select("size", "text", "n"))
    return LanguageModel(languages, counts.toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A null text, or one without a letter, is ``und`` with score 0, and so is every text if the
    model has learned no language. Repeated rows are judged each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = shared.value.memory
        for batch in batches:
            judged: Iterable[tuple[str, float]] = map(scores.identify, batch["text"])
            languages, shares = zip(*judged) if len(batch) else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": languages, "score": shares})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(identify, f"doc_id {id_type}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of all documents that the language query does not learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, flagged where no label was learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(docs, fit_languages(docs.filter(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
