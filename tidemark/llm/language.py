"""Identify the language of whole texts, words first.

A word seen in training scores by its log frequency in each language.  An
unseen word falls back to its character n-grams: the longest length of which
any n-gram is known decides.  A text's language is the one with the highest
sum over all its words, and its score is that language's share of the
likelihood (0 to 1), every language being equally likely beforehand.

Word counts come from a random sample of labelled rows, drawn per language:
``max_rows`` are shared out evenly, and what a small language leaves over goes
to the larger ones.  No language gets fewer than ``LEAST_ROWS``, unless it has
fewer.  The model then holds the ``max_words`` most frequent
words and ``max_grams`` n-grams of every language, so its size depends on the
number of languages alone and it can be sent to every task.

Defined cases: a null text or one without a letter is ``und`` with score 0, as
is every text when nothing was learned; ties go to the first language in
alphabetical order; a text in an unknown script scores 1 / languages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.encoding import texts_of
from tidemark.session import new_workspace

UNKNOWN = "und"
LONGEST_GRAM = 5
# Rows that are learned from in every language that has them, however many languages there are.
LEAST_ROWS = 30
# Scored words that a worker keeps.
MAX_STORED = 150_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; empty when the text has no letter."""
    words = _WORD.findall(text.lower()) if text else []
    # The pattern also takes number signs such as "²".
    return words if any(c.isalpha() for word in words for c in word) else []


def grams_of(word: str, length: int) -> list[str]:
    """The word's n-grams of one length, with its start and end marked."""
    marked = f" {word} "
    return [marked[k:k + length] for k in range(len(marked) - length + 1)]


class Frequencies:
    """Smoothed log share of each unit among the units of its length class, by language."""

    def __init__(self, languages: list[str], counts: dict[str, dict[str, int]], length_class):
        self.rows = {unit: at for at, unit in enumerate(counts)}
        found = np.array([[c.get(x, 0) for x in languages] for c in counts.values()], float).reshape(len(counts), len(languages))
        classes = np.array([length_class(unit) for unit in counts], int)
        self.scores = np.zeros(found.shape, np.float32)
        for one in np.unique(classes):
            own = classes == one
            self.scores[own] = np.log((found[own] + 0.5) / (found[own].sum(axis=0) + 0.5 * own.sum()))


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, languages: list[str], words: dict[str, dict[str, int]], grams: dict[str, dict[str, int]]):
        self.languages = languages
        self.words = Frequencies(languages, words, lambda unit: 0)
        self.grams = Frequencies(languages, grams, len)

    def score_word(self, word: str) -> np.ndarray:
        """Log frequency by language; by n-grams for an unseen word."""
        if word in self.words.rows:
            return self.words.scores[self.words.rows[word]]
        for length in range(LONGEST_GRAM, 0, -1):
            known = [self.grams.rows[g] for g in grams_of(word, length) if g in self.grams.rows and g != " "]
            if known:
                return self.grams.scores.take(known, axis=0).sum(axis=0) / len(known)
        return np.zeros(len(self.languages), np.float32)


class Predictor:
    """Predicts texts inside one task and keeps the scores of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(model.languages)), np.float32)

    def _row(self, word: str) -> int:
        at = self.rows.get(word)
        if at is None:
            at = len(self.rows)
            if at == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.rows[word] = at
            self.scores[at] = self.model.score_word(word)
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self.rows) > MAX_STORED:
            self.rows.clear()
        try:
            rows = list(map(self.rows.__getitem__, words))
        except KeyError:
            rows = list(map(self._row, words))
        total = self.scores[rows].sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_units(labelled: DataFrame) -> DataFrame:
    """Rows (language, kind, unit, n): words are kind 0, n-grams have their length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), (t for part in texts_of(batch.column(1)) for t in part)):
                words.setdefault(lang, Counter()).update(words_of(text))
            for lang, found in words.items():
                grams: Counter = Counter()
                for word, n in found.items():
                    for length in range(1, LONGEST_GRAM + 1):
                        for gram in grams_of(word, length):
                            grams[gram] += n
                for kinds, units in ((None, found), (len, grams)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(units), pa.string()),
                        pa.array([kinds(u) if kinds else 0 for u in units], pa.int32()),
                        pa.array(units.keys(), pa.string()), pa.array(units.values(), pa.int64()),
                    ], names=["language", "kind", "unit", "n"])

    counted = labelled.mapInArrow(count, "language string, kind int, unit string, n long")
    return counted.groupBy("language", "kind", "unit").agg(F.sum("n").alias("n"))


def sampled_shares(rows: dict[str, int], max_rows: int) -> dict[str, float]:
    """Share of each language's rows to learn from, given how many it has."""
    shares, left = {}, float(max_rows)
    for at, (language, n) in enumerate(sorted(rows.items(), key=lambda item: item[1])):
        taken = min(n, max(LEAST_ROWS, left / (len(rows) - at)))
        shares[language] = taken / n
        left -= taken
    return shares


def train(labelled: DataFrame, max_rows: int = 6_000, max_words: int = 15_000, max_grams: int = 15_000,
          text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from labelled rows; rows without text or language are left out."""
    rows = labelled.select(F.col(language_column).cast("string").alias("language"),
                           F.col(text_column).cast("string").alias("text")).where("language is not null and text is not null")
    shares = sampled_shares({r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}, max_rows)
    if any(share < 1 for share in shares.values()):
        rows = rows.sampleBy("language", shares, seed=17)
    spark = labelled.sparkSession
    path = new_workspace(spark, "language-units")
    _count_units(rows.repartition(spark.sparkContext.defaultParallelism)).write.parquet(path)
    own = Window.partitionBy("language", F.col("kind") > 0).orderBy(F.desc("n"), "unit")
    units = spark.read.parquet(path).withColumn("rank", F.row_number().over(own)).groupBy("kind", "unit").agg(
        F.min("rank").alias("rank"), F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("by_language"))

    def most_frequent(condition: str, limit: int) -> dict[str, dict[str, int]]:
        return {r["unit"]: r["by_language"] for r in units.where(condition).where(F.col("rank") <= limit).orderBy("rank", "unit").collect()}

    words, grams = most_frequent("kind = 0", max_words), most_frequent("kind > 0", max_grams)
    return LanguageModel(sorted({x for found in words.values() for x in found}), words, grams)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score``; only the text is used."""
    source = docs.select(*keep, F.col(text_column).cast("string").alias("_text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(model)
        for batch in batches:
            found = [predictor.predict(text) for texts in texts_of(batch.columns[-1]) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=schema.names)

    return source.mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents in a known language, with all their columns.

    At a score of one half, the language is likelier than all others together.
    """
    at = docs.columns.index(text_column)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(model)
        for batch in batches:
            found = (predictor.predict(text) for texts in texts_of(batch.column(at)) for text in texts)
            yield batch.filter(pa.array([lang != UNKNOWN and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(pick, docs.schema)
