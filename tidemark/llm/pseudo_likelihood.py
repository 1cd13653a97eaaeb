"""Score documents by masked pseudo-likelihood.

A small network sees two tokens on either side of a hidden token and predicts
it: context embeddings, one hidden layer, then the token's class and the token
within its class.  A document's score is the sum of the log-probabilities of
all its tokens, each predicted from both sides.

Tokens are those of a tokenizer file that can write any text, so each has a
probability and a context of its own.  Training is data-parallel: copies of the
network are trained in numpy on parts of the corpus, once on every token of
each document, and averaged in groups on the executors.  There is about
a copy for every ``COPY_TOKENS`` tokens, so what is gathered grows with the corpus, while
no task or driver holds more than ``MERGE`` slices of copies or one network.

Defined cases: a document without text has 0 tokens, a sum of 0 and a null
mean; repeated rows are trained on and scored once each; an empty table gives
an empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.encoding import encoder_of, texts_of
from tidemark.session import new_workspace

HIDDEN = 32
SIDES = (-2, -1, 1, 2)
STEP = 8192
RATE = 0.1
# Squared gradient that a weight starts with: about that of one token in a step.
FIRST_SQUARE = 1e-7
COPY_TOKENS = 4_000_000
MERGE = 64
# Weights in one row, so that copies are averaged slice by slice.
SLICE = 1 << 18


class Network:
    """The network's weights, with training and scoring.

    Token ids are below ``n_tokens``; ``n_tokens`` itself stands for places
    beyond a text's ends.
    """

    def __init__(self, n_tokens: int, packed: bytes | None = None):
        self.per_class = math.isqrt(n_tokens - 1) + 1
        classes = -(-n_tokens // self.per_class)
        shapes = {"context": (len(SIDES), n_tokens + 1, HIDDEN), "hidden": (HIDDEN,), "to_class": (HIDDEN, classes),
                  "class_bias": (classes,), "to_word": (classes, HIDDEN, self.per_class), "word_bias": (classes, self.per_class)}
        sizes = [math.prod(shape) for shape in shapes.values()]
        if packed is None:
            self.flat = first_weights(sum(sizes))
        else:
            self.flat = np.frombuffer(packed, np.float32)
        ends = np.cumsum(sizes)
        self.at = {name: (slice(end - size, end), shape) for (name, shape), size, end in zip(shapes.items(), sizes, ends)}
        self.w = self._named(self.flat)
        self.squares: dict[str, np.ndarray] = {}

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        return {name: flat[place].reshape(shape) for name, (place, shape) in self.at.items()}

    def _hidden(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        total = self.w["hidden"] + self.w["context"][0][tokens[places + SIDES[0]]]
        for k, side in enumerate(SIDES[1:], 1):
            total += self.w["context"][k][tokens[places + side]]
        return np.tanh(total)

    def log_probabilities(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each place, from the tokens around it."""
        order = np.argsort(tokens[places], kind="stable")
        places = places[order]
        hidden = self._hidden(tokens, places)
        classes, words = np.divmod(tokens[places], self.per_class)
        found = _log_shares(hidden @ self.w["to_class"] + self.w["class_bias"], classes)
        for one, own in _runs(classes):
            found[own] += _log_shares(hidden[own] @ self.w["to_word"][one] + self.w["word_bias"][one], words[own])
        in_place = np.empty_like(found)
        in_place[order] = found
        return in_place

    def train(self, tokens: np.ndarray, places: np.ndarray) -> None:
        """One gradient step on the tokens at the given places."""
        places = places[np.argsort(tokens[places], kind="stable")]
        hidden = self._hidden(tokens, places)
        classes, words = np.divmod(tokens[places], self.per_class)
        error = _errors(hidden @ self.w["to_class"] + self.w["class_bias"], classes, len(places))
        back = error @ self.w["to_class"].T
        self._move("to_class", ..., hidden.T @ error)
        self._move("class_bias", ..., error.sum(axis=0))
        for one, own in _runs(classes):
            error = _errors(hidden[own] @ self.w["to_word"][one] + self.w["word_bias"][one], words[own], len(places))
            back[own] += error @ self.w["to_word"][one].T
            self._move("to_word", one, hidden[own].T @ error)
            self._move("word_bias", one, error.sum(axis=0))
        back *= 1 - hidden * hidden
        self._move("hidden", ..., back.sum(axis=0))
        for k, side in enumerate(SIDES):
            near = tokens[places + side]
            order = np.argsort(near, kind="stable")
            near = near[order]
            starts = np.flatnonzero(np.append(True, near[1:] != near[:-1]))
            self._move("context", (k, near[starts]), np.add.reduceat(back[order], starts, axis=0))

    def moved(self) -> np.ndarray:
        """How far training moved each weight: 0 for tokens it never met, so these take no space once compressed."""
        return self.flat - first_weights(len(self.flat))

    def _move(self, name: str, rows, gradient: np.ndarray) -> None:
        """Move some rows of a weight against their gradient, less the more they have moved."""
        if not self.squares:
            self.squares = self._named(np.full_like(self.flat, FIRST_SQUARE))
        squares = self.squares[name][rows] + gradient * gradient
        self.squares[name][rows] = squares
        self.w[name][rows] -= RATE * gradient / np.sqrt(squares)


def first_weights(size: int) -> np.ndarray:
    """The weights that every copy of a network starts with."""
    return np.random.default_rng(1).standard_normal(size, np.float32) * np.float32(0.1)


def _log_shares(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of the chosen column in each row."""
    values -= values.max(axis=1, keepdims=True)
    picked = values[np.arange(len(values)), chosen]
    return picked - np.log(np.exp(values, out=values).sum(axis=1))


def _errors(values: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """Gradient of the mean loss over ``n`` places by the values before the softmax."""
    values -= values.max(axis=1, keepdims=True)
    np.exp(values, out=values)
    values /= values.sum(axis=1, keepdims=True)
    values[np.arange(len(values)), chosen] -= 1
    values /= n
    return values


def _runs(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each class in a sorted array, with its places."""
    starts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1])).tolist() if len(classes) else []
    for start, end in zip(starts, [*starts[1:], len(classes)]):
        yield int(classes[start]), slice(start, end)


def _joined(texts: list[bytes], n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of several texts with gaps between them, the places of the tokens, and each text's token count."""
    kind = np.min_scalar_type(n_tokens)
    counts = np.array([len(text) // kind.itemsize for text in texts], np.int64)
    places = np.arange(counts.sum()) + np.repeat(2 * np.arange(1, len(texts) + 1), counts)
    joined = np.full(len(places) + 2 * len(texts) + 2, n_tokens, kind)
    joined[places] = np.frombuffer(b"".join(texts), kind)
    return joined, places, counts


def encode(docs: DataFrame, tokenizer: str, n_tokens: int) -> DataFrame:
    """Rows (doc_id, n_tokens, ids), written once and read by training and scoring."""
    kind = np.min_scalar_type(n_tokens)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            found = [np.frombuffer(x, np.uint32).astype(kind).tobytes()
                     for x in encoder.encode_all(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // kind.itemsize for x in found], pa.int64()), pa.array(found, pa.binary())],
                names=schema.names)

    path = new_workspace(docs.sparkSession, "likelihood-tokens")
    docs.mapInArrow(ids, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def train_on(network: Network, texts: list[bytes], n_tokens: int) -> int:
    """Train once on every token of some texts; returns the number of steps."""
    tokens, places, _ = _joined(texts, n_tokens)
    steps = -(-len(places) // STEP)
    for k in range(steps):
        # Every step takes tokens from all of the texts.
        network.train(tokens, places[k::steps])
    return steps


def copies_for(total: int) -> int:
    """Copies of the network for a corpus of ``total`` tokens, the same on every cluster."""
    return -(-total // COPY_TOKENS)


def train(encoded: DataFrame, n_tokens: int) -> bytes | None:
    """Train copies of the network on parts of the corpus and average them; None without any token."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, steps = Network(n_tokens), 0
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                steps += train_on(network, texts, n_tokens)
        moved = network.moved() if steps else np.zeros(0, np.float32)
        for k in range(-(-len(moved) // SLICE)):
            yield _slice(TaskContext.get().partitionId(), k, steps, moved[k * SLICE:(k + 1) * SLICE])

    def merge(table: pa.Table) -> pa.Table:
        steps = table.column("steps").to_numpy()
        total = sum(n * np.frombuffer(packed.as_py(), np.float32).astype(float) for n, packed in zip(steps, table.column("weights")))
        part, k = table.column("part")[0].as_py() // MERGE, table.column("slice")[0].as_py()
        return pa.Table.from_batches([_slice(part, k, int(steps.sum()), (total / steps.sum()).astype(np.float32))])

    total = encoded.agg(F.sum("n_tokens")).first()[0]
    if not total:
        return None
    fields = "part long, slice long, steps long, weights binary"
    left = copies_for(total)
    copies = encoded.select("ids").repartition(left).mapInArrow(fit, fields)
    while left > 1:
        copies = copies.groupBy(F.floor(F.col("part") / MERGE), "slice").applyInArrow(merge, fields)
        left = -(-left // MERGE)
    moved = np.frombuffer(b"".join(row["weights"] for row in sorted(copies.collect(), key=lambda row: row["slice"])), np.float32)
    return (first_weights(len(moved)) + moved).tobytes()


def _slice(part: int, k: int, steps: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int64()), pa.array([k], pa.int64()), pa.array([steps], pa.int64()), pa.array([weights.tobytes()], pa.binary())],
        names=["part", "slice", "steps", "weights"])


def score_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Train on all documents and score each: ``doc_id``, ``n_tokens``, ``log_likelihood``, ``mean_log_likelihood``."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    n_tokens = encoder_of(tokenizer).tokenizer.get_vocab_size()
    encoded = encode(source, tokenizer, n_tokens)
    packed = train(encoded, n_tokens)
    schema = T.StructType([
        source.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("mean_log_likelihood", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(n_tokens, packed)
        for batch in batches:
            sums = []
            for texts in texts_of(batch.column(2), 64):
                tokens, places, counts = _joined(texts, n_tokens)
                found = np.zeros(len(places))
                for start in range(0, len(places), 2 * STEP):
                    part = places[start:start + 2 * STEP]
                    found[start:start + 2 * STEP] = network.log_probabilities(tokens, part)
                sums.append(np.bincount(np.repeat(np.arange(len(counts)), counts), found, minlength=len(counts)))
            total, counts = np.concatenate([np.zeros(0), *sums]), batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(total, pa.float64()),
                 pa.array(total / np.maximum(counts, 1), pa.float64(), mask=counts == 0)], names=schema.names)

    return encoded.mapInArrow(score, schema)
