"""Text quality scores from a factorisation machine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.language import SAMPLE_STEPS, adam, batches_of
from sirenscope.llm.tables import fold, table
from sirenscope.llm.words import LOWER, encode_words, hash_words, row_of, slices, split_words

WORD_FEATURES = 1 << 15
BINS = 32
FACTORS = 8
# Bound of the training sample, in labelled texts.
TRAINING_TEXTS = 8_000
THRESHOLD = 0.3
# Kinds of bytes whose shares of a text describe its structure.
KINDS = {
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t",
    "line end": b"\n",
    "sentence mark": b".,;:?'\"()-",
    "other mark": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes({*range(32), 127} - {9, 10}),
}
STATISTICS = len(KINDS) + 3


def structure(texts: pa.Array, starts: np.ndarray, words: pa.Array, codes: np.ndarray) -> np.ndarray:
    """Bin of each structure statistic of each text: shares of byte kinds, size, word length, repeated words."""
    data = [b"" if not t.is_valid else t.as_buffer().to_pybytes() for t in texts]
    sizes = np.array([len(d) for d in data])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    kind = np.zeros(256, np.uint8)
    for number, chars in enumerate(KINDS.values(), 1):
        kind[list(chars)] = number
    kinds = kind[np.frombuffer(b"".join(data), np.uint8)]
    shares = [np.diff(np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int64)])[ends]) / np.maximum(sizes, 1) for k in range(1, len(KINDS) + 1)]
    counts = np.diff(starts)
    rows = row_of(starts)
    distinct = np.bincount(np.unique(rows * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1), minlength=len(sizes))
    level = lambda share: np.minimum(BINS - 1, np.ceil(2 * np.log2(1 + 1000 * share)))
    columns = [level(s) for s in shares]
    columns += [np.minimum(BINS - 1, np.log2(1 + sizes)), np.minimum(BINS - 1, sizes / np.maximum(counts, 1)), level(1 - distinct / np.maximum(counts, 1))]
    return np.stack(columns, axis=1).astype(np.int64)


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of all texts: where each text's start, feature numbers and values.

    Hashed words have length one together; each statistic and each numeric
    metadata column (null: a bin of its own) sets one bin.
    """
    starts, words = split_words(texts, LOWER)
    codes, distinct = encode_words(words)
    buckets = (hash_words(distinct) % np.uint64(WORD_FEATURES)).astype(np.int64)
    pairs, counts = np.unique(row_of(starts) * WORD_FEATURES + buckets[codes], return_counts=True)
    rows, numbers = np.divmod(pairs, WORD_FEATURES)
    weights = np.log1p(counts)
    weights /= np.sqrt(np.bincount(rows, weights**2, minlength=len(texts)))[rows]

    bins = [structure(texts, starts, words, codes)]
    for column in metadata:
        values = column.cast(pa.float64()).to_numpy(zero_copy_only=False)
        size = np.log2(1 + np.abs(np.nan_to_num(values, posinf=0, neginf=0)))
        bins.append(np.where(np.isfinite(values), np.minimum(1 + size, BINS - 1), 0).astype(np.int64)[:, None])
    binned = np.concatenate(bins, axis=1)
    binned += WORD_FEATURES + BINS * np.arange(binned.shape[1])
    all_rows = np.concatenate([rows, np.repeat(np.arange(len(texts)), binned.shape[1])])
    order = np.argsort(all_rows, kind="stable")
    numbers = np.concatenate([numbers, binned.ravel()])[order]
    values = np.concatenate([weights, np.full(binned.size, binned.shape[1] ** -0.5)])[order]
    return np.searchsorted(all_rows[order], np.arange(len(texts) + 1)), numbers, values.astype(np.float32)


@dataclass
class FactorisationMachine:
    """A linear model plus pairwise interactions of low rank."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, starts: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each row before the logistic function, and its factors' sums.

        All pairs' interactions together are half of the squared sum minus the
        sum of squares, so the time is linear in the number of features.
        """
        scaled = self.factors[numbers] * values[:, None]
        total = np.add.reduceat(scaled, starts[:-1], axis=0)
        squares = np.add.reduceat((scaled**2).sum(axis=1), starts[:-1])
        linear = np.add.reduceat(self.weights[numbers] * values, starts[:-1])
        return self.bias[0] + linear + 0.5 * ((total**2).sum(axis=1) - squares), total

    def score(self, starts: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return logistic(self.sums(starts, numbers, values)[0])

    def gradients(self, starts: np.ndarray, numbers: np.ndarray, values: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        scores, total = self.sums(starts, numbers, values)
        error = (logistic(scores) - labels) / len(labels)
        rows = row_of(starts)
        push = error[rows] * values
        weights, factors = 1e-5 * self.weights, 1e-5 * self.factors
        np.add.at(weights, numbers, push)
        np.add.at(factors, numbers, push[:, None] * (total[rows] - self.factors[numbers] * values[:, None]))
        return [error.sum(keepdims=True), weights, factors]


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", metadata: tuple[str, ...] = ()
) -> FactorisationMachine:
    """Fit the machine on a bounded sample of labelled texts; without any, all scores are one half.

    Null labels and keys are not used; a label counts once for each row with its key.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("double").alias("label")).dropna()
    share = TRAINING_TEXTS * SAMPLE_STEPS / max(1, known.count())
    known = known.filter(F.pmod(F.xxhash64("key"), F.lit(SAMPLE_STEPS)) < share)
    rows = _inputs(docs.withColumn("key", docs[key]), text, metadata, "key").join(known, "key")
    columns = [f"meta_{i}" for i in range(len(metadata))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            starts, numbers, values = features(batch.column("text"), [batch.column(c) for c in columns])
            cells = [pa.array([a[s:e].tobytes() for s, e in zip(starts, starts[1:])], pa.binary()) for a in (numbers.astype(np.int32), values)]
            yield pa.record_batch([batch.column("key").cast(pa.string()), *cells, batch.column("label")], ["key", "numbers", "values", "label"])

    taken = rows.mapInArrow(run, "key string, numbers binary, values binary, label double").toPandas().sort_values(["key", "numbers"])
    rng = np.random.default_rng(7)
    size = WORD_FEATURES + BINS * (STATISTICS + len(metadata))
    machine = FactorisationMachine(np.zeros(1), np.zeros(size), rng.normal(0, 0.01, (size, FACTORS)))
    move = adam([machine.bias, machine.weights, machine.factors], rate=0.01)
    numbers = [np.frombuffer(x, np.int32) for x in taken["numbers"]]
    values = [np.frombuffer(x, np.float32) for x in taken["values"]]
    answers = taken["label"].to_numpy()
    for part in batches_of(len(answers), rng):
        starts = np.concatenate([[0], np.cumsum([len(numbers[i]) for i in part])])
        move(machine.gradients(starts, np.concatenate([numbers[i] for i in part]), np.concatenate([values[i] for i in part]), answers[part]))
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine, key: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and quality ``score`` (0 to 1) of each row's whole text; null texts count as empty."""
    columns = [f"meta_{i}" for i in range(len(metadata))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = machine.score(*features(batch.column("text"), [batch.column(c) for c in columns]))
            yield pa.record_batch([batch.column("key"), pa.array(scores, pa.float64())], ["key", "score"])

    rows = _inputs(docs.withColumn("key", docs[key]), text, metadata, "key")
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def _inputs(docs: DataFrame, text: str, metadata: tuple[str, ...], *more: str) -> DataFrame:
    numbers = [docs[name].cast("double").alias(f"meta_{i}") for i, name in enumerate(metadata)]
    return docs.select(*more, docs[text].alias("text"), *numbers)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    machine = train_quality_model(docs, labels.filter(~held_out), metadata=("n_chars",))
    scores = score_quality(docs, machine, metadata=("n_chars",))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
