"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.tables import fold, table
from sirenscope.llm.words import row_of, slices

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # per width
DIMENSIONS = 8
# Bounds of the training sample: texts of each language, and windows of each text.
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 6
# The network has an output for each language; these many are learnt, those with the most texts.
MOST_LANGUAGES = 1_000
EPOCHS = 8
LEAST_STEPS = 1_000
BATCH = 64
SAMPLE_STEPS = 1_000_000


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts, lower-cased, as zero-padded windows of bytes, and where each text's windows start."""
    lower = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    counts = -(-sizes // WINDOW)
    starts = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(int(starts[-1]) * WINDOW, np.uint8)
    # Text by text: an index of all bytes would take many times their memory.
    for text, at, size in zip(lower, starts * WINDOW, sizes):
        if size:
            windows[at : at + size] = np.frombuffer(text.as_buffer(), np.uint8)
    return windows.reshape(-1, WINDOW), starts


@dataclass
class ByteNetwork:
    """Byte embedding, filters of several widths, maximum over the window, softmax."""

    languages: list[str]
    embedding: np.ndarray  # 256 x DIMENSIONS
    filters: np.ndarray  # max(WIDTHS) * DIMENSIONS x filters; narrower filters end in zeros
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        total = FILTERS * len(WIDTHS)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        filters = draw(max(WIDTHS) * DIMENSIONS, total) * cls.mask()
        return cls(languages, draw(256, DIMENSIONS), filters, np.zeros(total, np.float32), draw(total, len(languages)), np.zeros(len(languages), np.float32))

    @staticmethod
    def mask() -> np.ndarray:
        taps = np.repeat(np.arange(max(WIDTHS)), DIMENSIONS)
        return (taps[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)

    def columns(self, windows: np.ndarray) -> np.ndarray:
        """Every position's bytes, embedded side by side."""
        n, width = len(windows), max(WIDTHS)
        vectors = self.embedding[windows].reshape(n, -1)
        seen = np.lib.stride_tricks.sliding_window_view(vectors, width * DIMENSIONS, axis=1)[:, ::DIMENSIONS]
        return np.ascontiguousarray(seen)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        found = np.empty((len(windows), len(self.bias)), np.float32)
        for at in range(0, len(windows), BATCH):
            found[at : at + BATCH] = (self.columns(windows[at : at + BATCH]) @ self.filters).max(axis=1)
        return softmax(np.maximum(found + self.bias, 0) @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Cross-entropy gradients in the order of the network's arrays."""
        columns = self.columns(windows)
        signals = columns @ self.filters
        best = signals.argmax(axis=1)
        rows, units = np.arange(len(windows))[:, None], np.arange(len(self.bias))
        pooled = np.maximum(signals[rows, best, units] + self.bias, 0)
        error = softmax(pooled @ self.output + self.output_bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.output.T) * (pooled > 0)
        filters = np.einsum("nu,nuc->cu", back, columns[rows, best]) * self.mask()
        embedding = np.zeros_like(self.embedding)
        taps = np.arange(max(WIDTHS))
        touched = windows[rows[:, :, None], best[:, :, None] + taps]
        np.add.at(embedding, touched, (back[:, :, None] * self.filters.T).reshape(*touched.shape, DIMENSIONS))
        return [embedding, filters, back.sum(0), pooled.T @ error, error.sum(0)]

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Language and score of each whole text: its windows' mean probabilities, weighted by their bytes."""
        windows, starts = byte_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        sizes = np.count_nonzero(windows, axis=1)
        np.add.at(total, row_of(starts), self.probabilities(windows) * sizes[:, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        names = pa.array(self.languages, pa.string()).take(pa.array(total.argmax(axis=1)))
        return pc.if_else(known, names, UNDETERMINED), np.where(known.to_numpy(zero_copy_only=False), total.max(axis=1), 0.0).clip(0, 1)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def adam(arrays: list[np.ndarray], rate: float):
    """A function that moves ``arrays`` against the gradients given to it."""
    means, squares, step = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays], 0

    def move(gradients: list[np.ndarray]) -> None:
        nonlocal step
        step += 1
        for array, gradient, mean, square in zip(arrays, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            array -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    return move


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", most_languages: int = MOST_LANGUAGES) -> ByteNetwork | None:
    """Fit the network on a bounded sample of each language's distinct texts; None if no text has a language.

    Rows without a language or without letters are not used. Of more than
    ``most_languages`` languages, those with the most distinct texts are learnt.
    """
    rows = docs.select(docs[text].alias("text"), docs[lang].alias("lang")).filter("lang is not null and text rlike '\\\\p{L}'")
    # Copies of a text are drawn together, so they count once.
    counts = rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    counts = counts.orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not counts:
        return None
    shares = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], TEXTS_PER_LANGUAGE * SAMPLE_STEPS / row["count"])))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_STEPS)) < shares[F.col("lang")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            windows, starts = byte_windows(batch.column("text"))
            picks = [np.unique(np.linspace(a, b - 1, WINDOWS_PER_TEXT).astype(int)) for a, b in zip(starts, starts[1:])]
            owners = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
            chosen = [windows[i].tobytes() for p in picks for i in p]
            yield pa.record_batch([pa.array(chosen, pa.binary()), batch.column("lang").take(pa.array(owners))], ["bytes", "lang"])

    taken = sample.dropDuplicates(["text", "lang"]).mapInArrow(cut, "bytes binary, lang string").toPandas()
    if taken.empty:
        return None
    taken = taken.sort_values(["lang", "bytes"])
    windows = np.frombuffer(b"".join(taken["bytes"]), np.uint8).reshape(-1, WINDOW)
    languages, labels = np.unique(taken["lang"].to_numpy(str), return_inverse=True)
    rng = np.random.default_rng(7)
    network = ByteNetwork.start(languages.tolist(), rng)
    move = adam([network.embedding, network.filters, network.bias, network.output, network.output_bias], rate=0.005)
    for part in batches_of(len(windows), rng):
        move(network.gradients(windows[part], labels[part]))
    return network


def batches_of(rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Row numbers of each training step: all rows in a new order for EPOCHS times, or more often if they are few."""
    for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // max(1, rows)))):
        order = rng.permutation(rows)
        yield from (order[at : at + BATCH] for at in range(0, rows, BATCH))


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of those names.

    Null texts, texts without letters and, without a network, all texts are
    ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(text)
            if network is None:
                found, scores = pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
            else:
                found, scores = network.classify(texts)
            yield pa.record_batch([*batch.columns, found, pa.array(scores, pa.float64())], [*names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    network = train_language_model(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")
