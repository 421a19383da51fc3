"""Passages of benchmark items inside a corpus, found through a stored positional index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.tables import small_batches, table
from sirenscope.llm.words import ALPHANUMERIC, encode_words, list_array, row_of, slices, split_words
from sirenscope.session import fresh_dir, materialize

WINDOW = 10
# Text that one index segment covers at most (or a single document).
SEGMENT_BYTES = 8 << 20
# Words of benchmark items that are searched for, and so sent to the tasks, at a time.
BLOCK_WORDS = 400_000
PIECE_WORDS = 20_000
# Candidate places that a task compares at a time.
CANDIDATES = 2_000_000


def build_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Store the postings of every word of every text in the new folder ``path``.

    Each row is a segment: some documents with their numbers of words, the
    segment's terms, each term's count, and its word positions counted through
    the segment (ascending, as differences within a term). Null texts have no
    words. Documents are read once and are not shuffled.

    A row is as large as its segment, so each is written by itself: neither
    writers nor readers hold more than one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            starts, words = split_words(batch.column("text"), ALPHANUMERIC)
            codes, terms = encode_words(words)
            places = np.argsort(codes, kind="stable")
            counts = np.bincount(codes, minlength=len(terms))
            steps = np.diff(places, prepend=0)
            first = np.cumsum(counts) - counts
            steps[first] = places[first]
            row = np.array([0, batch.num_rows])
            yield pa.record_batch(
                [
                    pa.array([(part << 32) + number]),
                    list_array(row, batch.column("key")),
                    list_array(row, np.diff(starts)),
                    list_array(np.array([0, len(terms)]), pa.array(terms, pa.string())),
                    list_array(np.array([0, len(terms)]), counts.astype(np.int32)),
                    pa.array([steps.astype("<i4").tobytes()], pa.binary()),
                ],
                ["segment", "keys", "sizes", "terms", "counts", "steps"],
            )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"segment long, keys array<{kind}>, sizes array<long>, terms array<string>, counts array<int>, steps binary"
    with small_batches(docs.sparkSession, SEGMENT_BYTES):
        rows.mapInArrow(run, schema).write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(path)


@dataclass
class Windows:
    """Runs of consecutive item words to look for, as numbers of ``terms`` (-1 after a short run's end)."""

    terms: pa.Array
    words: np.ndarray
    items: np.ndarray


def make_windows(pieces: list[tuple[str, list[str]]], size: int) -> Windows:
    """Every run of ``size`` words of each piece; a shorter piece is one run."""
    starts = np.concatenate([[0], np.cumsum([len(words) for _, words in pieces])])
    codes, terms = encode_words(pa.array([w for _, words in pieces for w in words], pa.string()))
    padded = np.concatenate([codes, np.full(size, -1, codes.dtype)])
    at, row = np.arange(len(codes)), row_of(starts)
    ends, begins = starts[1:][row], starts[:-1][row]
    at = at[(at + size <= ends) | (at == begins)]
    places = at[:, None] + np.arange(size)
    words = np.where(places < ends[at][:, None], padded[places], -1)
    return Windows(pa.array(terms, pa.string()), words, np.array([item for item, _ in pieces], object)[row[at]])


class Segment:
    """One stored row of the index, ready for searching."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.sizes = np.asarray(row["sizes"].values)
        self.terms = row["terms"].values
        self.counts = np.asarray(row["counts"].values).astype(np.int64)
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        self.first = np.cumsum(self.counts) - self.counts
        total = np.cumsum(np.frombuffer(row["steps"].as_py(), "<i4"), dtype=np.int64)
        base = total[self.first] - np.frombuffer(row["steps"].as_py(), "<i4")[self.first] if len(self.first) else total
        self.places = total - np.repeat(base, self.counts)
        self.span = int(self.ends[-1]) + 1
        # Ascending over all terms, so that one search looks up any term's postings.
        self.postings = np.repeat(np.arange(len(self.counts)), self.counts) * self.span + self.places

    def next_place(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first position of each term at or after each place; the segment's end if there is none."""
        at = np.searchsorted(self.postings, terms * self.span + places)
        found = self.postings[np.minimum(at, len(self.postings) - 1)] - terms * self.span
        return np.where((at < len(self.postings)) & (found < self.span) & (found >= places), found, self.span)

    def find(self, windows: Windows, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, start, end) of every match.

        A window's rarest term gives candidate places; the other terms'
        postings, shifted by their place in the window, are intersected with
        these from the next rarest on. With ``slop``, all its terms must lie
        within that many words more than the window has, in any order.
        """
        numbers = pc.fill_null(pc.index_in(windows.terms, value_set=self.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        used = windows.words >= 0
        terms = np.where(used, numbers[windows.words], -2)
        alive = np.flatnonzero((terms != -1).all(axis=1)) if len(self.postings) else np.zeros(0, np.int64)
        terms, used = terms[alive], used[alive]
        counts = np.where(used, self.counts[terms], np.iinfo(np.int64).max)
        order = np.argsort(counts, axis=1, kind="stable")
        lengths, rarest = used.sum(axis=1), counts.min(axis=1, initial=np.iinfo(np.int64).max)
        found = [np.zeros((3, 0), np.int64)]
        batch = np.cumsum(np.minimum(rarest, self.span)) // CANDIDATES
        for rows in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(batch)) + 1):
            row = np.repeat(rows, rarest[rows])
            lead = order[row, 0]
            within = np.arange(len(row)) - np.repeat(np.cumsum(rarest[rows]) - rarest[rows], rarest[rows])
            places = self.places[self.first[terms[row, lead]] + within]
            if slop:
                row, start, end = self._near(row, places, terms, lengths, slop)
            else:
                start = places - lead
                for step in range(1, terms.shape[1]):
                    offset = order[row, step]
                    term = terms[row, offset]
                    fits = (term < 0) | ((start >= 0) & (self.next_place(term, start + offset) == start + offset))
                    row, start = row[fits], start[fits]
                row, start = row[start >= 0], start[start >= 0]
                end = start + lengths[row]
            inside = (end < self.span) & (self.document(start) == self.document(end - 1))
            found.append(np.stack([alive[row[inside]], start[inside], end[inside]]))
        return tuple(np.concatenate(found, axis=1))

    def _near(self, row: np.ndarray, places: np.ndarray, terms: np.ndarray, lengths: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Spans around ``places`` that hold all terms: of each place, the one that starts last."""
        ends = np.full(len(row), -1)
        starts = np.zeros(len(row), np.int64)
        for back in range(terms.shape[1] + slop):
            start = places - back
            last = start
            for column in range(terms.shape[1]):
                term = terms[row, column]
                last = np.where(term < 0, last, np.maximum(last, self.next_place(term, np.maximum(start, 0))))
            fits = (ends < 0) & (start >= 0) & (last < start + lengths[row] + slop)
            fits &= self.document(np.maximum(start, 0)) == self.document(np.minimum(last, self.span - 2))
            starts[fits], ends[fits] = start[fits], last[fits] + 1
        return row[ends > 0], starts[ends > 0], ends[ends > 0]

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right") - 1


def search_index(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Where documents hold ``window`` consecutive words of an item, or a shorter item's whole text.

    Returns segment, row (the document's place in the segment), item (the key
    as text), start and end (word numbers); overlapping matches of one item
    are one row. With ``slop`` above 0, the window's words may also stand in
    any order within ``window + slop`` words. Items without a key or words
    match nothing. Items are searched for in blocks of bounded size, each in
    one pass over the index.
    """
    spark = index.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            starts, words = split_words(batch.column("text"), ALPHANUMERIC)
            for item, a, b in zip(batch.column("item"), starts, starts[1:]):
                for at in range(a, max(a + 1, b - window + 1), PIECE_WORDS):
                    part = words[at : min(b, at + PIECE_WORDS + window - 1)]
                    yield pa.record_batch([pa.array([item.as_py()]), list_array(np.array([0, len(part)]), part)], ["item", "words"])

    rows = items.select(items[key].cast("string").alias("item"), items[text].alias("text")).dropna()
    pieces = rows.mapInArrow(cut, "item string, words array<string>").filter(F.size("words") > 0)

    def search(windows: Windows) -> DataFrame:
        shared = spark.sparkContext.broadcast(windows)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = shared.value
            names, items = np.unique(wanted.items.astype(str), return_inverse=True)
            for batch in batches:
                for i in range(batch.num_rows):
                    segment = Segment({name: batch.column(name)[i] for name in batch.schema.names})
                    which, start, end = segment.find(wanted, slop)
                    row, item = segment.document(start), items[which]
                    order = np.lexsort([end, start, item, row])
                    row, item, start, end = row[order], item[order], start[order], end[order]
                    new = np.ones(len(row), bool)
                    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (start[1:] > end[:-1])
                    at = np.flatnonzero(new)
                    last = np.maximum.reduceat(end, at) if len(at) else at
                    base = segment.ends[row[at]]
                    columns = [np.full(len(at), batch.column("segment")[i].as_py(), np.int64), row[at], names[item[at]].astype(object), start[at] - base, last - base]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["segment", "row", "item", "start", "end"])

        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return index.mapInArrow(run, "segment long, row long, item string, start long, end long")

    found, block, size = [], [], 0
    for piece in pieces.toLocalIterator():
        block.append((piece["item"], piece["words"]))
        size += len(piece["words"])
        if size >= BLOCK_WORDS:
            found.append(search(make_windows(block, window)))
            block, size = [], 0
    if block:
        found.append(search(make_windows(block, window)))
    if not found:
        return spark.createDataFrame([], "segment long, row long, item string, start long, end long")
    return reduce(DataFrame.union, found)


def overlap(docs: DataFrame, items: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """For each document: its words, how many lie in matches with ``items``, and the items matched.

    Stores the index of ``docs`` in the new folder ``path``. Returns ``key``,
    n_words, n_hit and items (distinct, sorted), one row per row of ``docs``.
    """
    build_index(docs, path, key)
    index = docs.sparkSession.read.parquet(path)
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("words"),
            F.greatest(seen["end"], span["end"]).alias("end"),
        ),
        lambda seen: seen["words"],
    )
    with small_batches(docs.sparkSession, SEGMENT_BYTES):
        found = materialize(search_index(index, items))
    hits = found.groupBy("segment", "row").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    every = index.select("segment", F.posexplode(F.arrays_zip("keys", "sizes")).alias("row", "doc"))
    return every.join(hits, ["segment", "row"], "left").select(
        F.col("doc.keys").alias(key), F.col("doc.sizes").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    found = overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), fresh_dir(spark, "positional_index"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
