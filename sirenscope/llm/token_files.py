"""Token ids of a corpus in compact files: frequency-ranked, one to four bytes each, with separate control bytes."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sirenscope.llm.bpe import PieceCache, TrieEncoder, vocabulary_text
from sirenscope.llm.tables import small_batches, table
from sirenscope.llm.words import list_array, slices
from sirenscope.session import fresh_dir

END_ID = 2
# Ids after which a block is closed; one document is never split.
BLOCK_IDS = 1_000_000
# Ids below this, as all vocabularies have them, are counted in a table; others are numbered first.
COUNTED_IDS = 1 << 22
# Distinct parts of words whose ids a task keeps: about 100 bytes each, where encoding them again takes most of the time.
CACHED_PIECES = 600_000
# Texts sent to a Python worker at once.
BATCH_BYTES = 4 << 20
# Bytes taken by each of the four values that a control byte describes.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids as (symbols, control bytes, data bytes).

    Symbols are the distinct ids, most frequent first (ties: smaller id), as
    little-endian 32-bit integers. Data holds each id's rank among them in as
    few bytes as it needs; every control byte has the sizes of four ranks.
    """
    names = np.arange(ids.max(initial=0) + 1 if ids.max(initial=0) < COUNTED_IDS else 0)
    if not len(names):
        names, ids = np.unique(ids, return_inverse=True)
    counts = np.bincount(ids)
    order = np.flatnonzero(counts)
    order = order[np.argsort(-counts[order], kind="stable")]
    rank = np.zeros(len(counts), "<u4")
    rank[order] = np.arange(len(order))
    ranks = rank[ids]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    quads = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = quads @ np.array([1, 4, 16, 64], np.uint8)
    return names[order].astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(symbols: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` took."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    first = np.cumsum(sizes) - sizes
    raw = np.frombuffer(data + bytes(3), np.uint8)
    ranks = raw[first].astype(np.uint32)
    for more in (1, 2, 3):
        longer = np.flatnonzero(sizes > more)
        ranks[longer] |= raw[first[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return np.frombuffer(symbols, "<u4")[ranks]


class LibraryEncoder(TrieEncoder):
    """Splits words like its parent and has the tokenizers library encode each distinct piece."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.model = Tokenizer.from_str(vocabulary).model

    def _encode_pieces(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        return {piece: tuple(token.id for token in self.model.tokenize(piece)) for piece in pieces}


@lru_cache(1)
def library_encoder(vocabulary: str) -> PieceCache:
    """The encoder that all tasks of a Python worker share."""
    return PieceCache(LibraryEncoder(vocabulary).encode, CACHED_PIECES)


def write_token_files(
    docs: DataFrame, vocabulary: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Encode all texts and store their ids, in ascending order of ``key``, in the new folder ``path``.

    Every text ends with ``end_id``; null and empty texts have only that. Rows
    that share a key follow one another in order of their text, nulls first.
    Each stored row is a block of whole documents with its own symbols, so a
    task holds no more than a block and needs no counts from elsewhere.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def block(part: int, number: int, keys: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        all_keys, all_lengths = pa.concat_arrays(keys), np.concatenate(lengths)
        rows = np.array([0, len(all_keys)])
        packed = [pa.array([b], pa.binary()) for b in pack(np.concatenate(ids))]
        return pa.record_batch(
            [pa.array([part]), pa.array([number]), list_array(rows, all_keys), list_array(rows, all_lengths), *packed],
            ["part", "block", "keys", "lengths", "symbols", "control", "data"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = library_encoder(shared.value), TaskContext.get().partitionId(), 0
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in slices(batches, "text"):
            starts, ids = encoder.encode_texts(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id)
            for column, value in zip(held, (batch.column("key"), np.diff(starts) + 1, ids)):
                column.append(value)
            size += len(ids)
            if size >= BLOCK_IDS:
                yield block(part, number, *held)
                held, size, number = ([], [], []), 0, number + 1
        if size:
            yield block(part, number, *held)

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"part long, block long, keys array<{kind}>, lengths array<long>, symbols binary, control binary, data binary"
    with small_batches(docs.sparkSession, BATCH_BYTES):
        rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` of every stored document."""
    files = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    blocks = files.select("part", "block", size.alias("size"))
    # Blocks are few: first the parts are summed up, then the blocks within each.
    before = lambda window, value: F.sum(value).over(window) - F.col(value)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("part", before(Window.orderBy("part"), "part_size").alias("part_start"))
    starts = blocks.join(parts, "part").select(
        "part", "block", (F.col("part_start") + before(Window.partitionBy("part").orderBy("block"), "size")).alias("start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths = np.asarray(at["lengths"].values)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                ids = unpack(at["symbols"].as_py(), at["control"].as_py(), at["data"].as_py(), int(ends[-1]))
                keys = at["keys"].values
                for i in range(0, len(keys), 1000):
                    cut = ends[i : i + 1001]
                    part = list_array(cut - cut[0], ids[cut[0] : cut[-1]].astype(np.int32))
                    yield pa.record_batch([keys[i : i + 1000], pa.array(cut[:-1] + at["start"].as_py()), part], ["key", "start", "ids"])

    kind = files.schema["keys"].dataType.elementType.simpleString()
    return files.join(starts, ["part", "block"]).mapInArrow(run, f"key {kind}, start long, ids array<int>").withColumnRenamed("key", key)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token files, read these back, and give each document's place, size and checksum."""
    path = fresh_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), vocabulary_text(), path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(row.values, "<u4") for row in batch.column("ids")]
            sizes, sums = pa.array([len(r) for r in rows], pa.int64()), pa.array([zlib.crc32(r.tobytes()) for r in rows], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), sizes, sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    documents = read_token_files(spark, path)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
