"""Near-duplicate documents: b-bit MinHash signatures, band candidates, confirmed links and connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.tables import short_lived_shuffles, small_batches, table
from sirenscope.llm.words import LOWER, encode_words, hash_words, list_array, mix, row_of, slices, split_words
from sirenscope.session import materialize

SHINGLE_WORDS = 5
PERCENT = 75
# 38 bands of 5 minima: two texts of similarity 0.75 share no band once in 29,000 cases.
BANDS, BAND_ROWS = 38, 5
BITS = 2
LANES = 64 // BITS
# A first estimate from few minima spares most pairs the second one, from all of them.
COARSE_HASHES, FINE_HASHES = 192, 448
# Candidates estimated below these are dropped: four standard errors under the least similarity.
LEAST_COARSE, LEAST_ESTIMATE = 0.6, 0.665
SLICE_BYTES = 1 << 20
# Texts sent to a Python worker at once.
BATCH_BYTES = 4 << 20
# Slots of the filter that texts pass before they are moved, one bit each: a megabyte at most.
FILTER_SLOTS = 1 << 23

_RANDOM = np.random.default_rng(11)
FACTORS = _RANDOM.integers(0, 1 << 63, COARSE_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _RANDOM.integers(0, 1 << 63, COARSE_HASHES, np.uint64)
STEPS = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
FINE_FACTORS = _RANDOM.integers(0, 1 << 31, FINE_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
FINE_OFFSETS = _RANDOM.integers(0, 1 << 32, FINE_HASHES, np.uint32)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles (ascending), and where each text's start.

    A text with fewer words than a shingle has one shingle of all its words;
    null texts and texts without words have none.
    """
    starts, words = split_words(texts, LOWER)
    codes, distinct = encode_words(words)
    hashes = np.concatenate([hash_words(distinct)[codes], np.zeros(SHINGLE_WORDS, np.uint64)])
    row = row_of(starts)
    at, end = np.arange(len(row)), starts[1:][row]
    keep = (at + SHINGLE_WORDS <= end) | (at == starts[:-1][row])
    at, end, row = at[keep], end[keep], row[keep]
    values = np.minimum(end - at, SHINGLE_WORDS).astype(np.uint64)
    for step, factor in enumerate(STEPS):
        values += np.where(at + step < end, hashes[at + step] * factor, np.uint64(0))
    values = mix(values)
    order = np.lexsort([values, row])
    values, row = values[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    return values, np.searchsorted(row, np.arange(len(texts) + 1))


def pack(minima: np.ndarray) -> np.ndarray:
    """The lowest BITS bits of each row's minima, packed into 64-bit words."""
    low = (minima & minima.dtype.type((1 << BITS) - 1)).astype(np.uint64).reshape(len(minima), -1, LANES)
    return (low << (np.arange(LANES, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)


def sketch(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, size (of the shingle set), same (equal for equal sets), bands and packed signature.

    The signature keeps BITS bits of each minimum, the coarse and the fine ones apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            values, starts = shingles(batch.column("text"))
            full = np.flatnonzero(np.diff(starts))
            minima = np.zeros((batch.num_rows, COARSE_HASHES), np.uint64)
            fine = np.zeros((batch.num_rows, FINE_HASHES), np.uint32)
            same = np.zeros((batch.num_rows, 2), np.uint64)
            if len(full):
                for i, (factor, offset) in enumerate(zip(FACTORS, OFFSETS)):
                    minima[full, i] = np.minimum.reduceat(values * factor + offset, starts[full])
                short = (mix(values) >> np.uint64(32)).astype(np.uint32)
                for i, (factor, offset) in enumerate(zip(FINE_FACTORS, FINE_OFFSETS)):
                    fine[full, i] = np.minimum.reduceat(short * factor + offset, starts[full])
                same[full, 0] = np.add.reduceat(values, starts[full])
                same[full, 1] = np.bitwise_xor.reduceat(mix(values), starts[full])
            minima >>= np.uint64(32)
            groups = minima[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
            bands = np.full(groups.shape[:2], np.arange(BANDS), np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands + groups[:, :, i] * STEPS[i])
            # The lowest bits of a product depend on few bits of its factors, so higher ones are kept.
            packed = [pack(minima), pack(fine >> np.uint32(12))]
            lists = lambda a: list_array(np.arange(len(a) + 1) * a.shape[1], a.ravel().view(np.int64))
            yield pa.record_batch(
                [batch.column("id"), pa.array(np.diff(starts)), lists(same), lists(bands), pa.StructArray.from_arrays([lists(p) for p in packed], ["coarse", "fine"])],
                ["id", "size", "same", "bands", "signature"],
            )

    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signature = "struct<coarse:array<long>,fine:array<long>>"
    return rows.mapInArrow(run, f"id {kind}, size long, same array<long>, bands array<long>, signature {signature}")


def unequal(one: Column, other: Column) -> Column:
    """How many minima differ in the bits that two packed signatures keep."""
    ones = F.lit(0x5555555555555555)
    counts = F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b).bitwiseOR(F.shiftrightunsigned(a.bitwiseXOR(b), 1)).bitwiseAND(ones)))
    return F.aggregate(counts, F.lit(0), lambda total, n: total + n)


def most_unequal(similarity: float, hashes: int) -> int:
    """The most differing minima at which two sets are still estimated this similar.

    Unequal minima agree in their kept bits once in 2 ** BITS cases, which the
    estimate corrects for.
    """
    return int(hashes * (1 - similarity) * (1 - 2.0**-BITS))


def alike(size: str, other_size: str, one: str, other: str) -> Column:
    """Whether two sets can be similar enough by their sizes and probably are by their signatures."""
    sizes = 100 * F.least(size, other_size) >= PERCENT * F.greatest(size, other_size)
    coarse = unequal(F.col(f"{one}.coarse"), F.col(f"{other}.coarse"))
    both = coarse + unequal(F.col(f"{one}.fine"), F.col(f"{other}.fine"))
    return (
        sizes
        & (coarse <= most_unequal(LEAST_COARSE, COARSE_HASHES))
        & (both <= most_unequal(LEAST_ESTIMATE, COARSE_HASHES + FINE_HASHES))
    )


def likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids that are similar enough by their signatures."""
    known = sketches.select("id", "size", "signature")
    both = pairs.join(known.toDF("a", "size", "one"), "a").join(known.toDF("b", "other_size", "other"), "b")
    return both.filter(alike("size", "other_size", "one", "other")).select("a", "b")


def named_in(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts whose id is in a pair (a, b), and a few more.

    Ids share the slots of a filter of fixed size, which goes to every task, so
    other texts are left out where they are read.
    """
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    slots = lambda rows: rows.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(FILTER_SLOTS))).selectExpr(
        "*", "bitmap_bucket_number(slot) bucket", "bitmap_bit_position(slot) position"
    )
    taken = slots(ids).groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("taken"))
    eight = "int(conv(hex(substring(taken, int(position div 8) + 1, 1)), 16, 10))"
    there = slots(texts).join(F.broadcast(taken), "bucket")
    return there.filter(f"shiftright({eight}, int(position % 8)) & 1 = 1").select(texts.columns)


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "b_text", SLICE_BYTES):
            (one, ones), (other, others) = shingles(batch.column("a_text")), shingles(batch.column("b_text"))
            values, row = np.concatenate([one, other]), np.concatenate([row_of(ones), row_of(others)])
            order = np.lexsort([values, row])
            values, row = values[order], row[order]
            common = np.bincount(row[1:][(values[1:] == values[:-1]) & (row[1:] == row[:-1])], minlength=batch.num_rows)
            linked = 100 * common >= PERCENT * (np.diff(ones) + np.diff(others) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    pairs = materialize(pairs)
    texts = named_in(pairs, texts)
    both = pairs.join(texts.toDF("b", "b_text"), "b").join(texts.toDF("a", "a_text"), "a")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(run, pairs.select("a", "b").schema)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id it is connected with.

    Each round maps every id to the smallest of its neighbours and itself, and
    links these in turn, until no link between different ids is left.
    """
    rounds = []
    links = materialize(links.filter("a != b").distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        least = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("least")))
        rounds.append(least)
        moved = links.join(least.toDF("a", "c"), "a").join(least.toDF("b", "d"), "b")
        links = materialize(moved.filter("c != d").select(F.col("c").alias("a"), F.col("d").alias("b")).distinct())
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = rounds[0].toDF("id", "component")
    for least in rounds[1:]:
        found = found.join(least.toDF("component", "least"), "component", "left").select("id", F.coalesce("least", "component").alias("component"))
    return found


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id of each row: the smallest key of its group of near duplicates.

    Documents are linked if their sets of five-word shingles have a similarity
    of at least 0.75, and grouped by links. Copies go by the smallest key among
    them. Each band bucket has two hubs, and every document is first compared
    with two of its buckets' hubs at most; then, between groups that still
    differ, with every other member of its buckets. So a large group of near
    copies costs two comparisons each, and no pair that shares a band is left out.

    Documents without words are linked with nothing. Rows without a key have
    no component. Rows that share a key stand for one document, linked if any
    of their texts is.
    """
    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession, BATCH_BYTES):
        return _group(docs, key, text)


def _group(docs: DataFrame, key: str, text: str) -> DataFrame:
    sketches = materialize(sketch(docs, key, text))
    full = sketches.filter("size > 0 and id is not null")
    copies = full.groupBy("same", "size").agg(F.min("id").alias("first"))
    first = materialize(copies.select("first").distinct().join(full, F.col("first") == F.col("id")).drop("first"))
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))

    members = first.select("id", F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    shared = members.join(several, "band")
    shared = materialize(shared.join(shared.groupBy("id").agg(F.sum("members").alias("shares")), "id").drop("members"))
    # One hub is the text that shares the most bands, likely the one that others are edits of; the other may be any.
    hub = lambda order: F.min_by("id", F.struct(order, "id"))
    hubs = shared.groupBy("band").agg(hub(-F.col("shares")).alias("one"), hub(F.xxhash64("id")).alias("other"))
    # The hub of most of a text's bands is likely the one most similar to it.
    nearest = shared.join(hubs, "band").groupBy(F.col("id").alias("b")).agg(F.array(F.mode("one", True), F.mode("other", True)).alias("hubs"))
    pairs = nearest.select(F.explode(F.array_distinct("hubs")).alias("a"), "b").filter("a != b")
    links = materialize(confirm(likely(pairs, first), texts))
    groups = materialize(components(links))

    placed = _differing(shared, groups).join(first.select("id", "size", "signature", "bands"), "id").filter("array_contains(bands, band)")
    placed = placed.withColumn("earlier", F.expr("slice(bands, 1, int(array_position(bands, band)) - 1)")).drop("bands")
    placed = placed.join(placed.groupBy("band").agg(F.mode("component").alias("main")), "band")
    strangers = placed.filter("component != main").select("band", F.col("id").alias("a"), F.col("component").alias("other"), F.col("size").alias("a_size"), F.col("signature").alias("one"), F.col("earlier").alias("a_earlier"))
    # Two strangers meet twice; one order of them is enough.
    apart = (F.col("component") != F.col("other")) & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("id")))
    # Similar texts share several bands; they are compared in the first of them.
    new = ~F.arrays_overlap("a_earlier", "earlier")
    rest = strangers.join(placed, (strangers["band"] == placed["band"]) & apart & new & alike("a_size", "size", "one", "signature")).select("a", F.col("id").alias("b")).distinct()
    found = materialize(confirm(rest, texts))
    if not found.isEmpty():
        groups = components(links.union(found))

    placed = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").select("same", "size", F.coalesce("component", "first").alias("component"))
    return sketches.join(placed, ["same", "size"], "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def _differing(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (band, id) with their component, of the bands where components differ."""
    placed = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    return placed.join(apart.select("band"), "band")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    groups = group_near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
