"""Katz backoff language model: trained on part of a corpus, scoring all of it.

Texts are held in blocks of bounded size. What a block has to know of the whole
corpus, the totals of its own words and n-grams, is summed up by key: every
block sends its distinct keys and counts to buckets of the key range and gets
the corpus totals back. Frequent keys thus travel once for each block, however
often they occur, and no task ever holds the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.tables import fold, scratch_dir, short_lived_shuffles, table
from sirenscope.llm.words import LOWER, encode_words, hash_words, list_array, mix, row_of, slices, split_words
from sirenscope.session import fresh_dir

# Words of the longest n-grams.
ORDER = 3
BLOCK_BYTES = 6 << 20
BUCKET_TOKENS = 1_000_000
# Counts up to this are discounted by Good and Turing's estimate, higher ones by as much as this one.
TURING = 5
# The token after every text; it is also what comes before the first word.
END = np.uint64(0x9E3779B97F4A7C15)
PAIR = np.uint64(0xD1342543DE82EF95)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal significance together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def expand(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``squeeze`` took."""
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not count:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def cut(keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The parts of ascending keys that belong to each bucket; buckets split the range of keys evenly."""
    owner = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(owner, prepend=np.uint64(buckets)))
    return [(int(owner[a]), slice(a, b)) for a, b in zip(first, [*first[1:], len(keys)])]


def first_places(numbers: np.ndarray, size: int) -> np.ndarray:
    """Where each number below ``size`` stands first, or -1; unlike ``np.unique`` this needs no stable sort."""
    first = np.full(size, -1)
    first[numbers[::-1]] = np.arange(len(numbers))[::-1]
    return first


def make_blocks(docs: DataFrame, path: str) -> None:
    """Store rows (key, text, train) as blocks: the texts' tokens as numbers of the block's sorted word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            starts, words = split_words(batch.column("text"), LOWER)
            codes, distinct = encode_words(words)
            hashes, rank = np.unique(np.append(hash_words(distinct), END), return_inverse=True)
            tokens = np.insert(rank[codes], starts[1:], rank[-1]).astype(np.uint32)
            row = np.array([0, batch.num_rows])
            yield pa.record_batch(
                [
                    pa.array([(part << 32) + number]),
                    list_array(row, batch.column("key")),
                    list_array(row, batch.column("train")),
                    list_array(row, np.diff(starts) + 1),
                    *(pa.array([squeeze(x)], pa.binary()) for x in (np.diff(hashes, prepend=np.uint64(0)), tokens)),
                ],
                ["block", "keys", "train", "sizes", "hashes", "tokens"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"block long, keys array<{kind}>, train array<boolean>, sizes array<long>, hashes binary, tokens binary"
    docs.mapInArrow(run, schema).write.parquet(path)


class Block:
    """A stored block: its distinct n-grams of each order up to ``order``, and which of them ends at each token.

    The n-grams of a text's first words start with the end before the text and
    reach no further back, so these words have none of the higher orders.
    """

    def __init__(self, row: dict[str, pa.Scalar], order: int):
        hashes = np.cumsum(expand(row["hashes"].as_py(), np.uint64), dtype=np.uint64)
        tokens = expand(row["tokens"].as_py(), np.uint32).astype(np.int64)
        self.sizes = np.asarray(row["sizes"].values)
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.row = row_of(starts)
        self.train = row["train"].values.to_numpy(zero_copy_only=False).astype(bool)[self.row]
        place = np.arange(len(tokens)) - starts[self.row]
        self.keys, self.of, self.at = {1: hashes}, {1: tokens}, {1: np.arange(len(tokens))}
        # Each n-gram without its last and without its first word.
        self.context, self.suffix = {}, {}
        for n in range(2, order + 1):
            at = np.flatnonzero(place >= n - 2)
            shorter = self.of[n - 1]
            # The last token, an end, comes before the first.
            grams = mix(self.keys[n - 1][shorter[at - 1]] * PAIR + hashes[tokens[at]])
            self.keys[n], of = np.unique(grams, return_inverse=True)
            first = first_places(of, len(self.keys[n]))
            self.context[n], self.suffix[n] = shorter[at[first] - 1], shorter[at[first]]
            self.at[n], self.of[n] = at, np.zeros(len(tokens), np.int64)
            self.of[n][at] = of

    def counts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's n-grams, and how often each occurs in training texts."""
        at = self.at[n]
        return self.keys[n], np.bincount(self.of[n][at[self.train[at]]], minlength=len(self.keys[n]))


def rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[dict[str, pa.Scalar]]:
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i] for name in batch.schema.names}


def count_grams(blocks: DataFrame, buckets: int, path: str, order: int) -> None:
    """Store corpus totals of all n-grams of ``order`` words, as each block needs them.

    A total is multiplied by four, plus two if no other block has the key, plus
    one in the single block that stands for the key.
    Rows without a block have a bucket's statistics: tokens, distinct keys,
    and how many keys occur once, twice and so on.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                keys, counts = Block(row, order).counts(order)
                for bucket, part in cut(keys, buckets):
                    cells = [squeeze(np.diff(keys[part], prepend=np.uint64(0))), squeeze(counts[part].astype(np.uint32))]
                    yield pa.record_batch(
                        [pa.array([bucket]), pa.array([row["block"].as_py()]), *(pa.array([c], pa.binary()) for c in cells)],
                        ["bucket", "block", "keys", "counts"],
                    )

    def total(messages: pa.Table) -> pa.Table:
        keys = [np.cumsum(expand(k.as_py(), np.uint64), dtype=np.uint64) for k in messages.column("keys")]
        counts = np.concatenate([expand(c.as_py(), np.uint32) for c in messages.column("counts")])
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(where, counts, len(distinct)).astype(np.uint64)
        stands = np.flatnonzero(counts)
        first = first_places(where[stands], len(distinct))
        own = np.zeros(len(where), np.uint64)
        own[stands[first[first >= 0]]] = 1
        single = (np.bincount(where) == 1).astype(np.uint64)
        replies = np.split(4 * totals[where] + 2 * single[where] + own, np.cumsum([len(k) for k in keys])[:-1])
        few = np.bincount(np.minimum(totals, TURING + 2).astype(np.int64), minlength=TURING + 3)[1 : TURING + 2]
        statistics = np.array([totals.sum(), np.count_nonzero(totals), *few], np.int64)
        n = len(replies)
        return pa.table(
            {
                "block": pa.array([*messages.column("block").to_pylist(), None], pa.int64()),
                "bucket": pa.array([messages.column("bucket")[0].as_py()] * (n + 1), pa.int64()),
                "totals": pa.array([*map(squeeze, replies), None], pa.binary()),
                "statistics": pa.array([None] * n + [statistics.tolist()], pa.list_(pa.int64())),
            }
        )

    messages = blocks.mapInArrow(send, "bucket long, block long, keys binary, counts binary")
    totals = messages.groupBy("bucket").applyInArrow(total, "block long, bucket long, totals binary, statistics array<long>")
    totals.write.parquet(path)


class Discount:
    """Good-Turing estimates of how often n-grams of each count really occur."""

    def __init__(self, statistics: list[int]):
        self.tokens, self.distinct, *few = statistics
        counts = np.arange(1, TURING + 1)
        self.numbers = numbers = np.array(few, np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            real = (counts + 1) * numbers[1:] / numbers[:-1]
        # Small corpora have gaps; there half an occurrence is taken off.
        self.real = real if np.all((real > 0) & (real < counts)) and np.all(np.diff(real) > 0) else counts - 0.5

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        low = self.real[np.clip(counts, 1, TURING) - 1]
        return np.where(counts > TURING, counts - (TURING - self.real[-1]), np.where(counts > 0, low, 0.0))

    def taken(self) -> float:
        """Occurrences that discounting takes from all n-grams together."""
        less = np.arange(1, TURING + 1) - self.real
        return float(self.numbers[:TURING] @ less + (self.distinct - self.numbers[:TURING].sum()) * less[-1])


def backoff_weight(lost: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Logarithm of what discounting left over, for each share of the words never seen there."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.log10(lost) - np.log10(1 - lower)


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Base-10 log probability of each row's whole text under the model learnt from the rows with ``train``.

    Each word is judged by up to ``order - 1`` words before it. An n-gram seen in
    training has its discounted share of the times its first words were seen.
    What discounting leaves over goes to the words never seen after them, in
    proportion to their probability after one word less, and so on down to
    single words, so that all words' probabilities add up to one. Words never
    seen in training share what discounting takes from single words, as one
    unknown word.

    Returns ``key``, n_tokens and n_known (with the end), train_tokens,
    base_score (single words, half an occurrence added to each) and score.
    Null and empty texts have only an end. Without training texts every word
    is unknown. Repeated rows are each learnt from and scored. A text longer
    than a block is a block of its own.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    spark = docs.sparkSession
    found = fresh_dir(spark, "katz")
    with short_lived_shuffles(spark), scratch_dir(spark, "katz") as path:
        train_tokens = score_blocks(rows, path, found, order)
    weights = spark.read.schema(WEIGHTS).parquet(f"{found}/backoff")
    weights = weights.groupBy("block", "row").agg(F.sum("backoff").alias("backoff"))
    values = ["n_tokens", "n_known", "base_score", "score"]
    texts = spark.read.parquet(f"{found}/texts").select("block", F.posexplode(F.arrays_zip("keys", *values)).alias("row", "text"))
    return texts.withColumn("row", F.col("row").cast("long")).join(weights, ["block", "row"], "left").select(
        F.col("text.keys").alias(key), "text.n_tokens", "text.n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        "text.base_score", (F.col("text.score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )


def score_blocks(rows: DataFrame, path: str, found: str, order: int) -> int:
    """Store in ``found`` the texts' scores and, apart from them, the backoff weights that several blocks share.

    These weights are summed up for one order after the other, so that only one
    order's messages are on disk at a time. Returns the number of training
    tokens. Other tables go to ``path``.
    """
    spark = rows.sparkSession
    make_blocks(rows, f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    tokens = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    buckets = tokens // BUCKET_TOKENS + 1
    for n in range(1, order + 1):
        count_grams(blocks, buckets, f"{path}/counts/order={n}", n)
    counts = spark.read.schema("block long, bucket long, totals binary, statistics array<long>, order int").parquet(f"{path}/counts")
    sums = [F.coalesce(F.sum(F.col("statistics")[i]), F.lit(0)) for i in range(TURING + 3)]
    statistics = {r[0]: list(r[1:]) for r in counts.filter("block is null").groupBy("order").agg(*sums).collect()}
    discounts = {n: Discount(statistics.get(n, [0] * (TURING + 3))) for n in range(1, order + 1)}
    words = discounts[1]
    unknown = words.taken() / words.tokens if words.tokens else 1.0

    def evaluate(stored: pa.Table, replies: pa.Table, top: int) -> tuple[Block, dict[int, np.ndarray], np.ndarray, list[tuple]]:
        """A block with the corpus counts of its n-grams up to ``top`` words, its tokens' scores and, by order, what their backoff takes."""
        block = Block(next(rows_of(stored)), top)
        totals = {n: [] for n in range(1, top + 1)}
        for reply in sorted(rows_of(replies), key=lambda r: r["bucket"].as_py()):
            totals[reply["order"].as_py()].append(expand(reply["totals"].as_py(), np.uint64))
        totals = {n: np.concatenate(parts).astype(np.int64) for n, parts in totals.items()}
        count = {n: t >> 2 for n, t in totals.items()}

        # Probability of each n-gram's last word, and of each token by the longest n-gram seen.
        chance = {1: np.where(count[1] > 0, words(count[1]) / max(1, words.tokens), unknown)}
        logs, longest = np.log10(chance[1])[block.of[1]], np.ones(len(block.row), np.int64)
        for n in range(2, top + 1):
            before = np.maximum(count[n - 1][block.context[n]], 1)
            chance[n] = discounts[n](count[n]) / before
            at = block.at[n]
            of = block.of[n][at]
            seen = count[n][of] > 0
            longest[at[seen]] = n
            with np.errstate(divide="ignore"):
                logs[at] = np.where(seen, np.log10(chance[n])[of], logs[at] - np.log10(before)[of])

        # Backoff weights: this block's share of their sums, and the tokens that need them.
        shares = []
        for n in range(2, top + 1):
            own, size = np.flatnonzero(totals[n] & 1), len(block.keys[n - 1])
            context = block.context[n][own]
            lost = np.bincount(context, (count[n] - discounts[n](count[n]))[own], size).astype(np.float64)
            lower = np.bincount(context, chance[n - 1][block.suffix[n][own]], size).astype(np.float64)
            at = block.at[n][longest[block.at[n]] < n]
            wanted = block.of[n - 1][at - 1]
            needed = count[n - 1][wanted] > 0
            # Where no other block has the words before, the sums are whole already.
            shares.append((totals[n - 1] & 2 > 0, lost, lower, at[needed], wanted[needed]))
        return block, count, logs, shares

    def score(stored: pa.Table, replies: pa.Table) -> pa.Table:
        block, count, logs, shares = evaluate(stored, replies, order)
        for single, lost, lower, at, wanted in shares:
            whole = single[wanted]
            logs[at[whole]] += backoff_weight(lost, lower)[wanted[whole]]
        base = np.log10((count[1] + 0.5) / (words.tokens + 0.5 * (words.distinct + 1)))
        add = lambda values: np.bincount(block.row, values, len(block.sizes))
        values = [block.sizes, add(count[1][block.of[1]] > 0).astype(np.int64), add(base[block.of[1]]), add(logs)]
        row = np.array([0, len(block.sizes)])
        return pa.table([stored.column("block"), stored.column("keys"), *(list_array(row, v) for v in values)], ["block", "keys", "n_tokens", "n_known", "base_score", "score"])

    def ask(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(stored: pa.Table, replies: pa.Table) -> pa.Table:
            block, _, _, shares = evaluate(stored, replies, n)
            single, lost, lower, at, wanted = shares[-1]
            at, wanted = at[~single[wanted]], wanted[~single[wanted]]
            by_key = np.argsort(wanted, kind="stable")
            texts = block.row[at[by_key]].astype(np.uint32)
            keys = block.keys[n - 1]
            asked = np.bincount(wanted, minlength=len(keys))
            ends = np.concatenate([[0], np.cumsum(asked)])
            used = np.flatnonzero(~single & ((lost > 0) | (asked > 0)))
            out = []
            for bucket, part in cut(keys[used], buckets):
                mine = used[part]
                arrays = {
                    "hashes": np.diff(keys[mine], prepend=np.uint64(0)), "lost": lost[mine], "lower": lower[mine],
                    "asked": asked[mine].astype(np.uint32), "texts": texts[ends[mine[0]] : ends[mine[-1] + 1]],
                }
                out.append({"block": stored.column("block")[0].as_py(), "bucket": bucket} | {name: squeeze(a) for name, a in arrays.items()})
            return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("bucket", pa.int64()), *((name, pa.binary()) for name, _ in PARTS)]))

        return run

    replies = counts.filter("block is not null").select("block", "bucket", "order", "totals")
    told = lambda n: blocks.groupBy("block").cogroup(replies.filter(F.col("order") <= n).groupBy("block"))
    kind = rows.schema["key"].dataType.simpleString()
    texts = f"block long, keys array<{kind}>, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>"
    told(order).applyInArrow(score, texts).write.parquet(f"{found}/texts")
    spark.createDataFrame([], WEIGHTS).write.parquet(f"{found}/backoff")
    for n in range(2, order + 1):
        messages = told(n).applyInArrow(ask(n), "block long, bucket long" + "".join(f", {name} binary" for name, _ in PARTS))
        weights = messages.groupBy("bucket").applyInArrow(back_off, "block long, texts binary, backoff binary")
        weights.groupBy("block").applyInArrow(add_up, WEIGHTS).write.mode("append").parquet(f"{found}/backoff")
    return words.tokens


def back_off(messages: pa.Table) -> pa.Table:
    """Backoff weights of a bucket's keys, summed up over the blocks' shares: for each block, its texts that need them and how much each gets."""
    parts = [(m["block"].as_py(), *(expand(m[n].as_py(), t) for n, t in PARTS)) for m in rows_of(messages)]
    hashes = [np.cumsum(p[1], dtype=np.uint64) for p in parts]
    _, where = np.unique(np.concatenate(hashes), return_inverse=True)
    lost, lower = (np.bincount(where, np.concatenate([p[i] for p in parts])) for i in (2, 3))
    weight = backoff_weight(lost, lower)
    found = []
    for (block, _, _, _, asked, texts), mine in zip(parts, np.split(weight[where], np.cumsum([len(h) for h in hashes])[:-1])):
        which, of = np.unique(texts, return_inverse=True)
        sums = np.bincount(of, np.repeat(mine, asked), len(which)).astype(np.float64)
        found.append({"block": block, "texts": squeeze(which), "backoff": squeeze(sums)})
    return pa.Table.from_pylist(found, pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("backoff", pa.binary())]))


def add_up(weights: pa.Table) -> pa.Table:
    """What each text of a block gets from all buckets together."""
    texts = np.concatenate([expand(t.as_py(), np.uint32) for t in weights.column("texts")])
    backoff = np.concatenate([expand(b.as_py(), np.float64) for b in weights.column("backoff")])
    which, of = np.unique(texts, return_inverse=True)
    sums = np.bincount(of, backoff, len(which)).astype(np.float64)
    return pa.table({"block": np.full(len(which), weights.column("block")[0].as_py()), "row": which.astype(np.int64), "backoff": sums})


# What blocks send for the backoff weights after each word or n-gram.
PARTS = [("hashes", np.uint64), ("lost", np.float64), ("lower", np.float64), ("asked", np.uint32), ("texts", np.uint32)]
WEIGHTS = "block long, row long, backoff double"


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document, learnt from four fifths of them."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 1
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
