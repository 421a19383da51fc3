"""Prefix tree of conversations: every beginning that conversations share, and what sharing it saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenscope.llm.tables import ship_package
from sirenscope.session import materialize

# Turns that are compared at once.
BLOCK_TURNS = 4
# Most ids whose text is joined in one group; further ids of a node follow in the next.
IDS_AT_ONCE = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
# Digest of a beginning of turns: two 64-bit halves. That of no turns at all is zero.
DIGEST, PARENT = ("d1", "d2"), ("p1", "p2")


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """Each conversation cut into blocks of BLOCK_TURNS turns, the last one maybe shorter.

    ``nodes`` lists the beginnings that end within the block: depth, digest,
    the parent's digest and the words of the last turn. ``after`` is the digest at the
    end of the block, ``before`` that at its start; ``ends`` marks the last block.
    """
    text = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = text.withColumn("depth", F.row_number().over(in_order)).withColumns(
        # Each turn's hash holds its place, so their combination tells sequences apart.
        {"h1": F.xxhash64("depth", "role", "text"), "h2": F.xxhash64(F.lit(1), "depth", "role", "text"), "words": F.regexp_count("text", F.lit(WORD)).cast("long")}
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.select(
        "conv_id", "depth", "h1", "h2", "words",
        F.bit_xor("h1").over(so_far).alias("d1"), F.bit_xor("h2").over(so_far).alias("d2"), F.lead(F.lit(1)).over(in_order).isNull().alias("ends"),
    )
    node = F.struct("depth", *DIGEST, F.col("d1").bitwiseXOR(F.col("h1")).alias("p1"), F.col("d2").bitwiseXOR(F.col("h2")).alias("p2"), "words")
    block = F.floor((F.col("depth") - 1) / F.lit(BLOCK_TURNS)).alias("block")
    blocks = placed.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(node)).alias("nodes"), F.bool_or("ends").alias("ends"))
    last = F.element_at("nodes", -1)
    return blocks.withColumns({"after": F.struct(last["d1"], last["d2"]), "before": F.struct(F.col("nodes")[0]["p1"], F.col("nodes")[0]["p2"])})


def shared_beginnings(blocks: DataFrame) -> DataFrame:
    """One row per distinct beginning: depth, digest, parent's digest, words, n_convs and conv_id, the smallest member.

    Conversations are first grouped by whole blocks, where groups of copies
    become one row. Where all go on with the same block, its turns have the same
    members. Only where blocks differ after the same beginning are their turns compared.
    """
    whole = blocks.groupBy("block", "before", "after").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("nodes").alias("nodes"))
    whole = materialize(whole)
    forks = whole.groupBy("before").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("before")
    turns = lambda rows: rows.select("n_convs", "conv_id", F.inline("nodes"))
    names = ["depth", *DIGEST, *PARENT, "words"]
    alone = turns(whole.join(forks, "before", "left_anti")).select(*names, "n_convs", "conv_id")
    split = turns(whole.join(forks, "before", "left_semi")).groupBy(*names).agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return alone.unionByName(split)


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids (conv_id) of each digest.

    Ids are joined in groups of bounded size, whose texts are hashed one after the other.
    """
    chunk = F.floor(F.col("conv_id") / F.lit(IDS_AT_ONCE)).alias("chunk")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    texts = ends.groupBy(*DIGEST, chunk).agg(joined.alias("ids")).repartition(*DIGEST).sortWithinPartitions(*DIGEST, "chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        row = lambda: (*current, state.hexdigest())
        table = lambda rows: pa.RecordBatch.from_pylist([dict(zip(("d1", "d2", "ends_sha256"), r)) for r in rows], schema)
        for batch in batches:
            for d1, d2, ids in zip(*(batch.column(c).to_pylist() for c in (*DIGEST, "ids"))):
                if current == (d1, d2):
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append(row())
                current, state = (d1, d2), hashlib.sha256(ids.encode())
            yield table(done)
            done = []
        if state:
            yield table([row()])

    schema = pa.schema([("d1", pa.int64()), ("d2", pa.int64()), ("ends_sha256", pa.string())])
    return texts.mapInArrow(run, "d1 long, d2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from that without turns (depth 0) to whole conversations.

    ``turns`` has conv_id (long), turn, role and text; turns are ordered by
    turn (null first), then role and text. Null roles and texts count as empty, rows
    without a conv_id do not count. ``conversations`` may name further ids, which have
    no turns. Repeated rows are turns of their own. Without any conversation there are no rows.

    - conv_id: smallest conversation with that beginning; depth: its turns
    - parent_conv_id: conv_id of the beginning that is one turn shorter
    - n_convs: conversations with that beginning; n_children: beginnings one turn longer
    - n_leaves: beginnings from here on that nothing continues
    - saved_tokens: words that need no repeating from here on if each beginning is stored once
    - ends_sha256: digest of the ids of the conversations that end here

    A conversation is sorted within one task, which spills; texts leave that task
    only as digests. What a beginning's subtree holds is added up along the path of each
    turn's smallest conversation, so the work grows with the number of turns.
    """
    ship_package(turns.sparkSession.sparkContext)
    turns = turns.filter("conv_id is not null")
    blocks = materialize(conversation_blocks(turns))
    ids = blocks.filter("ends").select("conv_id")
    silent = ids.limit(0)
    if conversations is not None:
        silent = materialize(conversations.select("conv_id").filter("conv_id is not null").distinct().join(ids, "conv_id", "left_anti"))
    nodes = materialize(shared_beginnings(blocks))
    children = nodes.groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, [*DIGEST], "left").fillna(0, ["n_children"]))

    # Each beginning's own words and leaf, handed up along the path of its smallest conversation.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    paths = blocks.select("conv_id", F.inline("nodes")).select("conv_id", "depth", *DIGEST).join(own, ["conv_id", "depth"], "left")
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = paths.select(*DIGEST, F.sum("saved").over(from_end).alias("saved"), F.sum("leaf").over(from_end).alias("leaf"))
    below = below.filter("saved > 0 or leaf > 0").groupBy(*DIGEST).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))

    zero = F.lit(0).cast("long")
    ended = blocks.filter("ends").select("after.*", "conv_id").union(silent.select(zero, zero, "conv_id"))
    members = ids.union(silent).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    totals = own.agg(F.coalesce(F.sum("saved"), zero).alias("saved_tokens"), F.coalesce(F.sum("leaf"), zero).alias("n_leaves"))
    first_turns = nodes.filter("depth = 1").agg(F.count(F.lit(1)).alias("n_children"))
    (first, count), (saved, leaves), (starts,) = members.first(), totals.first(), first_turns.first()
    long = lambda value, name: F.lit(value).cast("long").alias(name)
    root = turns.sparkSession.range(1 if count else 0).select(
        long(0, "d1"), long(0, "d2"), long(first, "conv_id"), long(0, "depth"), long(None, "parent_conv_id"),
        long(count, "n_convs"), long(starts, "n_children"), long(leaves or 1, "n_leaves"), long(saved, "saved_tokens"),
    )
    # All first turns share one parent, which is known already.
    parents = nodes.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    deeper = nodes.filter("depth > 1").join(parents, [*PARENT]).unionByName(nodes.filter("depth = 1").withColumn("parent_conv_id", long(first, "p")))
    deeper = deeper.join(below, [*DIGEST], "left").fillna(0, ["saved_tokens", "n_leaves"])
    tree = deeper.select(*root.columns).union(root).join(id_digests(ended), [*DIGEST], "left")
    return tree.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]).selectExpr(
        "conv_id", "bigint(depth) depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
