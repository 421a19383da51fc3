"""Hard negatives: rows of other labels that score nearly as high with an anchor as rows of its own label do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenscope.session import materialize

# Anchors that share a spanning tree, and rows that they are compared with at a time.
GROUP_ROWS, BLOCK_ROWS = 512, 8_192
# Tasks that share the blocks of one group of anchors.
SPLITS = 8
SCALE = 256
# A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows dealt evenly over blocks of about ``size``: the block's number and its rows as one Arrow stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batches[0].schema) as stream:
                stream.write_table(pa.Table.from_batches(batches).combine_chunks())
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([sink.getvalue().to_pybytes()])], ["number", "rows"])

    return rows.repartition(-(-max(1, rows.count()) // size)).mapInArrow(run, "number long, rows binary")


def unpacked(rows: bytes) -> tuple[pa.Table, np.ndarray]:
    """The rows of a block, and their vectors as a matrix; shorter ones end in zeros."""
    table = pa.ipc.open_stream(rows).read_all().combine_chunks()
    lists = table.column("vector").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    points = np.zeros((len(sizes), sizes.max()))
    points[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    return table, points


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Shortest tree over the points: (point, parent, distance), parents first; the root is its own parent."""
    near, parent = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    left, order, near[0] = np.ones(len(points), bool), [], 0.0
    for _ in points:
        i = int(np.where(left, near, np.inf).argmin())
        left[i] = False
        order.append((i, int(parent[i]), float(near[i])))
        distance = np.linalg.norm(points - points[i], axis=1)
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], i
    return order


class Search:
    """The ``k`` best rows found so far for each anchor of a group, or for each of its positives.

    Anchors without positives look for rows of their own label, with any score.
    With positives, they look for rows of other labels, within each one's percentages.
    """

    def __init__(self, group: bytes, k: int):
        anchors, self.points = unpacked(group)
        self.k, self.ids, self.labels = k, anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.tree = spanning_tree(self.points)
        self.positives = [[(p["id"], p["score"]) for p in own] if own is not None else [(None, None)] for own in anchors["positives"].to_pylist()]
        none = np.zeros((2, 0), np.int64)
        self.best = [[none for _ in own] for own in self.positives]

    def add(self, block: bytes) -> None:
        """Compare all anchors with a block of rows, each anchor only with rows whose bounds allow a hit.

        The score of a row with an anchor differs from that with the anchor's
        parent by at most their distance times the row's length.
        """
        rows, points = unpacked(block)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        width = min(points.shape[1], self.points.shape[1])
        points, lengths = points[:, :width], np.linalg.norm(points, axis=1)
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for i, parent, distance in self.tree:
            if i == parent:
                low = points @ self.points[i, :width]
                high = low.copy()
            else:
                slack = distance * lengths * (1 + 1e-9)
                low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
            own_label = labels == self.labels[i]
            windows = [self.window(i, j) for j in range(len(self.positives[i]))]
            wanted = np.zeros(len(ids), bool)
            for least, most, worst in windows:
                wanted |= (100 * high >= least) & (100 * low <= most) & (high >= worst)
            wanted &= (own_label if self.positives[i][:1] == [(None, None)] else ~own_label) & (ids != self.ids[i])
            at = np.flatnonzero(wanted)
            scores = points[at] @ self.points[i, :width]
            low[at] = high[at] = scores
            bounds[i] = low, high
            for j, (least, most, worst) in enumerate(windows):
                hit = (100 * scores >= least) & (100 * scores <= most) & (scores >= worst)
                self.keep(i, j, ids[at[hit]], scores[hit].astype(np.int64))

    def window(self, i: int, j: int) -> tuple[float, float, float]:
        """Lowest and highest hundredfold score that counts, and the worst score that still has a place."""
        score, best = self.positives[i][j][1], self.best[i][j]
        worst = best[0, -1] if best.shape[1] == self.k else -np.inf
        return (-np.inf, np.inf, worst) if score is None else (LEAST_PERCENT * score, MOST_PERCENT * score, worst)

    def keep(self, i: int, j: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids) > self.k:
            fair = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[fair], scores[fair]
        found = np.hstack([self.best[i][j], [scores, ids]])
        self.best[i][j] = found[:, np.lexsort([found[1], -found[0]])[: self.k]]

    def results(self) -> pa.RecordBatch:
        rows = [
            (anchor, *positive, vec_id, score)
            for anchor, own, best in zip(self.ids.tolist(), self.positives, self.best)
            for positive, found in zip(own, best)
            for score, vec_id in found.T.tolist()
        ]
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def best_rows(anchors: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor (id, label, vector, positives), or of every positive, with their rank."""
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    groups = materialize(packed(anchors, GROUP_ROWS))
    asked = groups.select(F.col("number").alias("group"), F.col("rows").alias("anchors"), numbers(SPLITS).alias("split"))
    count = (groups.agg(F.max("number")).first()[0] or 0) + 1
    shown = blocks.select((F.col("number") % SPLITS).alias("split"), "rows", numbers(count).alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, current = None, None
        for batch in batches:
            for group, split, rows, group_rows in zip(*(batch.column(c) for c in ("group", "split", "rows", "anchors"))):
                if current != (group.as_py(), split.as_py()):
                    if search:
                        yield search.results()
                    current, search = (group.as_py(), split.as_py()), Search(group_rows.as_py(), k)
                search.add(rows.as_py())
        if search:
            yield search.results()

    found = shown.join(asked, ["group", "split"]).mapInArrow(run, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, rows: DataFrame, n_positives: int = 5, n_negatives: int = 10) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score nearly as high as the positive.

    Both tables have columns id (unique), label and vector (array of long, not
    empty and without nulls); scores are inner products and must stay below
    2 ** 46. An anchor's positives are the ``n_positives`` best other rows of its label.
    A positive's negatives are the ``n_negatives`` best rows of other labels that score
    between LEAST_PERCENT and MOST_PERCENT of the positive's score. Equal scores rank by
    smaller id. Shorter vectors end in zeros. Anchors without positives, and
    positives without negatives, have no rows.

    Rows are cut into blocks of bounded size and each meets every group of
    anchors, whatever its label, so a label with many rows loads no single task.
    """
    blocks = materialize(packed(rows.select("id", F.col("label").cast("long"), "vector"), BLOCK_ROWS))
    anchors = anchors.select("id", F.col("label").cast("long"), "vector")
    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    found = best_rows(anchors.withColumn("positives", none), blocks, n_positives)
    positives = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    negatives = best_rows(anchors.join(positives, "id"), blocks, n_negatives)
    return negatives.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, by inner products in steps of 1/256.

    Embeddings without a label, and those that are null, empty or hold null or
    non-finite components, take no part.
    """
    finite = "vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = embeddings.filter(finite).select(F.col("vec_id").cast("long").alias("id"), "label", steps.alias("vector"))
    return hard_negatives(rows.filter("id % 100 = 0"), rows)
