"""Exact top-k inner products by searching cover trees of queries and of data together."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenscope.llm.tables import table

LEAF = 256
FANOUT = 8
# Points of the best data leaves that a query leaf is compared with at once.
COMPARED = 1_024
# Rows of each tree; a group of queries meets every block of data.
QUERY_ROWS, DATA_ROWS = 2_048, 8_192
# Tasks that share the blocks of one group of queries.
SPLITS = 8
SCALE = 64


@dataclass
class CoverTree:
    """Points in an order that keeps every node's together; nodes[i] = (start, end, first child, children).

    A node's centre is its first point; radii hold the distance to its farthest.
    """

    ids: np.ndarray
    points: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Split each node among centres picked farthest first.

        So every centre is at least as far from the others as any point is from its own.
        """
        ids, points = ids.copy(), points.astype(np.float64)
        nodes, radii = [[0, len(ids), 0, 0]], []
        for node in nodes:
            start, end = node[:2]
            mine = points[start:end]
            near = np.linalg.norm(mine - mine[:1], axis=1)
            radii.append(near.max(initial=0.0))
            if end - start <= LEAF or radii[-1] == 0:
                continue
            owner, centres = np.zeros(len(mine), np.int64), [0]
            while len(centres) < FANOUT and near.max() > 0:
                centres.append(int(near.argmax()))
                distance = np.linalg.norm(mine - mine[centres[-1]], axis=1)
                closer = distance < near
                owner[closer], near[closer] = len(centres) - 1, distance[closer]
            # Each centre comes first among its own points.
            order = np.lexsort([near, owner])
            points[start:end], ids[start:end] = mine[order], ids[start:end][order]
            ends = start + np.cumsum(np.bincount(owner, minlength=len(centres)))
            node[2:] = len(nodes), len(centres)
            nodes.extend([a, b, 0, 0] for a, b in zip([start, *ends[:-1].tolist()], ends.tolist()))
        return cls(ids, points, np.array(nodes), np.array(radii))

    def children(self, node: int) -> range:
        first, count = self.nodes[node, 2:]
        return range(first, first + count)

    def pack(self) -> list[bytes]:
        return [self.ids.astype("<i8").tobytes(), self.points.astype("<f8").tobytes(), self.nodes.astype("<i8").tobytes(), self.radii.astype("<f8").tobytes()]

    @classmethod
    def unpack(cls, ids: bytes, points: bytes, nodes: bytes, radii: bytes) -> CoverTree:
        numbers = np.frombuffer(ids, "<i8")
        return cls(numbers, np.frombuffer(points, "<f8").reshape(len(numbers), -1), np.frombuffer(nodes, "<i8").reshape(-1, 4), np.frombuffer(radii, "<f8"))


class Search:
    """The best ``k`` of all data trees shown so far, for every query of one tree."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.found = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def bounds(self, query: int, data: CoverTree, nodes: np.ndarray) -> np.ndarray:
        """Highest inner product that points of a query node and of data nodes can have."""
        centre, radius = self.queries.points[self.queries.nodes[query, 0]], self.queries.radii[query]
        centres, radii = data.points[data.nodes[nodes, 0]], data.radii[nodes]
        bound = centres @ centre + np.linalg.norm(centre) * radii + np.linalg.norm(centres, axis=1) * radius + radius * radii
        return bound + 1e-9 * (1 + np.abs(bound))

    def worst(self, query: int) -> float:
        """The lowest kth score within a query node."""
        start, end = self.queries.nodes[query, :2]
        return self.scores[start:end, -1].min()

    def add(self, data: CoverTree, query: int = 0, nodes: np.ndarray | None = None) -> None:
        """Compare a query node with data nodes; pairs that cannot reach the worst kth score are left out."""
        nodes = np.zeros(1, np.int64) if nodes is None else nodes
        bounds = self.bounds(query, data, nodes)
        keep = bounds >= self.worst(query)
        nodes, bounds = nodes[keep], bounds[keep]
        if len(children := self.queries.children(query)):
            deeper = np.array([c for n in nodes for c in (data.children(n) or [n])], np.int64)
            for child in children:
                self.add(data, child, deeper)
            return
        heap = [(-bound, node) for bound, node in zip(bounds.tolist(), nodes.tolist())]
        heapq.heapify(heap)
        leaves, size = [], 0
        while heap and -heap[0][0] >= self.worst(query):
            _, node = heapq.heappop(heap)
            if len(below := data.children(node)):
                below = np.array(below)
                for bound, child in zip(self.bounds(query, data, below).tolist(), below.tolist()):
                    heapq.heappush(heap, (-bound, child))
            else:
                leaves.append(np.arange(*data.nodes[node, :2]))
                size += len(leaves[-1])
                if size >= COMPARED:
                    self.compare(data, query, np.concatenate(leaves))
                    leaves, size = [], 0
        if leaves:
            self.compare(data, query, np.concatenate(leaves))

    def compare(self, data: CoverTree, query: int, columns: np.ndarray) -> None:
        """Score a query leaf against some of the data; only queries with a score that gets a place are ranked anew."""
        first = self.queries.nodes[query, 0]
        rows = slice(*self.queries.nodes[query, :2])
        scores = self.queries.points[rows] @ data.points[columns].T
        scores[self.queries.ids[rows][:, None] == data.ids[columns]] = -np.inf
        better = np.flatnonzero(scores.max(axis=1) >= self.scores[rows, -1])
        scores, rows = scores[better], first + better
        ids = np.broadcast_to(data.ids[columns], scores.shape)
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], ids])
        best = np.lexsort([ids, -scores])[:, : self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def results(self) -> pa.RecordBatch:
        real = self.scores > -np.inf
        owners = np.broadcast_to(self.queries.ids[:, None], real.shape)
        return pa.record_batch([pa.array(owners[real]), pa.array(self.found[real]), pa.array(self.scores[real].astype(np.int64))], ["query_id", "vec_id", "score"])


def trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows (id, vector) dealt evenly over ``parts`` cover trees, with the number of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            lists = rows.column("vector").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            points = np.zeros((len(sizes), sizes.max()))
            points[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
            tree = CoverTree.build(rows.column("id").to_numpy(), points)
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), *(pa.array([b], pa.binary()) for b in tree.pack())], [*names])

    names = ["number", "ids", "points", "nodes", "radii"]
    return vectors.repartition(parts).mapInArrow(run, "number long, ids binary, points binary, nodes binary, radii binary")


def top_inner_products(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products with ``data``: query_id, rank, vec_id and score.

    Both have columns id (long) and vector (array of long, without nulls).
    Equal scores rank by smaller vec_id, and a query does not meet its own id.
    Queries that share an id count once, with the vector that sorts first.
    Shorter vectors end in zeros; scores must stay below 2 ** 53. Queries are
    split into trees of bounded size, and each meets every data tree once.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    groups, blocks = -(-max(1, queries.count()) // QUERY_ROWS), -(-max(1, data.count()) // DATA_ROWS)
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = trees(queries, groups).select("*", numbers(SPLITS).alias("split"))
    asked = asked.select(F.col("number").alias("group"), "split", *(F.col(c).alias(f"query_{c}") for c in ("ids", "points", "nodes", "radii")))
    shown = trees(data, blocks).select((F.col("number") % SPLITS).alias("split"), "ids", "points", "nodes", "radii", numbers(groups).alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, current = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                cell = lambda name: batch.column(name)[row].as_py()
                if current != (cell("group"), cell("split")):
                    if search:
                        yield search.results()
                    current = cell("group"), cell("split")
                    search = Search(CoverTree.unpack(*(cell(f"query_{c}") for c in ("ids", "points", "nodes", "radii"))), k)
                search.add(CoverTree.unpack(*(cell(c) for c in ("ids", "points", "nodes", "radii"))))
        if search:
            yield search.results()

    found = shown.join(asked, ["group", "split"]).mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one, in steps of 1/64."""
    finite = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = table(spark, data_dir, "embeddings").filter(finite).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    return top_inner_products(vectors.filter("id % 20 = 0"), vectors, k=20)
