"""Nearest neighbours of a set of query vectors among all vectors, with vantage-point trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per tree. A task builds one tree after another, so its memory doesn't depend on its input.
SHARD = 16_384
LEAF = 256
#: Queries that are sent to all tasks at a time: about 13 MB at 64 dimensions.
QUERY_BLOCK = 50_000
#: How much sooner than the triangle inequality allows a branch is left out; 1 is an exact search.
RELAX = 1.1
_FOUND = "query_id long, vec_id long, score double"
_CELLS = 1 << 22


@dataclass
class Node:
    """A part of a tree: its rows, or a vantage point with the near and the far half of them."""

    rows: np.ndarray | None = None
    point: np.ndarray | None = None
    radius: float = 0.0
    near: Node | None = None
    far: Node | None = None


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Euclidean distance of each row of ``a`` to each of ``b``; equal rows get equal distances."""
    step = max(1, _CELLS // max(1, b.size))
    parts = [np.sqrt(((a[i : i + step, None] - b[None]) ** 2).sum(axis=-1)) for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.zeros((0, len(b)))


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree over ``vectors``; equal vectors beyond a leaf's size stay in one leaf."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= LEAF:
        return Node(rows=rows)
    # The vector furthest from the first one lies at the edge, where it splits the others best.
    point = vectors[rows[distances(vectors[rows[:1]], vectors[rows])[0].argmax()]]
    away = distances(point[None], vectors[rows])[0]
    radius = float(np.median(away))
    inside = away <= radius
    if inside.all():
        inside = away < radius
    if not inside.any():
        return Node(rows=rows)
    return Node(None, point, radius, build_tree(vectors, rows[inside]), build_tree(vectors, rows[~inside]))


class Search:
    """The nearest vectors found so far for each of several queries, in order of distance and id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries = ids, queries
        self.scores = np.full((len(ids), k), np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer ``vectors`` to the queries ``who``."""
        away = distances(self.queries[who], vectors)
        away[self.ids[who, None] == ids] = np.inf
        better = (away <= self.scores[who, -1:]).any(axis=1) & np.isfinite(away).any(axis=1)
        who, away = who[better], away[better]
        scores = np.hstack([self.scores[who], away])
        found = np.hstack([self.found[who], np.where(np.isinf(away), np.iinfo(np.int64).max, ids)])
        best = np.lexsort((found, scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[who] = np.take_along_axis(scores, best, axis=1)
        self.found[who] = np.take_along_axis(found, best, axis=1)

    def visit(self, node: Node, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray, relax: float) -> None:
        """Search a tree for the queries ``who``: first the half that each lies in, then the other, if it can hold more."""
        if not len(who):
            return
        if node.rows is not None:
            self.add(who, ids[node.rows], vectors[node.rows])
            return
        gap = distances(self.queries[who], node.point[None])[:, 0] - node.radius
        for first, second, mine in ((node.near, node.far, gap <= 0), (node.far, node.near, gap > 0)):
            self.visit(first, who[mine], ids, vectors, relax)
            # Nothing beyond the boundary is nearer than the boundary itself. The margin is for rounding.
            reach = np.abs(gap[mine]) * relax <= self.scores[who[mine], -1] * (1 + 1e-9)
            self.visit(second, who[mine][reach], ids, vectors, relax)


def _matrices(vectors: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and values of the vectors of each length."""
    sizes = np.asarray(pc.list_value_length(vectors))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        flat = pc.list_flatten(vectors.take(pa.array(rows)))
        yield rows, np.asarray(flat, np.float64).reshape(len(rows), size)


def _searching(blocks: list[tuple[np.ndarray, np.ndarray]], k: int, relax: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {queries.shape[1]: Search(ids, queries, k) for ids, queries in blocks}

        def index(waiting: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids = np.asarray(table["vec_id"], np.int64)
            for rows, vectors in _matrices(table["embedding"].combine_chunks()):
                if one := searches.get(vectors.shape[1]):
                    one.visit(build_tree(vectors), np.arange(len(one.ids)), ids[rows], vectors, relax)

        waiting, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), SHARD):
                waiting.append(batch.slice(start, SHARD))
                size += len(waiting[-1])
                if size >= SHARD:
                    index(waiting)
                    waiting, size = [], 0
        if size:
            index(waiting)
        for one in searches.values():
            who, rank = np.nonzero(np.isfinite(one.scores))
            found = [one.ids[who], one.found[who, rank], one.scores[who, rank]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return search


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, and of finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = RELAX) -> DataFrame:
    """The ``k`` vectors nearest to each query: query_id, rank (from 1), vec_id and score, the distance.

    Both tables have vec_id and embedding. Each task puts its vectors into trees and searches these for
    a block of queries at a time. Ties go to the smaller vec_id. A query's own id is no answer to it.
    Rows without id or with a vector that is not ``usable`` take no part, vectors of different length
    are not compared, and of queries with the same id one is answered.
    """
    fit = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    vectors = vectors.where(fit).select("vec_id", "embedding")
    queries = queries.where(fit).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    parts = -(-queries.count() // QUERY_BLOCK)
    found = vectors.sparkSession.createDataFrame([], _FOUND)
    for part in range(parts):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        if table.num_rows:
            ids = np.asarray(table["vec_id"], np.int64)
            blocks = [(ids[rows], values) for rows, values in _matrices(table["embedding"].combine_chunks())]
            shared = vectors.sparkSession.sparkContext.broadcast(blocks)
            found = found.union(vectors.mapInArrow(_shared_search(shared, k, relax), _FOUND))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _shared_search(shared, k: int, relax: float) -> Callable:
    return lambda batches: _searching(shared.value, k, relax)(batches)
