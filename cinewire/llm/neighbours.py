"""Approximate nearest neighbours by largest inner product.

Vectors get one more component that gives all of them the same length, after
which the largest inner product is the smallest distance.  A few Gaussian
(stable) projections shrink the vectors to ``PLANES`` numbers, whose squared
distance is the true one times a chi-square variable.  A kd-tree over the
projections returns its leaves nearest first; their vectors are verified on
the original components, until the chi-square test says that a vector as near
as the worst one found would hardly lie as far off as the nearest of the next
leaf.  Queries of one cell are searched together, so that a leaf is compared with
all queries that still need it at once.

The upper levels of the tree, fitted on a sample, deal the vectors to cells
that are searched in parallel.  A query first searches its own cell and then,
with the distance found there, the other cells that pass the same test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.llm.corpus import saved

PLANES = 8
LEAF_ROWS = 64
CELL_ROWS = 16_384
SAMPLE_ROWS = 20_000
QUERY_ROWS = 256  # queries searched together
STEP_LEAVES = 16  # leaves verified between two tests
HITS = "query_id long, vec_id long, score double"


def chance_beyond(x: np.ndarray) -> np.ndarray:
    """P(chi-square with ``PLANES`` degrees of freedom > x)."""
    half = np.minimum(np.asarray(x, np.float64) / 2, 700)
    return np.exp(-half) * sum(half ** k / math.factorial(k) for k in range(PLANES // 2))


def test_limit(doubt: float) -> float:
    """The chi-square value that is exceeded with probability ``doubt``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if chance_beyond(middle) > doubt else (low, middle)
    return high


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a point from each box; 0 inside."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(-1)


@dataclass
class Projection:
    """The extra component and the projections, the same for all tasks."""

    length: float
    planes: np.ndarray

    @classmethod
    def random(cls, size: int, length: float, seed: int = 7) -> Projection:
        return cls(length, np.random.default_rng(seed).standard_normal((size + 1, PLANES)))

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of indexed vectors, scaled to length one at most."""
        unit = vectors / self.length
        extra = np.sqrt(np.maximum(1 - (unit ** 2).sum(1), 0))
        return unit @ self.planes[:-1] + extra[:, None] * self.planes[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of queries, scaled to length one."""
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.planes[:-1]


def leaves(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree, split at medians of the widest axis."""
    todo, out = [np.arange(len(points))], []
    while todo:
        part = todo.pop()
        if len(part) <= rows:
            out.append(part)
            continue
        own = points[part]
        half = len(part) // 2
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)
        todo += [part[order[:half]], part[order[half:]]]
    return out


class Cells:
    """Upper levels of the kd-tree: axis and threshold of each inner node."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, n = depth, 1 << depth
        self.axis, self.at = np.zeros(n, np.int64), np.zeros(n)
        self.low, self.high = np.full((2 * n, PLANES), -np.inf), np.full((2 * n, PLANES), np.inf)
        parts = {1: sample}
        for node in range(1, n):
            own = parts.pop(node)
            axis = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
            at = float(np.median(own[:, axis])) if len(own) else 0.0
            self.axis[node], self.at[node] = axis, at
            for child, side in ((2 * node, own[:, axis] <= at), (2 * node + 1, own[:, axis] > at)):
                parts[child] = own[side]
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = at
        self.low, self.high = self.low[n:], self.high[n:]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node - (1 << self.depth)


class Index:
    """The vectors of one cell and their kd-tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        parts = leaves(points := projection.rows(vectors), LEAF_ROWS)
        order = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.ids, self.vectors, self.length = ids[order], vectors[order], projection.length
        self.points = points[order]
        self.starts = np.cumsum([0, *(len(p) for p in parts)])

    def search(self, vectors: np.ndarray, points: np.ndarray, k: int, worst: np.ndarray,
               doubt: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, ids and inner products of the ``k`` nearest found to each query.

        ``worst`` is the k-th best inner product known from elsewhere.  A query
        leaves out the leaves whose nearest projected vector lies so far off
        that one beyond ``worst`` would do so with a probability under ``doubt``.
        """
        size = np.linalg.norm(vectors, axis=1) * self.length
        apart = (points ** 2).sum(1)[:, None] + (self.points ** 2).sum(1) - 2 * points @ self.points.T
        far = np.minimum.reduceat(apart, self.starts[:-1], axis=1)
        order, limit = np.argsort(far.mean(0)), test_limit(doubt)
        worst, top = worst.copy(), np.full((len(vectors), k), -np.inf)
        hits = []
        for at in range(0, len(order), STEP_LEAVES):
            step = order[at:at + STEP_LEAVES]
            squared = np.maximum(2 - 2 * np.maximum(worst, -size) / size, 1e-12)
            still = np.flatnonzero((far[:, step] <= limit * squared[:, None]).any(1))
            if not len(still):
                continue
            rows = np.concatenate([np.arange(self.starts[j], self.starts[j + 1]) for j in step])
            found = vectors[still] @ self.vectors[rows].T
            both = np.concatenate([top[still], found], axis=1)
            top[still] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            # A product of matrices may differ in its last digits, so a little less than the worst is kept too.
            worst[still] = np.maximum(worst[still], top[still].min(1) - 1e-12 * size[still])
            query, row = np.nonzero(found >= worst[still][:, None])
            hits.append((still[query], rows[row]))
        query, row = (np.concatenate(x) for x in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 2
        scores = np.concatenate([(vectors[query[j:j + 4096]] * self.vectors[row[j:j + 4096]]).sum(1)
                                 for j in range(0, len(query), 4096)] or [np.zeros(0)])
        best = np.lexsort((self.ids[row], -scores, query))
        query, row, scores = query[best], row[best], scores[best]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < k], self.ids[row[place < k]], scores[place < k]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose vector has only finite components, not all zero, and the usual size."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    size = rows.select(F.mode(F.size("embedding"))).first()[0]
    return rows.where(F.size("embedding") == (size or 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, doubt: float = 0.05) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each query.

    Both have ``vec_id`` and ``embedding``; a query is never its own neighbour.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by
    the smaller ``vec_id``; all candidates if there are fewer than ``k``.
    Vectors that are null, zero, of unusual size or hold a null or non-finite
    component take no part, nor do rows without ``vec_id``.  ``doubt`` is the
    chance to miss a neighbour that the search accepts.
    """
    rows, asked = usable(vectors), usable(queries)
    # Of equal vectors only the first k + 1 can be among anyone's nearest.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n")
    # Equal queries are searched once.
    different = asked.groupBy("embedding").agg(F.min("vec_id").alias("query_id"))
    total, length, size = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))), F.max(F.size("embedding"))).first()
    if not total:
        return asked.where("false").select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                                           F.lit(0.0).alias("score"))
    projection = Projection.random(size, length)
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < SAMPLE_ROWS).select("embedding")
    sample = np.array([r[0] for r in chosen.collect()], np.float64).reshape(-1, size)
    cells = Cells(projection.rows(sample), max(0, math.ceil(math.log2(total / CELL_ROWS))))
    held = vectors.sparkSession.sparkContext.broadcast((projection, cells))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, cells = held.value
        for batch in batches:
            cell = cells.of(projection.rows(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], ["cell", "id", "vector"])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Own cell of queries without a bound; of the others, all that pass the test."""
        projection, cells = held.value
        for batch in batches:
            vectors = _matrix(batch.column(1))
            points = projection.queries(vectors)
            own, bounds = cells.of(points), batch.column(2).to_pylist()
            row, cell = [], []
            for i, (vector, point, bound) in enumerate(zip(vectors, points, bounds)):
                if bound is None:
                    wanted = own[i:i + 1]
                else:
                    squared = max(2 - 2 * bound / (np.linalg.norm(vector) * projection.length), 1e-12)
                    wanted = np.flatnonzero(chance_beyond(box_distance(point, cells.low, cells.high) / squared) >= doubt)
                    wanted = wanted[wanted != own[i]]
                row += [i] * len(wanted)
                cell += wanted.tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int64()), *(c.take(pa.array(row, pa.int64())) for c in batch.columns)],
                ["cell", "id", "vector", "bound"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by cell, its vectors before its queries."""
        projection, _ = held.value
        now, parts, index = None, [], None
        for batch in batches:
            out = []
            if len(batch):
                cell, asks, own = (batch.column(j).to_numpy(zero_copy_only=False) for j in (0, 1, 2))
                matrix, bounds = _matrix(batch.column(3)), batch.column(4).fill_null(-np.inf).to_numpy()
                edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
                for a, b in zip([0, *edges], [*edges, len(batch)]):
                    if cell[a] != now:
                        now, parts, index = cell[a], [], None
                    if not asks[a]:
                        parts.append((own[a:b], matrix[a:b]))
                    elif parts:
                        index = index or Index(*(np.concatenate(x) for x in zip(*parts)), projection)
                        for j in range(a, b, QUERY_ROWS):
                            some = slice(j, min(j + QUERY_ROWS, b))
                            query, ids, scores = index.search(
                                matrix[some], projection.queries(matrix[some]), k + 1, bounds[some], doubt)
                            out.append((own[some][query], ids, scores))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*out)] or [pa.array([], t) for t in
                                                                     (pa.int64(), pa.int64(), pa.float64())],
                ["query_id", "vec_id", "score"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    indexed = saved(rows.mapInArrow(placed, f"cell long, id long, vector {kind}"))

    def search(queries: DataFrame) -> DataFrame:
        queries = queries.mapInArrow(routed, f"cell long, id long, vector {kind}, bound double")
        both = indexed.select("cell", F.lit(False).alias("asks"), "id", "vector", F.lit(None).cast("double").alias("bound")).union(
            queries.select("cell", F.lit(True), "id", "vector", "bound"))
        return both.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(searched, HITS)

    near = saved(search(different.select("query_id", "embedding", F.lit(None).cast("double"))))
    known = near.groupBy("query_id").agg(F.when(F.count("*") > k, F.min("score")).otherwise(-float("inf")).alias("bound"))
    rest = search(different.join(known, "query_id", "left").select(
        "query_id", "embedding", F.coalesce("bound", F.lit(-float("inf")))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = (near.union(rest).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
            .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("hits")))
    answers = different.join(best, "query_id").select("embedding", "hits")
    return (asked.join(answers, "embedding")
            .select(F.col("vec_id").alias("query_id"), F.posexplode(F.slice(
                F.filter("hits", lambda hit: hit["vec_id"] != F.col("vec_id")), 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))
