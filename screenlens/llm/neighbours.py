"""Approximate nearest neighbours by largest inner product, found by counting collisions.

Every vector is projected on ``PROJECTIONS`` random lines. A block of vectors keeps one sorted array of
projections per line, and each vector's place in every array. A query opens a window around its own
projection in each array; a vector collides with it once for every window that holds its place. The
arrays serve windows of any radius, so a larger radius needs no new hashing.

1. The radius grows step by step until at least k vectors collide in ``needed`` windows. These are
   verified.
2. The k-th best of them bounds the distance of the true neighbours. The windows take this radius, and
   all vectors that now collide often enough are verified. One within the radius collides in each
   window with a known probability, whatever the data, which sets ``needed``.

Largest inner product becomes least distance when all vectors get the norm of the longest, by one more
dimension for stored vectors and by scaling for queries. Scores are exact: products are added in double
precision in the order of the dimensions, so equal vectors tie.

Stored vectors and queries meet in blocks of bounded size. This work grows with the product of both
counts; a query set of fixed size makes it linear.

Defined cases: vectors that are null, zero or hold a null or non-finite component take no part, nor do
rows without an id. Shorter vectors end in zeros. An id that repeats counts once, with its least
vector. Other columns aren't read. With fewer than k candidates all are returned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
WIDTH = 1.5  #: half a window, in standard deviations of the projected distance at the current radius
GROWTH = 1.25  #: from one radius to the next
MARGIN = 0.7  #: standard deviations by which a true neighbour may have fewer collisions than expected
STORED_ROWS, QUERY_ROWS = 60_000, 1 << 14  #: the largest blocks, about
FOUND = "query_id long, vec_id long, score double"


def _lines(dimensions: int) -> np.ndarray:
    """Random directions, drawn as whole orthogonal bases; a difference of length 1 projects to about 1."""
    rng = np.random.default_rng(11)
    bases = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-PROJECTIONS // dimensions))]
    return np.concatenate(bases)[:PROJECTIONS].T * math.sqrt(dimensions)


def _needed() -> int:
    """The collisions that make a vector a candidate."""
    share = math.erf(WIDTH / math.sqrt(2))
    return math.ceil(PROJECTIONS * share - MARGIN * math.sqrt(PROJECTIONS * share * (1 - share)))


def _rows(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and vectors; of a repeated id the least vector."""
    ids = table["id"].to_numpy()
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(ids), dimensions))
    vectors[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) > 0]
    return ids[order], vectors[order]


class SortedProjections:
    """One block of stored vectors with its sorted arrays."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.longest, self.columns = ids, longest, np.ascontiguousarray(vectors.T)
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.lines = _lines(vectors.shape[1] + 1)
        projected = (np.column_stack((vectors, rest)) @ self.lines).T
        order = np.argsort(projected, axis=1)
        # one array after the other, each moved beyond the last, so that one search serves all
        self.shift = 4 * (1 + np.abs(projected).max()) * np.arange(PROJECTIONS)
        self.sorted = (np.take_along_axis(projected, order, axis=1) + self.shift[:, None]).ravel()
        self.places = np.empty(order.shape, np.uint16 if len(ids) < 1 << 16 else np.uint32)
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=self.places.dtype)[None], axis=1)
        self.radius = longest / 4

    def _collisions(self, centre: np.ndarray, half: float) -> np.ndarray:
        """In how many windows around the query each vector stands."""
        ends = np.searchsorted(self.sorted, (centre + self.shift - half, centre + self.shift + half))
        first, end = np.clip(ends - np.arange(PROJECTIONS) * len(self.ids), 0, len(self.ids))
        total = np.zeros(len(self.ids), np.uint8)
        for places, begin, size in zip(self.places, *(x.astype(self.places.dtype) for x in (first, end - first)), strict=True):
            # places before the window wrap around to large numbers
            total += (places - begin < size).view(np.uint8)
        return total

    def _scores(self, query: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at))
        for x, column in zip(query, self.columns, strict=True):
            total += x * column[at]
        return total

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k nearest vectors found, best first.

        The search starts a step below the radius that the last query needed.
        """
        norm = math.sqrt((query**2).sum())
        centre = np.append(query * (self.longest / norm), 0.0) @ self.lines
        radius, last = self.radius / GROWTH, False
        while True:
            # two points on a sphere are at most twice its radius apart
            everything = radius >= 2 * self.longest
            found = np.ones(len(self.ids), bool) if everything else self._collisions(centre, WIDTH * radius) >= _needed()
            at = np.flatnonzero(found & (self.ids != query_id))
            if len(at) < k and not everything:
                radius *= GROWTH
                continue
            scores = self._scores(query, at)
            if not last and not everything:
                bound = math.sqrt(max(0.0, 2 * self.longest**2 - 2 * np.partition(scores, -k)[-k] * self.longest / norm))
                last = True
                if bound > radius:
                    radius = bound
                    continue
            self.radius = max(radius, self.longest / 100)
            best = np.lexsort((self.ids[at], -scores))[:k]
            return self.ids[at[best]], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each row with ``is_query``: ``query_id``, ``rank``, ``vec_id`` and ``score`` of its k nearest.

    ``vectors`` has ``vec_id`` and ``embedding``. A query isn't its own neighbour; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    rows = (
        vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("q"))
        .where("id IS NOT NULL")
        .where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
        .where(F.exists("vector", lambda x: x != 0))
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    about = rows.agg(F.count("*"), F.count_if("q"), F.max(F.size("vector")), F.max(squares)).first()
    n, n_queries, dimensions, longest = about[0], about[1], about[2] or 1, math.sqrt(about[3] or 0.0)
    stored_blocks = max(1, -(-n // STORED_ROWS))
    # few stored blocks need more query blocks to keep all cores busy
    query_blocks = max(-(-n_queries // QUERY_ROWS), -(-2 * spark.sparkContext.defaultParallelism // stored_blocks))

    def search(keys: tuple, queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and stored.num_rows:
            block = SortedProjections(*_rows(stored, dimensions), longest)
            for query_id, query in zip(*_rows(queries, dimensions), strict=True):
                ids, scores = block.nearest(query_id, query, k)
                out.append((np.full(len(ids), query_id), ids, scores))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    def part(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks))

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    queries = rows.where("q").select("id", "vector", part(query_blocks).alias("qb"), each(stored_blocks).alias("sb"))
    stored = rows.select("id", "vector", each(query_blocks).alias("qb"), part(stored_blocks).alias("sb"))
    found = queries.groupBy("qb", "sb").cogroup(stored.groupBy("qb", "sb")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
