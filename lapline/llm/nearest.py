"""Exact top-k search by inner product with two cover trees.

Queries and candidates are dealt into blocks of bounded size, and every query
block meets every candidate block. Within such a pair both sides are indexed
by a cover tree, whose nodes know a centre and the radius that covers what lies
below. The radii bound every score between two nodes, so a pair of nodes is
skipped when even that bound is below the worst k-th score so far in its group
of queries.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and of queries, on average.
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 1024
#: Points up to which a node is not divided further: so many are compared faster than their bounds.
LEAF = 512
#: The score of a place without a match.
NOTHING = -(2**63 - 1)
#: Children of a node; points beyond the last one's reach go to the nearest.
CHILDREN = 32


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Divide points among centres that lie more than half the radius apart, again and again."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(distance.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner = distance, np.zeros(len(rows), int)
    for child in range(1, CHILDREN):
        farthest = int(nearest.argmax())
        if nearest[farthest] <= node.radius / 2:
            break
        distance = np.linalg.norm(points[rows] - points[rows[farthest]], axis=1)
        owner = np.where(distance < nearest, child, owner)
        nearest = np.minimum(nearest, distance)
    node.children = [cover_tree(points, rows[owner == child]) for child in np.unique(owner)]
    return node


def _limit(a: Node, b: Node) -> float:
    """No point of one node scores higher with one of the other; the factor covers rounding."""
    bound = a.centre @ b.centre + np.linalg.norm(a.centre) * b.radius + np.linalg.norm(b.centre) * a.radius + a.radius * b.radius
    return float(bound + 1e-9 * abs(bound) + 1e-6)


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best points, best first, ties to the smaller id.

    A point with the query's own id takes no part. Missing places hold
    ``NOTHING`` as score.
    """
    scores = np.full((len(queries), k), NOTHING)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(points):
        return scores, found
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0)) * max(1, points.shape[1])
    exact = np.float64 if largest < 2**53 else np.int64  # sums below 2 ** 53 are exact in floating point
    left, right = queries.astype(exact), points.astype(exact)
    top = (cover_tree(queries.astype(float)), cover_tree(points.astype(float)))
    heap = [(-_limit(*top), 0, *top)]
    pushed = 0
    while heap:
        limit, _, a, b = heapq.heappop(heap)
        if -limit < scores[a.rows, -1].min():
            continue
        if a.children or b.children:
            split_a = a.children and (not b.children or a.radius > b.radius)
            for x, y in ((c, b) for c in a.children) if split_a else ((a, c) for c in b.children):
                if (bound := _limit(x, y)) >= scores[x.rows, -1].min():
                    pushed += 1
                    heapq.heappush(heap, (-bound, pushed, x, y))
            continue
        new = (left[a.rows] @ right[b.rows].T).astype(np.int64)
        new_ids = np.broadcast_to(ids[b.rows], new.shape)
        new = np.where(new_ids == query_ids[a.rows, None], NOTHING, new)
        all_scores = np.concatenate([scores[a.rows], new], axis=1)
        all_ids = np.where(all_scores == NOTHING, np.iinfo(np.int64).max, np.concatenate([found[a.rows], new_ids], axis=1))
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[a.rows] = np.take_along_axis(all_scores, best, axis=1)
        found[a.rows] = np.take_along_axis(all_ids, best, axis=1)
    return scores, found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors.to_pylist()):
        row[: len(vector)] = vector
    return matrix


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The k best matches of each query among all other rows: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components become ``floor(scale * x)``, and the score is the inner product
    of these integers; ties go to the smaller id. Vectors that are NULL or hold
    a NULL or non-finite component take no part, nor do rows without an id. A
    shorter vector is filled up with zeros. Repeated rows are candidates of
    their own, while a repeated query id is asked once. Fewer than k candidates
    give fewer rows.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asked"))
    points = rows.select("id", "vector")
    queries = rows.where("asked").groupBy("id").agg(F.min("vector").alias("vector"))
    count, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, groups = max(1, -(-count // CANDIDATE_BLOCK)), max(1, -(-asked // QUERY_BLOCK))

    def pairs(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        dealt = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def best(asked: pa.Table, others: pa.Table) -> pa.Table:
        width = max([0, *(len(v) for t in (asked, others) for v in t["vector"])])
        query_ids = np.asarray(asked["id"])
        scores, found = search(_matrix(asked["vector"], width), query_ids, _matrix(others["vector"], width), np.asarray(others["id"]), k)
        there = scores != NOTHING
        return pa.table({"query_id": np.repeat(query_ids, there.sum(axis=1)), "vec_id": found[there], "score": scores[there]})

    left = pairs(queries, "part", groups, "block", blocks).groupBy("part", "block")
    right = pairs(points, "block", blocks, "part", groups).groupBy("part", "block")
    found = left.cogroup(right).applyInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
