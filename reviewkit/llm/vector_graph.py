"""Nearest neighbours by search graphs.

Vectors are dealt to shards, and each shard has a directed graph.  A greedy
search for every vector proposes its neighbours; pruning then keeps an edge
only if no kept neighbour is clearly nearer to its end, so few edges lead far.
A query is searched in each shard from the same entry with a beam of the best
vectors met so far, and the nearest of all shards are its answer.

Nearness is the inner product.  One more coordinate gives all vectors of a
shard the same length, which makes the largest inner product the smallest
distance, so the graph works in an ordinary space.  Queries have 0 there, while
short vectors have much, so they lie apart.  Each vector therefore also searches
as a query of its direction would, and is linked to what that finds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.session import written


SHARD_ROWS = 8_192
DEGREE = 32          # edges of a vector after pruning; it may gather twice as many between
BUILD_BEAM = 64
SEARCH_BEAM = 128
RELAXED = 1.35        # how much nearer a kept neighbour must be to the end of an edge to replace it
BATCH = 1_024        # searches that take their steps together
QUERY_BLOCK = 65_536  # queries that a task answers from one shard


@dataclass
class SearchGraph:
    """Unit-length ``points``, the ends of their edges (-1: none), and the entries of searches."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over ``longest`` with one more coordinate that makes their length 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    return np.column_stack([scaled, rest]).astype(np.float32)


def as_queries(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more coordinate, which is 0."""
    flat = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    return np.column_stack([flat, np.zeros(len(vectors))]).astype(np.float32)


def beam_search(graph: SearchGraph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(points, nearness) of the ``beam`` nearest found for each query, nearest first; -1 where there are fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    met = np.zeros((n, len(graph.points) + 1), bool)
    met[:, -1] = True
    found = np.full((n, beam), -1, np.int32)
    near = np.full((n, beam), -np.inf, np.float32)
    start = graph.entries[:beam]
    found[:, :len(start)], near[:, :len(start)] = start, queries @ graph.points[start].T
    met[:, start] = True
    done = found < 0
    active = np.arange(n)
    while len(active):
        open_near = np.where(done[active], -np.inf, near[active])
        # Two points of each beam are followed at a time.
        best = np.argpartition(-open_near, 1, axis=1)[:, :2] if beam > 1 else np.zeros((len(active), 1), int)
        valid = np.take_along_axis(open_near, best, 1) > -np.inf
        some = valid.any(axis=1)
        active, best, valid = active[some], best[some], valid[some]
        if not len(active):
            break
        at = rows[:len(active)]
        done[active[:, None], best] = True
        steps = np.where(valid[..., None], graph.edges[found[active[:, None], best]], -1).reshape(len(active), -1)
        steps.sort(axis=1)
        steps[:, 1:][steps[:, 1:] == steps[:, :-1]] = -1
        fresh = ~met[active[:, None], steps]
        met[active[:, None], steps] = True
        steps = np.where(fresh, steps, -1)
        nearness = np.matmul(graph.points[steps], queries[active][:, :, None])[..., 0]
        nearness[~fresh] = -np.inf
        all_near = np.concatenate([near[active], nearness], axis=1)
        order = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[active] = all_near[at, order]
        found[active] = np.concatenate([found[active], steps], axis=1)[at, order]
        done[active] = np.concatenate([done[active], ~fresh], axis=1)[at, order]
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def pruned(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours for each point in ``of``, from its row of candidates (-1: none)."""
    n = len(of)
    there = points[candidates]
    far = 1 - np.matmul(there, points[of][:, :, None])[..., 0]
    far[(candidates < 0) | (candidates == of[:, None])] = np.inf
    out = np.full((n, DEGREE), -1, np.int32)
    rows = np.arange(n)
    for k in range(DEGREE):
        best = far.argmin(axis=1)
        some = far[rows, best] < np.inf
        if not some.any():
            break
        out[some, k] = candidates[rows, best][some]
        between = 1 - np.matmul(there, there[rows, best][:, :, None])[..., 0]
        far[RELAXED * between <= far] = np.inf
        far[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray, directions: np.ndarray, seed: int = 1) -> SearchGraph:
    """A search graph over unit-length points; ``directions`` are queries like each of them."""
    n, rng = len(points), np.random.default_rng(seed)
    edges = np.full((n, 2 * DEGREE), -1, np.int32)
    middle = int(np.argmax(points @ points.mean(axis=0)))
    entries = np.unique(np.append(rng.integers(0, n, 7), middle)).astype(np.int32)
    edges[:, :DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    graph = SearchGraph(points, edges, entries)
    for rows in np.array_split(rng.permutation(n).astype(np.int32), max(1, -(-n // BATCH))):
        proposed = [beam_search(graph, sought[rows], BUILD_BEAM)[0] for sought in (points, directions)]
        candidates = np.concatenate([*proposed, edges[rows]], axis=1)
        edges[rows, DEGREE:] = -1
        edges[rows, :DEGREE] = pruned(points, rows, candidates)
        # Every new edge is proposed to its end as well.
        start, end = np.repeat(rows, DEGREE), edges[rows, :DEGREE].ravel()
        order = np.argsort(end, kind="stable")
        start, end = start[order], end[order]
        start, end = start[end >= 0], end[end >= 0]
        ends, first, count = np.unique(end, return_index=True, return_counts=True)
        free = np.count_nonzero(edges[ends] < 0, axis=1)
        for short in (True, False):
            part = np.flatnonzero((count <= free) == short)
            if not len(part):
                continue
            wide = np.full((len(part), int(count[part].max())), -1, np.int32)
            turn = np.arange(wide.shape[1])
            inside = turn < count[part][:, None]
            wide[inside] = start[(first[part][:, None] + turn)[inside]]
            if short:
                joined = np.sort(np.concatenate([edges[ends[part]], wide], axis=1), axis=1)[:, ::-1]
                edges[ends[part]] = joined[:, :2 * DEGREE]
            else:
                for some in np.array_split(np.arange(len(part)), max(1, len(part) * wide.shape[1] // (BATCH * 128))):
                    at = ends[part[some]]
                    edges[at, DEGREE:] = -1
                    edges[at, :DEGREE] = pruned(points, at, np.concatenate([edges[at], wide[some]], axis=1))
    return graph


def search_shard(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows of ``vectors``, inner product in double precision) of each query's ``k`` nearest found; -1: none."""
    longest = float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max()))
    graph, flat = build_graph(lengthened(vectors, longest), as_queries(vectors)), as_queries(queries)
    found = np.concatenate([beam_search(graph, part, max(SEARCH_BEAM, 2 * k))[0]
                            for part in np.array_split(flat, max(1, -(-len(flat) // BATCH)))])
    score = np.matmul(vectors[found], queries[:, :, None])[..., 0]
    score[found < 0] = -np.inf
    order = np.argsort(-score, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _search(shard: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    found = score = np.zeros((0, 0))
    if len(shard) and len(asked):
        found, score = search_shard(_matrix(shard["vector"]), _matrix(asked["vector"]), k)
    row, rank = np.nonzero(score > -np.inf)
    return pa.table({"query_id": asked["query_id"].combine_chunks().take(pa.array(row)),
                     "ids": shard["ids"].combine_chunks().take(pa.array(found[row, rank].astype(np.int64))),
                     "score": pa.array(score[row, rank], pa.float64())})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both tables have the columns ``id_col`` and ``vector_col``.  A row is no
    neighbour of a query with its own id.  Ranks start at 1, with ties to the
    smaller id; ``score`` is the inner product in double precision.  Rows take
    no part if their id or vector is null, if a component is null or not
    finite, if all are zero, or if their length is not that of most vectors.
    A query without any neighbour has no row.  Equal vectors are one point of a
    graph, which stands for the smallest of their ids, as many as can be
    answers.  Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.where(F.col("id").isNotNull() & good & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = size["size"] if size else 0
    rows, asked = rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    smallest = Window.partitionBy("vector").orderBy("id")
    points = written(rows.distinct().withColumn("turn", F.row_number().over(smallest)).where(F.col("turn") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "graph-points")
    shards = max(1, -(-points.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vector", F.lit("shard")), F.lit(shards)).cast("int")
    asked = asked.distinct()
    # More queries than a task should hold are dealt to several, each of which builds the graph anew.
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    dealt = points.select(shard.alias("shard"), "vector", "ids", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.select(F.col("id").alias("query_id"), "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = (dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(lambda left, right: _search(left, right, k + 1), "query_id long, ids array<long>, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score"))
