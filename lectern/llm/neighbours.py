"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its
leaf. A query visits leaves best first: a priority queue always opens the
nearest unopened node of the tree. How many leaves a query visits is widened
until some trial queries, compared with the whole table, find as many of their
true neighbours as asked for. A larger table has finer leaves and nearer
neighbours, so that a query meets a smaller share of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the tree is fitted on, and trial queries among them.
SAMPLE_ROWS, TRIAL_QUERIES = 20_000, 200
#: Children of a node; vectors of the table, and least and most of the sample, under which a node is not split.
BRANCHES, LEAF_ROWS, LEAST_ROWS, MOST_ROWS = 8, 250, 20, 100
#: Vectors, and queries, compared in one task.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 100_000
#: Copies of queries that leave a task at a time.
ROUTED_ROWS = 10_000


class Tree(NamedTuple):
    """Node centres (the root is node 0), children of inner nodes, and leaf numbers of the others."""

    centres: np.ndarray
    children: dict[int, list[int]]
    leaves: dict[int, int]


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * points @ centres.T - (centres ** 2).sum(1)).argmax(1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component gives all vectors the same length, which turns the largest inner product
    with a query into the smallest distance."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.concatenate([vectors, rest[:, None]], 1)


def fit_tree(points: np.ndarray, leaf_rows: float = MOST_ROWS, seed: int = 0) -> Tree:
    random = np.random.default_rng(seed)
    centres, children, leaves, open_ = [points.mean(0)], {}, {}, [(0, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        groups = []
        if len(rows) > leaf_rows:
            own = points[rows]
            middle = own[random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(8):
                near = _nearest(own, middle)
                middle = np.array([own[near == k].mean(0) if (near == k).any() else middle[k] for k in range(BRANCHES)])
            near = _nearest(own, middle)
            groups = [(middle[k], rows[near == k]) for k in range(BRANCHES) if (near == k).any()]
        if len(groups) < 2:  # few vectors, or all the same
            leaves[node] = len(leaves)
            continue
        children[node] = list(range(len(centres), len(centres) + len(groups)))
        open_ += [(len(centres) + k, rows) for k, (_, rows) in enumerate(groups)]
        centres += [centre for centre, _ in groups]
    return Tree(np.array(centres), children, leaves)


def leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    found, open_ = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        if node in tree.leaves:
            found[rows] = tree.leaves[node]
        elif len(rows):
            below = tree.children[node]
            near = _nearest(points[rows], tree.centres[below])
            open_ += [(child, rows[near == k]) for k, child in enumerate(below)]
    return found


def best_leaves(tree: Tree, query: np.ndarray) -> Iterator[int]:
    """All leaves, the most promising first."""
    distances = ((tree.centres - query) ** 2).sum(1)
    queue = [(0.0, 0)]
    while queue:
        _, node = heapq.heappop(queue)
        if node in tree.leaves:
            yield tree.leaves[node]
        for child in tree.children.get(node, ()):
            heapq.heappush(queue, (distances[child], child))


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    return np.lexsort([ids, -scores])[:k]


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def calibrate(tree: Tree, filed: DataFrame, names: list, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that ``queries`` find ``recall`` of their ``k`` nearest in ``filed``, on average.

    ``filed`` has ``id, vector, leaf``. Every task keeps the ``k`` nearest of each query among its own rows.
    """
    rows_of = {name: row for row, name in enumerate(names)}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ _matrix(batch.column(1), queries.shape[1]).T
            for place, name in enumerate(batch.column(0).to_pylist()):
                if name in rows_of:  # a query is not its own neighbour
                    scores[rows_of[name], place] = -np.inf
            best = np.argsort(-scores, axis=1)[:, :k]
            leaves = batch.column(2).to_numpy()[best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(queries)), best.shape[1])), pa.array(leaves.ravel()),
                 pa.array(np.take_along_axis(scores, best, 1).ravel())], ["query", "leaf", "score"])

    found = filed.mapInArrow(nearest, "query long, leaf long, score double").where(F.col("score") > float("-inf"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "leaf"))
    true = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "leaf").collect()
    places = [{leaf: place for place, leaf in enumerate(best_leaves(tree, np.append(query, 0)))} for query in queries]
    needed = sorted(places[query][leaf] for query, leaf in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] + 1 if needed else len(tree.leaves)


def routed(batch: pa.RecordBatch, tree: Tree, visits: int, k: int, counts: dict[int, int],
           blocks: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """``query_id, query, leaf, block`` for the queries ``id, vector`` of ``batch``: the blocks of the leaves each one visits.

    A query is copied for every block, so they leave in batches of at most ``ROUTED_ROWS`` rows, however many leaves there are.
    """
    names = ["query_id", "query", "leaf", "block"]
    rows, leaves, parts = [], [], []

    def copies() -> pa.RecordBatch:
        part = batch.take(pa.array(rows, pa.int64()))
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(leaves, pa.int64()), pa.array(parts, pa.int64())], names)

    for row, query in enumerate(_matrix(batch.column(1), tree.centres.shape[1] - 1)):
        seen = 0
        for visit, leaf in enumerate(best_leaves(tree, np.append(query, 0))):
            if visit >= visits and seen > k:  # one may be the query itself
                break
            seen += counts.get(leaf, 0)
            for part in range(blocks.get(leaf, 0)):
                rows.append(row), leaves.append(leaf), parts.append(part)
                if len(rows) == ROUTED_ROWS:
                    yield copies()
                    rows, leaves, parts = [], [], []
    yield copies()


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows with an id whose vector is whole, finite and not zero."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)))


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
                       id_col: str = "vec_id", vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of ``table`` with the largest inner product to each query.

    ``queries`` has the columns of ``table``; a query's own id is never its
    neighbour. Ties go to the smaller id. Vectors that are null or zero, hold
    null or non-finite components, or differ in length from most others take
    no part. All vectors are searched; only the tree is fitted on a sample, of
    at most ``sample_rows``. Queries find all candidates if there are fewer
    than ``k``, and an empty table gives an empty result.
    """
    kind = table.schema[id_col].dataType.simpleString()
    out = f"query_id {kind}, id {kind}, score double"
    vectors = usable_vectors(table, id_col, vector_col)
    facts = vectors.agg(F.mode(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)),
                        F.count(F.lit(1))).first()
    dim, longest = facts[0] or 0, float(np.sqrt(facts[1] or 0)) * (1 + 1e-9)
    vectors = vectors.where(F.size("vector") == dim)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()
    if not sample:
        return table.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id {kind}, score double")
    points = np.array([row["vector"] for row in sample])
    leaf_rows = min(max(LEAF_ROWS * len(points) / facts[2], LEAST_ROWS), MOST_ROWS)
    tree = fit_tree(_lifted(points, longest), leaf_rows)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(tree, _lifted(_matrix(batch.column(1), dim), longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "vector", "leaf"])

    filed = vectors.mapInArrow(file, f"id {kind}, vector array<double>, leaf long").checkpoint()
    visits = calibrate(tree, filed, [row["id"] for row in sample[:TRIAL_QUERIES]], points[:TRIAL_QUERIES], k, recall)
    counts = dict(filed.groupBy("leaf").count().collect())  # one row per leaf of the bounded tree
    blocks = {leaf: -(-n // BLOCK_ROWS) for leaf, n in counts.items()}
    cut = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from routed(batch, tree, visits, k, counts, blocks)

    asked = usable_vectors(queries, id_col, vector_col).where(F.size("vector") == dim).mapInArrow(
        route, f"query_id {kind}, query array<double>, leaf long, block long")
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))

    def compare(searches: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if searches.num_rows and block.num_rows:
            ids = block.column("id").combine_chunks().to_numpy(zero_copy_only=False)
            data = _matrix(block.column("vector").combine_chunks(), dim)
            names = searches.column("query_id").combine_chunks().to_numpy(zero_copy_only=False)
            asked = _matrix(searches.column("query").combine_chunks(), dim)
            for at in range(0, len(names), 64):
                for name, query, rough in zip(names[at:at + 64], asked[at:at + 64], asked[at:at + 64] @ data.T, strict=True):
                    rough[ids == name] = -np.inf
                    least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                    slack = 1e-12 * longest * np.linalg.norm(query)  # what rounding can change
                    close = np.flatnonzero((rough >= least - slack) & (rough > -np.inf))
                    # Summed anew in a fixed order, so that equal vectors have equal scores everywhere.
                    scores = (data[close] * query).sum(1)
                    best = _top(scores, ids[close], k)
                    found.append((np.full(len(best), name), ids[close][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "id", "score"])

    id_type = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
    types = [id_type, id_type, pa.float64()]
    placed = filed.withColumn("block", F.pmod(F.xxhash64("id"), cut[F.col("leaf")]))
    placed = placed.withColumn("part", F.explode(F.array(*[F.lit(n).cast("long") for n in range(parts)])))
    keys = ["leaf", "block", "part"]
    found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(compare, out)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
