"""Exact k-means over integer vectors with a vantage-point tree of the centroids.

Each round builds the tree on the driver from the few centroids and broadcasts
it. A vector searches it best first: it always opens the node that could hold
the nearest centroid, and stops once no open node can hold one as near as the
best found. Distances are compared as whole numbers, so results do not depend
on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this could make a squared distance leave 64 bits.
LARGEST = 1 << 26


class Tree(NamedTuple):
    """One node for each centroid: its number, and its two subtrees (-1: none) with the least and
    the largest distance from the node's centroid to those inside."""

    centroid: np.ndarray
    below: np.ndarray
    least: np.ndarray
    most: np.ndarray


def build_tree(centroids: np.ndarray) -> Tree:
    k = len(centroids)
    tree = Tree(np.zeros(k, np.int64), np.full((k, 2), -1), np.zeros((k, 2)), np.zeros((k, 2)))
    open_, used = [(np.arange(k), None)], 0
    while open_:
        members, parent = open_.pop()
        node, used = used, used + 1
        if parent is not None:
            tree.below[parent] = node
        tree.centroid[node], rest = members[0], members[1:]
        distances = np.sqrt(((centroids[rest] - centroids[members[0]]) ** 2).sum(1))
        order = np.argsort(distances, kind="stable")
        for side, half in enumerate(np.array_split(order, 2)):
            if len(half):
                tree.least[node, side], tree.most[node, side] = distances[half].min(), distances[half].max()
                open_.append((rest[half], (node, side)))
    return tree


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and its squared distance.

    All vectors search at once, each with its own queue: ``bounds`` holds the
    least distance at which an open node could hold a centroid.
    """
    n, k = len(vectors), len(centroids)
    best, label = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    bounds = np.full((n, k), np.inf)
    bounds[:, 0] = 0
    active = np.arange(n)
    while len(active):
        node = bounds[active].argmin(1)
        # A node exactly as far as the best found may hold a tie; the margin covers rounded roots.
        near = bounds[active, node] <= np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6
        active, node = active[near], node[near]
        for opened in np.unique(node):
            rows = active[node == opened]
            number, bound = tree.centroid[opened], bounds[rows, opened]
            squared = ((vectors[rows] - centroids[number]) ** 2).sum(1)
            closer = (squared < best[rows]) | ((squared == best[rows]) & (number < label[rows]))
            best[rows[closer]], label[rows[closer]] = squared[closer], number
            bounds[rows, opened] = np.inf
            away = np.sqrt(squared)
            for side in (0, 1):
                if (child := tree.below[opened, side]) >= 0:
                    gap = np.maximum(tree.least[opened, side] - away, away - tree.most[opened, side])
                    bounds[rows, child] = np.maximum(bound, gap)
    return label, best


def _whole(batch: pa.RecordBatch, dim: int, scale: float) -> tuple[pa.Array, np.ndarray]:
    """Ids and scaled vectors of the usable rows."""
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dim), False))
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    values = np.floor(values * scale)  # null components are not a number here
    usable = (np.abs(values) <= LARGEST).all(1)
    return batch.column(0).filter(pa.array(usable)), values[usable].astype(np.int64)


def cluster_vectors(table: DataFrame, first: Column, k: int = 8, rounds: int = 10, dim: int = 64, scale: float = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each usable vector.

    Components are scaled and rounded down to whole numbers. The ``k`` vectors
    with the smallest values of ``first``, an expression over ``table``, are the
    first centroids. Each of ``rounds`` rounds assigns every vector to its
    nearest centroid (squared Euclidean distance, ties to the smaller number)
    and moves each centroid to the mean of its vectors, rounded down; one without
    vectors stays. ``distance`` is squared; the inertias add it up over the
    cluster and over all; the digest is that of the centroid's components as
    decimal numbers joined by commas.

    Vectors that are null, of another length than ``dim``, hold null or
    non-finite components or components beyond :data:`LARGEST` after scaling take
    no part and have no row. With fewer than ``k`` vectors there are fewer
    clusters, with none an empty result. Every round reads ``table`` once; it
    should be stored if it is costly to compute.
    """
    context = table.sparkSession.sparkContext
    id_type = table.schema[id_col].dataType.simpleString()
    vectors = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, whole = _whole(batch.select([1, 0]), dim, scale)
            yield pa.RecordBatch.from_arrays(
                [pc.struct_field(ids, 0), pc.struct_field(ids, 1),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1) * dim, pa.int32()), pa.array(whole.ravel()))], ["first", "id", "vector"])

    ranked = table.select(F.col(vector_col).cast("array<double>").alias("vector"),
                          F.struct(first.alias("first"), F.col(id_col).alias("id")).alias("key"))
    seeds = ranked.mapInArrow(usable, f"first {ranked.schema['key'].dataType['first'].dataType.simpleString()}, "
                                      f"id {id_type}, vector array<long>").orderBy("first", "id", "vector").limit(k)
    centroids = np.array([row.vector for row in seeds.collect()], np.int64).reshape(-1, dim)
    result = f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return table.sparkSession.createDataFrame([], result)

    def totals(shared) -> np.ndarray:
        """Per centroid: the sum of its vectors by component, their number and their summed distance."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroids, tree = shared.value[0], Tree(*shared.value[1])
            sums = np.zeros((len(centroids), dim + 2), np.int64)
            for batch in batches:
                _, whole = _whole(batch, dim, scale)
                label, squared = nearest_centroids(whole, centroids, tree)
                for c in np.unique(label):
                    own = label == c
                    sums[c] += [*whole[own].sum(0), own.sum(), squared[own].sum()]
            cluster, place = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (cluster, place, sums)], ["cluster", "place", "part"])

        # One number for each component of each centroid.
        rows = (vectors.mapInArrow(add, "cluster long, place long, part long").groupBy("cluster", "place")
                .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
        sums = np.zeros((len(centroids), dim + 2), object)
        for row in rows:
            sums[row.cluster, row.place] = int(row.total)
        return sums

    for _ in range(rounds):
        shared = context.broadcast((centroids, tuple(build_tree(centroids))))
        sums = totals(shared)
        shared.destroy()
        filled = sums[:, dim] > 0
        centroids = centroids.copy()
        centroids[filled] = (sums[filled, :dim] // sums[filled, dim:dim + 1]).astype(np.int64)

    shared = context.broadcast((centroids, tuple(build_tree(centroids))))
    inertia = totals(shared)[:, dim + 1].astype(np.int64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, tree = shared.value[0], Tree(*shared.value[1])
        for batch in batches:
            ids, whole = _whole(batch, dim, scale)
            label, squared = nearest_centroids(whole, centroids, tree)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(label, pa.int32()), pa.array(squared), pa.array(inertia[label]),
                 pa.array(np.full(len(label), inertia.sum())), pa.array([digests[c] for c in label], pa.string())],
                ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.mapInArrow(assign, result)
