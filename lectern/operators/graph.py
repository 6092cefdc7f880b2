"""The watch-next graph: talks as nodes, resolved recommendations as directed edges.

Iterative algorithms (components, PageRank, breadth-first search) run one
DataFrame round per step, driven by a small loop on the driver that only reads
convergence figures. Each round's state is checkpointed to the shared folder
(``spark.checkpoint.dir``), which cuts the lineage and lets a lost executor be
replaced without recomputing earlier rounds. Edges are joined to per-node
state through :func:`lectern.operators.joins.lookup_join` with hot nodes found
once, because a few talks are recommended by a large share of all talks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import MIN_HOT_ROWS, found_hot_keys, hot_keys, lookup_join
from lectern.session import scratch_path
from lectern.sources.buckets import write_buckets


def graph_edges(pairs: DataFrame, nodes: DataFrame, self_loops: bool = True) -> DataFrame:
    """Distinct ``(src, dst)`` edges between ``nodes`` (a DataFrame with column ``id``)."""
    e = pairs.select("src", "dst").distinct()
    e = e.join(nodes.select(F.col("id").alias("src")), "src", "left_semi").join(
        nodes.select(F.col("id").alias("dst")), "dst", "left_semi")
    if not self_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.select("src", "dst")


def two_hop_paths(edges: DataFrame, starts: DataFrame | None = None, ends: DataFrame | None = None,
                  value: Column | None = None) -> DataFrame:
    """``id, candidate, paths``: talks reachable by exactly two distinct edges from ``id`` that are
    neither ``id`` nor a direct target of it, with the number of middle talks.

    First steps are joined to second steps on the middle talk through a salted
    join: a middle recommended by very many talks has its few outgoing edges
    copied to each salt instead of receiving all incoming edges in one task.

    With ``value``, a number computed from the columns of ``starts`` (by ``id``) and ``ends`` (by
    ``candidate``), it is returned as ``value``. These columns then travel with the edges, which
    are far fewer than the paths, and the rows of an ``id`` lie together.
    """
    e = edges.select("src", "dst").distinct().checkpoint()  # read by both steps and the search for hot talks
    first = e.select(F.col("src").alias("id"), F.col("dst").alias("mid"))
    second = e.select(F.col("src").alias("mid"), F.col("dst").alias("candidate"))
    hot, _ = found_hot_keys(first.select("mid"), ["mid"])
    if value is not None:
        first, second = first.join(starts, "id"), second.join(ends, "candidate")
    steps = first.join(second, "mid") if hot is None else lookup_join(first, second, ["mid"], "inner", hot=hot)
    paths = steps.where(F.col("candidate") != F.col("id")).select(
        "id", "candidate", (F.lit(1) if value is None else value).alias("value"))
    # Direct targets join the paths as rows without a value, so that one grouping finds and drops them.
    direct = e.select(F.col("src").alias("id"), F.col("dst").alias("candidate"),
                      F.lit(None).cast(paths.schema["value"].dataType).alias("value"))
    both = paths.unionByName(direct)
    both = both if value is None else both.repartition("id")
    # Edges are distinct, so each (id, mid, candidate) path occurs once: a count is exact.
    found = both.groupBy("id", "candidate").agg(F.count(F.lit(1)).alias("paths"), F.max("value").alias("value"),
                                                F.max(F.col("value").isNull()).alias("_direct")).where(~F.col("_direct"))
    return found.select("id", "candidate", "paths", *([] if value is None else ["value"]))


def _star(edges: DataFrame, total: int, keep: Column) -> DataFrame:
    """Link each neighbour ``v`` of ``u`` that ``keep`` allows to the smallest node around ``u``."""
    around = edges.groupBy("u").agg(F.min("v").alias("_m"), F.count(F.lit(1)).alias("_rows"))
    smallest = around.select("u", F.least("u", "_m").alias("_m"))
    if total > MIN_HOT_ROWS:
        hot = hot_keys(edges, ["u"], counts=around.select("u", "_rows"), total=total)
        joined = lookup_join(edges, smallest, ["u"], "inner", hot=hot)
    else:
        joined = edges.join(smallest, "u")
    return (joined.where(keep & (F.col("v") != F.col("_m")))
            .select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct().checkpoint())


def _progress(pairs: DataFrame) -> tuple[int, int]:
    """The number of ``pairs``, and of nodes that keep them from being stars: those that point to
    several nodes, or both point to a node and are pointed to."""
    ends = pairs.select("u", F.lit(1).alias("_out")).union(pairs.select("v", F.lit(0)))
    nodes = ends.groupBy("u").agg(F.sum("_out").alias("_out"), F.min("_out").alias("_least"))
    return tuple(nodes.agg(F.coalesce(F.sum("_out"), F.lit(0)),
                           F.count_if((F.col("_out") > 1) | ((F.col("_out") == 1) & (F.col("_least") == 0)))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest node id of each node's undirected component.

    Alternating star contraction: the large-star step links every larger
    neighbour of a node to the smallest node around it, the small-star step
    does the same for the smaller neighbours and the node itself. Both keep
    components intact and pull them towards stars around their smallest node,
    in a number of rounds that grows with the logarithm of the graph, not with
    its longest path. The loop ends only when every component is such a star.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    total, unfinished = _progress(pairs)
    while unfinished:
        both_ways = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both_ways, 2 * total, F.col("v") > F.col("u"))
        # Every edge now points from the larger to the smaller node; the pair (u, u) makes a node
        # one of its own smaller neighbours, so that it is linked to the smallest of them too.
        own = large.select("u", F.col("u").alias("v")).distinct()
        pairs = _star(large.unionByName(own), 2 * total, F.lit(True))
        total, unfinished = _progress(pairs)
    return nodes.join(pairs.select(F.col("u").alias("id"), "v"), "id", "left").select(
        "id", F.coalesce("v", "id").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """``id, rank``: the PageRank fixed point with dangling mass spread evenly over all nodes.

    Stops when no rank changes by more than ``tol`` relative to its value, which damping below 1 guarantees.
    Per round the driver reads two numbers (mass passed on, largest change).

    Each node's targets lie in one row, in buckets by node that are written once. A round moves only
    what nodes receive: every rank follows from that and from the mass that nobody passed on.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    targets = edges.where(F.col("src") != F.col("dst")).groupBy(F.col("src").alias("id")).agg(
        F.collect_list("dst").alias("targets"))
    table = f"watch_next_{uuid.uuid4().hex}"
    write_buckets(targets, table, scratch_path(spark, "watch_next_graph"), key="id")

    def rank(received: Column, rest: float) -> Column:
        return F.lit(rest) + F.lit(damping) * F.coalesce(received, F.lit(0.0))

    received, rest = None, 1.0 / n
    while True:
        linked = spark.table(table)
        if received is None:
            known = linked.select("targets", F.lit(rest).alias("_rank"))
            before = None
        else:
            known = linked.join(received.select("id", "now"), "id", "left").select("targets", rank(F.col("now"), rest).alias("_rank"))
            before = received.select("id", F.lit(0.0).alias("now"), F.col("now").alias("before"))
        passed = known.select(F.explode("targets").alias("id"), (F.col("_rank") / F.size("targets")).alias("now"),
                              F.lit(0.0).alias("before"))
        every = passed if before is None else passed.unionByName(before)
        following = every.groupBy("id").agg(F.sum("now").alias("now"), F.sum("before").alias("before")).checkpoint()
        mass = following.agg(F.sum("now")).first()[0] or 0.0
        new_rest = (1.0 - damping * mass) / n
        old = F.lit(1.0 / n) if received is None else rank(F.col("before"), rest)
        new = rank(F.col("now"), new_rest)
        change = following.agg(F.max(F.abs(new - old) / new)).first()[0] or 0.0
        received, change, rest = following, max(change, abs(new_rest - rest) / new_rest), new_rest
        if change < tol:
            break
    return nodes.select("id").join(received, "id", "left").select("id", rank(F.col("now"), rest).alias("rank"))


def shortest_path_counts(edges: DataFrame, start: str) -> DataFrame:
    """``id, hops, paths`` for every node reachable from ``start`` along directed edges:
    breadth-first search that carries the number of distinct shortest paths."""
    spark = edges.sparkSession
    e = edges.select("src", "dst").checkpoint()
    hot = hot_keys(e, ["src"]).checkpoint()
    frontier = spark.createDataFrame([(start, 1)], "src string, paths bigint")
    seen = spark.createDataFrame([(start, 0, 1)], "id string, hops int, paths bigint").checkpoint()
    hops = 0
    while True:
        hops += 1
        reached = (lookup_join(e, frontier, ["src"], "inner", hot=hot)
                   .groupBy(F.col("dst").alias("id")).agg(F.sum("paths").alias("paths")))
        new = reached.join(seen.select("id"), "id", "left_anti").checkpoint()
        if new.limit(1).count() == 0:
            break
        seen = seen.unionByName(new.select("id", F.lit(hops).alias("hops"), "paths")).checkpoint()
        frontier = new.select(F.col("id").alias("src"), "paths")
    return seen
