"""How corpus filters interact: what each removes in every order they could run in.

With ``n`` filters, a filter run is a path through the lattice of their
subsets: it starts at the empty set, and each step adds one filter. What a step
removes depends only on its edge (the filters applied before it, and the filter
itself), so all orders share one small table of edges. Counting the orders that
reach an edge and those that leave it says how many use it; edge removals
weighted by that number add up to a filter's share over all orders.

Documents are first reduced to counts per combination of failed filters, so the
lattice never sees more than ``2 ** n`` rows for each part of the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` for every edge of the lattice of ``n`` filters: a state is a
    bit set of the filters applied so far, ``orders`` how many of the ``n!`` orders pass the edge."""
    full = (1 << n) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for i in range(n):
            if not state >> i & 1:
                reaching[state | 1 << i] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(n) if not state >> i & 1)
    return [(state, i, reaching[state] * leaving[state | 1 << i])
            for state in range(full) for i in range(n) if not state >> i & 1]


def failure_counts(docs: DataFrame, filters: dict[str, Column], copies: str | None = None,
                   labels: DataFrame | None = None, lost: dict[str, Column] | None = None,
                   part: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``part, fails, documents`` and one count for each of ``lost``: documents by the filters they fail.

    ``filters`` maps names to conditions over ``docs`` under which a document
    fails; bit ``i`` of ``fails`` is the ``i``-th of them. ``copies`` names one
    more filter, the last, which a document fails if its text equals that of a
    document with a smaller id. ``lost`` maps names to conditions over
    ``labels``, rows that share ``id_col`` with documents; of several rows for
    a document, one that meets the condition is enough.

    A null text counts as empty, a null part as the empty string, a condition
    that is null as not met. Documents without an id have no label, and neither
    are copies nor have any; rows that repeat an id and its text count each but
    are no copies of each other.
    """
    lost = lost or {}
    fails = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    facts = docs.select(F.col(id_col).alias("id"), F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails"),
                        F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("text"))
    # Rows that repeat an id lie together, where the labels are needed too.
    facts = facts.repartition("id").groupBy("id", "part", "fails", "text").agg(F.count(F.lit(1)).alias("n"))
    if labels is not None and lost:
        marks = labels.groupBy(F.col(id_col).alias("id")).agg(
            *[F.max(F.when(c, 1).otherwise(0)).alias(name) for name, c in lost.items()])
        facts = facts.join(marks, "id", "left").fillna(0, list(lost))
    else:
        facts = facts.select("*", *[F.lit(0).alias(name) for name in lost])
    groups = ["part", "fails", *lost]
    if copies is None:
        counts = facts.groupBy(*groups).agg(F.sum("n").alias("n"))
    else:
        # A text copied any number of times shrinks to one row per group before its copies meet.
        known = F.col("id").isNotNull()
        texts = facts.groupBy("text", *groups).agg(
            F.sum("n").alias("n"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unknown"),
            F.min(F.when(known, F.struct("id", "n"))).alias("first"))
        earliest = F.min("first.id").over(Window.partitionBy("text"))
        texts = texts.withColumn("kept", F.col("unknown") + F.when(F.col("first.id") == earliest, F.col("first.n"))
                                 .otherwise(0))
        both = F.array(F.struct(F.lit(0).alias("copy"), F.col("kept").alias("n")),
                       F.struct(F.lit(1 << len(filters)).alias("copy"), (F.col("n") - F.col("kept")).alias("n")))
        counts = (texts.select(*groups, F.inline(both)).withColumn("fails", F.col("fails") + F.col("copy"))
                  .groupBy(*groups).agg(F.sum("n").alias("n")))
    return counts.groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), *[F.sum(F.col("n") * F.col(name)).alias(name) for name in lost])


def order_effects(counts: DataFrame, names: list[str], lost: list[str] | None = None) -> DataFrame:
    """One row per part, order of the filters ``names`` and step, from the counts of :func:`failure_counts`.

    ``filter_order`` joins the names in the order they run; ``step`` counts from
    1. The rest counts documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed earlier), ``unique_fails``
    (failing its filter only), those of each column in ``lost`` among the
    removed, and ``shapley``, the filter's removals added up over all orders.
    There are as many orders as permutations of ``names``, so keep them few.
    An empty table gives no rows.
    """
    lost, spark = lost or [], counts.sparkSession
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(1 << i).alias("filter"), F.lit(orders).alias("orders"))
                      for state, i, orders in lattice_edges(len(names))])
    fails, early = F.col("fails").bitwiseAND(F.col("filter")) != 0, F.col("fails").bitwiseAND(F.col("state")) != 0

    def total(of: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0))

    steps = (counts.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        total("documents", ~fails & ~early).alias("kept"), total("documents", fails & ~early).alias("removed"),
        total("documents", fails & early).alias("redundant"), total("documents", F.col("fails") == F.col("filter")).alias("unique_fails"),
        *[total(name, fails & ~early).alias(name) for name in lost])
        .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))))
    orders = spark.createDataFrame(
        [("".join(names[i] for i in order), step, sum(1 << i for i in order[:step - 1]), 1 << i)
         for order in permutations(range(len(names))) for step, i in enumerate(order, 1)],
        "filter_order string, step int, state int, filter int")
    # The orders are a fixed table, whatever the size of the corpus.
    return steps.join(F.broadcast(orders), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")
