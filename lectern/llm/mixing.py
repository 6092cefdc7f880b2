"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a fixed pseudo-random order, as often as
it may repeat them. A document's virtual finish time is the number of words
its source has queued up to it, divided by the source's weight. Taking
documents by finish time until the budget is used serves every source in
proportion to its weight, and a source that runs dry leaves its share to the
others by their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import shuffle_partitions

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _offsets(df: DataFrame, group: list[str], stretch: str) -> DataFrame:
    """``group, stretch, offset``: words of the group in earlier stretches of its queue.

    Stretches let a queue be accumulated without any task seeing all of it:
    only their sums are put in order.
    """
    earlier = Window.partitionBy(*group).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    return df.groupBy(*group, stretch).agg(F.sum("size").alias("_sum")).select(
        *group, stretch, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("offset"))


def _earlier_in(*stretch: str, order: list[str]) -> Column:
    window = Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("size").over(window), F.lit(0))


def source_targets(sizes: DataFrame, weights: list[float], share: float, passes: int) -> DataFrame:
    """``source, source_size, weight, target, stop``: how many words each source gives.

    ``sizes`` has one row per source (``source, source_size``). Sources in
    code-point order, null last, take ``weights`` in turn. All together give
    ``share`` times their size, none more than ``passes`` times its own; what
    a full source cannot give is shared by the others by weight. ``stop`` is
    the virtual time at which the budget is used.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    by_name, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_full = Window.orderBy("_full", F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.get(table, (F.row_number().over(by_name) - 1) % len(weights)))
    ranked = (ranked.withColumn("_most", F.lit(float(passes)) * F.col("source_size"))
              .withColumn("_full", F.col("_most") / F.col("weight"))
              .withColumn("_budget", F.lit(share) * F.sum("source_size").over(every))
              .withColumn("_given", F.sum("_most").over(by_full) - F.col("_most"))
              .withColumn("_open", F.sum("weight").over(every) - F.sum("weight").over(by_full) + F.col("weight")))
    level = (F.col("_budget") - F.col("_given")) / F.col("_open")
    # The first source, in the order in which they run dry, that is not yet dry when the budget is used.
    ranked = ranked.withColumn("_level", level).withColumn(
        "_place", F.when(F.col("_level") <= F.col("_full"), F.row_number().over(by_full)))
    stop = F.coalesce(F.min_by("_level", "_place").over(every), F.max("_full").over(every))
    return (ranked.withColumn("stop", stop)
            .select("source", "source_size", "weight",
                    F.least("_most", F.col("stop") * F.col("weight")).alias("target"), "stop"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, passes: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                size: Column | None = None, seed: int = 0) -> DataFrame:
    """``id, size, source_size, target, taken``: how many words of each document the mix takes.

    ``size`` defaults to the number of words of the text (none for a null
    text). A document is taken whole, up to ``passes`` times; its source's
    taken words end within one document of the target. Results depend only on
    ids, sizes and ``seed``. A null source is a source of its own; rows
    repeated with one id queue one after the other. Other columns of ``docs``
    are ignored; an empty input gives an empty result.
    """
    counted = size if size is not None else F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD))
    stretches = 4 * shuffle_partitions(docs.sparkSession)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), counted.cast("long").alias("size"))
            .withColumn("turn", F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 1))
            # The leading part of the place in the queue, so stretches follow each other.
            .withColumn("stretch", F.floor(F.col("turn") / F.lit(2.0 ** 63) * stretches))
            .withColumn("row", F.monotonically_increasing_id())
            .checkpoint())
    before = _offsets(rows, ["source"], "stretch")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, passes).checkpoint()
    named = targets.withColumnRenamed("source", "_source")
    before = (before.join(named, before["source"].eqNullSafe(named["_source"])).drop("_source")
              .withColumnsRenamed({"source": "_source", "stretch": "_stretch"}))
    queued = rows.join(before, rows["source"].eqNullSafe(before["_source"]) & (rows["stretch"] == before["_stretch"]))
    done = F.col("offset") + _earlier_in("source", "stretch", order=["turn", "id", "row"]) + F.col("size")
    # Up to the stop, equal spans of virtual time hold about equal numbers of words; later ones grow.
    late = F.coalesce(F.try_divide("finish", "stop"), F.lit(0.0))
    span = F.floor(F.when(late <= 1, late).otherwise(1 + F.log(late)) * stretches)
    entries = (queued.withColumn("done", done)
               .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
               .withColumn("finish", (F.col("done") + F.col("round") * F.col("source_size")) / F.col("weight"))
               .withColumn("span", span)
               .select("row", "id", "turn", "size", "source_size", "target", "round", "finish", "span"))
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    ahead = F.col("offset") + _earlier_in("span", order=["finish", "turn", "id", "row", "round"])
    served = entries.join(_offsets(entries, [], "span"), "span").withColumn(
        "taken", F.when(ahead + F.col("size") / 2 <= budget, F.col("size")).otherwise(0))
    return (served.groupBy("row", "id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
            .select("id", "size", "source_size", "target", "taken"))
