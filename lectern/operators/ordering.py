"""Row numbering and first-row-per-key, distributed.

Numbering the rows of a group (``position`` 1..n) with a window function sends
a whole group to one task, which fails when one group holds a large share of
the data (the most common tag). :func:`number_rows` instead range-partitions
on the full ordering, so a hot group spreads over many tasks, numbers rows
locally, and adds per-block offsets computed from a table with one row per
(partition, group) block. The block table is small (at most partitions plus
groups rows); adaptive execution broadcasts it when its measured size allows
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import shuffle_partitions


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order: list[str | Column], group: list[str] | None = None,
                name: str = "position", size_name: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n within each ``group`` in ``order`` (ties broken arbitrarily but
    each number used once), and optionally ``size_name`` = n.

    ``order`` items may carry a direction (``F.desc_nulls_last("x")``). With no
    ``group`` the whole DataFrame is numbered.
    """
    group = list(group or [])
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ordering = [F.col(g).asc_nulls_first() for g in group] + [_as_col(o) for o in order]
    # The range-partitioned, sorted rows are checkpointed to the shared folder:
    # both uses below must see the same rows in the same partitions and order,
    # which a recomputation (with freshly sampled range bounds) would not
    # promise, and a lost executor then re-reads rather than re-samples.
    ranged = (df.repartitionByRange(n, *ordering)
              .sortWithinPartitions(*ordering)
              .checkpoint()
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    blocks = ranged.groupBy("_pid", *group).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_pid")
    blocks = blocks.withColumn("_offset", F.sum("_n").over(w) - F.col("_n"))
    if size_name:
        blocks = blocks.withColumn(size_name, F.sum("_n").over(Window.partitionBy(*group)))
    keep = ["_pid", *group, "_first", "_offset"] + ([size_name] if size_name else [])
    b = blocks.select(*[F.col(c).alias(f"_b{c}") if c in group or c == "_pid" else F.col(c) for c in keep])
    cond = ranged["_pid"] == b["_b_pid"]
    for g in group:
        # Null-safe: a null group (such as the null tag) is a group of its own.
        cond = cond & ranged[g].eqNullSafe(b[f"_b{g}"])
    joined = ranged.join(b, cond, "inner").drop(*[f"_b{c}" for c in ["_pid", *group]])
    out = joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
    if size_name:
        out = out.withColumn(size_name, F.col(size_name).cast("int"))
    return out.drop("_pid", "_mid", "_first", "_offset")


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                  keep_null_keys: bool = False) -> DataFrame:
    """Keep one row per non-null key: the first in ``order``.

    Rows with a null key are dropped, or kept all when ``keep_null_keys``; they
    bypass the window so they cannot crowd into one task. Spark plans the
    ``row_number() == 1`` filter with a partial group limit before the shuffle,
    so a hot key sends one row per map task, not all of its rows.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    w = Window.partitionBy(*keys).orderBy(*[_as_col(o) for o in order])
    kept = (df.where(~any_null)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))
    if keep_null_keys:
        kept = kept.unionByName(df.where(any_null))
    return kept
