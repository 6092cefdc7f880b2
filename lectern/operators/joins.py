"""Joins that stay balanced when a few keys carry a large share of the rows.

The catalogue has hot keys by nature: a tenth of all recommendation edges
point at one talk, a third of tag searches ask for one tag, a fifth of
watch-next lookups ask for one talk. A plain shuffle join sends every row of a
hot key to one task.

:func:`lookup_join` salts only the hot keys. A key is hot when it holds more
rows than a fair share of one task (all rows divided by ``SHARES`` times the
number of shuffle partitions), so there are never more than ``SHARES *
partitions`` hot keys, whatever the data, and that list is what gets
broadcast. Each hot key is cut into as many sub-keys as it has fair shares;
its lookup row is copied once per sub-key, which adds at most as many rows
again. Cold keys keep a single sub-key. Rows with a null key, which can never
match, are spread instead of piling up in the task that owns the null hash.
The result is one ordinary shuffle join on ``keys + [salt]``.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lectern.session import shuffle_partitions

#: Fair shares per shuffle partition; more shares split hot keys finer.
SHARES = 4
#: A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 100_000


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, _rows``: rows per non-null key, by a partial aggregation."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(df: DataFrame, keys: list[str], min_rows: int = MIN_HOT_ROWS,
             counts: DataFrame | None = None, total: int | None = None) -> DataFrame:
    """``keys, _salts``: keys holding more than a fair share of the rows of ``df`` and into how
    many sub-keys each is cut.

    ``counts`` may pass ``keys, _rows`` and ``total`` the number of rows when the caller has
    them already.
    """
    counts = counts if counts is not None else key_counts(df, keys)
    shares = SHARES * shuffle_partitions(df.sparkSession)
    mean = F.lit(total / shares) if total is not None else counts.agg(F.sum("_rows") / F.lit(shares)).scalar()
    fair = F.greatest(F.lit(float(min_rows)), mean)
    return (counts.where(F.col("_rows") > fair)
            .select(*keys, F.ceil(F.col("_rows") / fair).cast("int").alias("_salts")))


def found_hot_keys(df: DataFrame, keys: list[str], min_rows: int = MIN_HOT_ROWS) -> tuple[DataFrame | None, bool]:
    """:func:`hot_keys` found now, in one pass over ``df``, instead of by every use of the list
    (None if there are none), and whether the rows with a null key are as many.

    At most ``SHARES`` keys per shuffle partition can hold more than a fair
    share, so the driver gets no more than that many candidates.
    """
    spark = df.sparkSession
    shares, seen = SHARES * shuffle_partitions(spark), Observation()
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).observe(
        seen, F.sum("_rows").alias("total"), F.sum(F.when(any_null, F.col("_rows"))).alias("nulls"))
    top = (counts.where((F.col("_rows") > min_rows) & ~any_null)
           .orderBy(F.col("_rows").desc()).limit(shares).collect())
    total, nulls = seen.get["total"] or 0, seen.get["nulls"] or 0
    fair = max(min_rows, (total - nulls) / shares)
    kinds = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    hot = [(*row[:-1], ceil(row[-1] / fair)) for row in top if row[-1] > fair]
    return spark.createDataFrame(hot, f"{kinds}, _salts int") if hot else None, nulls > max(min_rows, total / shares)


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left",
                min_rows: int = MIN_HOT_ROWS, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` with hot keys salted.

    ``lookup`` normally holds one row per key (a dimension); it may hold a few
    (a page of results per key), in which case each hot key's rows are copied
    once per sub-key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``; null keys
    never match, as in any equi-join. ``hot`` may pass keys found earlier
    (from :func:`hot_keys`), which iterative jobs reuse across rounds;
    otherwise they are found at once, by a pass over the keys of ``facts``.
    """
    if how not in {"left", "inner", "left_semi", "left_anti"}:
        raise ValueError(f"unsupported join type {how!r}")
    many_nulls = False
    if hot is None:
        hot, many_nulls = found_hot_keys(facts, keys, min_rows)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    mixed = F.xxhash64(*[F.col(c) for c in facts.columns])
    shares = F.lit(SHARES * shuffle_partitions(facts.sparkSession))
    if hot is None and (not many_nulls or how in {"inner", "left_semi"}):
        return facts.join(lookup, keys, how)
    if hot is None:
        f = facts.withColumn("_salt", F.when(any_null, F.pmod(mixed, shares)).otherwise(0).cast("int"))
        # Always 0, but no constant: Spark would take a constant out of the join keys, and all null keys into one task.
        zero = F.pmod(F.xxhash64(*keys), F.lit(1)).cast("int")
        return f.join(lookup.withColumn("_salt", zero), [*keys, "_salt"], how).drop("_salt")
    hot = F.broadcast(hot.select(*keys, "_salts"))
    f = (facts.join(hot, keys, "left")
         .withColumn("_salt", F.pmod(mixed, F.when(any_null, shares).otherwise(F.coalesce("_salts", F.lit(1))))
                     .cast("int"))
         .drop("_salts"))
    lk = (lookup.join(hot, keys, "left")
          .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
          .drop("_salts"))
    return f.join(lk, [*keys, "_salt"], how).drop("_salt")
