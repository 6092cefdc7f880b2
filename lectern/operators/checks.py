"""Invariant checks of built collections, one row per check with its violation count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")


def catalog_checks(catalog: DataFrame, talks: DataFrame, entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Invariants of a catalogue and its flat tag index (``entries``: tag, video_id, viewedCount;
    ``totals``: tag, talk_count, total_views)."""
    keyed = catalog.where(F.col("_id").isNotNull())
    dup = keyed.groupBy("_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    unique_ids = keyed.join(dup.select("_id"), "_id", "left_semi")
    sums = entries.groupBy("tag").agg(F.sum(F.coalesce("viewedCount", F.lit(0))).alias("_sum"))
    index_totals = totals.join(sums, totals["tag"].eqNullSafe(sums["tag"]), "left").where(
        totals["total_views"] != F.coalesce(sums["_sum"], F.lit(0)))
    index_distinct = (entries.groupBy("tag", "video_id").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).select("tag").distinct())
    tags_sorted = catalog.where(F.col("tags").isNotNull() & (F.col("tags") != F.sort_array("tags")))
    rel_ids = F.transform("related_videos", lambda r: r["related_id"])
    related_unique = catalog.where(F.col("related_videos").isNotNull()
                                   & (F.size(rel_ids) != F.size(F.array_distinct(rel_ids))))
    kept = talks.where(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct().join(
        keyed.select("_id"), "_id", "left_anti")
    parts = [_row("unique_ids", unique_ids), _row("index_totals", index_totals),
             _row("index_distinct", index_distinct), _row("tags_sorted", tags_sorted),
             _row("related_unique", related_unique), _row("talks_kept", kept)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def note_store_checks(stored: DataFrame, originals: DataFrame, accepted: DataFrame) -> DataFrame:
    """Invariants of a note store after ingestion, given the original notes and the notes of
    accepted requests."""
    cols = ["_id", "id_video", "testo"]
    counts = stored.groupBy("_id").agg(F.count(F.lit(1)).alias("n"))
    unique_ids = stored.join(counts.where(F.col("n") > 1).select("_id"), "_id", "left_semi")

    def exact(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
        cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])
        return a.join(b, cond, how)

    missing_accepted = exact(accepted, stored, "left_anti")
    expected = originals.select(*cols).unionByName(accepted.select(*cols))
    unexpected = exact(stored.select(*cols), expected, "left_anti")
    originals_changed = exact(originals.select(*cols), stored.select(*cols), "left_anti")
    parts = [_row("unique_ids", unique_ids), _row("missing_accepted", missing_accepted),
             _row("unexpected", unexpected), _row("originals_changed", originals_changed)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_matches(read: DataFrame, source: DataFrame) -> DataFrame:
    """Rows of ``read`` equal to some row of ``source`` column for column, a null and an empty
    string counting as equal."""
    cols = source.columns
    norm = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols]
    return read.select(*norm).join(source.select(*norm).distinct(), cols, "left_semi")
