"""Searches for several tags at once, by combining bitmaps of talk numbers.

Talks are numbered in id order. Each tag keeps one bitmap per 32,768 talks, so
"all of these tags" and "any of them" are bitwise operations on a few kilobytes,
however common the tags are. Tasks share the work by ranges of talks: each one
holds the bitmaps of its range once and returns only how many talks a search
finds there, which tells in whose range a page lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.lookups import page_bounds

#: Talks, and bytes, of one bitmap.
TALKS, BYTES = 32_768, 4_096
#: Ranges that the talks are cut into at most, and sets of tags that one task looks up.
RANGES, TASK_SETS = 64, 50_000


def tag_bitmaps(members: DataFrame, numbers: DataFrame) -> DataFrame:
    """``tag, bucket, bitmap`` from ``(tag, id)`` and the ``number`` of each id, from 1."""
    placed = lookup_join(members.where(F.col("tag").isNotNull()), numbers, ["id"], "inner").select(
        "tag", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit"))
    # Numbers travel, not the half-filled bitmaps of every task.
    return placed.repartition("tag", "bucket").groupBy("tag", "bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


class _Range:
    """The bitmaps ``tag, place, bitmap`` of one range of talks, one row of bytes per tag."""

    def __init__(self, bitmaps: pa.Table, width: int):
        tags = bitmaps.column("tag").to_pylist()
        self.rows = {tag: row for row, tag in enumerate(dict.fromkeys(tags))}
        self.bits = np.zeros((len(self.rows) + 1, width * BYTES), np.uint8)  # the last row is for tags without talks here
        for tag, place, bitmap in zip(tags, bitmaps.column("place").to_pylist(), bitmaps.column("bitmap"), strict=True):
            self.bits[self.rows[tag], place * BYTES:(place + 1) * BYTES] = np.frombuffer(bitmap.as_buffer(), np.uint8)

    def found(self, tags: list[str], match: str) -> np.ndarray:
        rows = self.bits[[self.rows.get(tag, -1) for tag in tags]]
        return (np.bitwise_and if match == "all" else np.bitwise_or).reduce(rows)


def _counts(width: int):
    """Sets ``set, tags`` and the bitmaps of a range to ``set, match, range, count``: talks found there, if any."""
    def run(key: tuple, sets: pa.Table, bitmaps: pa.Table) -> pa.Table:
        here, rows = _Range(bitmaps, width), []
        for name, tags in zip(sets.column("set").to_pylist(), sets.column("tags").to_pylist(), strict=True):
            for match in ("all", "any"):
                count = int(np.bitwise_count(here.found(tags, match).view(np.uint64)).sum())
                if count:
                    rows.append((name, match, key[0].as_py(), count))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["set", "match", "range", "count"])
    return run


def _page_talks(width: int):
    """Pages with ``tags, match, first, last, before`` and the bitmaps of a range to the pages with
    ``numbers``: their talks in that range, of which ``before`` found ones lie ahead."""
    def run(key: tuple, pages: pa.Table, bitmaps: pa.Table) -> pa.Table:
        here, numbers = _Range(bitmaps, width), []
        start = key[0].as_py() * width * TALKS + 1
        for page in pages.select(["tags", "match", "first", "last", "before"]).to_pylist():
            places = np.flatnonzero(np.unpackbits(here.found(page["tags"], page["match"]), bitorder="little"))
            numbers.append((places[max(page["first"] - page["before"] - 1, 0):page["last"] - page["before"]] + start).astype(np.int32))
        kept = pages.select(["set", "page", "size", "match", "total", "first", "before"])
        return kept.append_column("numbers", pa.array(numbers, pa.list_(pa.int32())))
    return run


def search_tags(searches: DataFrame, bitmaps: DataFrame, numbers: DataFrame) -> DataFrame:
    """``search_id, match, total, position, talk_id`` for searches ``(search_id, tags, page, size)``.

    Each search is answered twice: ``all`` finds talks with every tag, ``any``
    those with at least one. ``total`` counts all talks found; the rows are
    those of the requested page in id order, or one row with null position and
    talk_id if it is empty. Searches for the same tags and page share one answer.
    """
    named = searches.select("search_id", F.array_sort(F.array_distinct("tags")).alias("tags"), "page", "size")
    named = named.withColumn("_name", F.to_json("tags")).checkpoint()
    sets = named.groupBy("_name").agg(F.first("tags").alias("tags")).withColumn("set", F.monotonically_increasing_id()).checkpoint()
    named = lookup_join(named.drop("tags"), sets.select("_name", "set"), ["_name"], "inner").drop("_name").checkpoint()
    # Ranges of so many bitmaps that a search meets no more ranges in a larger catalogue.
    last_talk = numbers.agg(F.max("number")).first()[0] or 1
    width = -(-last_talk // (TALKS * RANGES))
    ranges, parts = -(-last_talk // (TALKS * width)), max(1, -(-sets.count() // TASK_SETS))
    part = F.pmod(F.xxhash64("set"), F.lit(parts)).alias("part")
    tagged = sets.where(F.size("tags") > 0).select("set", "tags", part)
    asked = tagged.select(F.explode("tags").alias("tag")).distinct()
    at = F.col("bucket") - 1
    ranged = bitmaps.join(asked, "tag", "left_semi").select(
        "tag", F.floor(at / width).alias("range"), (at % width).alias("place"), "bitmap").checkpoint()
    ranged = ranged.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    ranged = ranged.groupBy("range", "part")

    everywhere = tagged.withColumn("range", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(ranges - 1).cast("bigint"))))
    found = everywhere.groupBy("range", "part").cogroup(ranged).applyInArrow(
        _counts(width), "set long, match string, range long, count long")
    one = Window.partitionBy("set", "match")
    found = found.select("*", (F.sum("count").over(one.orderBy("range")) - F.col("count")).alias("before"),
                         F.sum("count").over(one).alias("total")).checkpoint()
    totals = found.where(F.col("before") == 0).select("set", "match", "total")

    pages = named.select("set", "page", "size").distinct().withColumn("match", F.explode(F.array(F.lit("all"), F.lit("any"))))
    pages = pages.join(totals, ["set", "match"], "left").fillna(0, ["total"])
    first, last = page_bounds(tag_size="total")
    pages = pages.withColumn("first", first).withColumn("last", last)
    filled = F.coalesce(F.col("first") <= F.col("last"), F.lit(False))
    holding = pages.where(filled).join(found.drop("total"), ["set", "match"]).where(
        (F.col("before") < F.col("last")) & (F.col("before") + F.col("count") >= F.col("first"))).join(tagged, "set")
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ["set", "page", "size", "match", "total", "first"])
    talks = holding.groupBy("range", "part").cogroup(ranged).applyInArrow(
        _page_talks(width), f"{kinds}, before long, numbers array<int>")
    kept = ["set", "page", "size", "match", "total"]
    talks = talks.select(*kept, "first", "before", F.posexplode("numbers").alias("at", "number"))
    position = F.greatest("before", F.col("first") - 1) + F.col("at") + 2 - F.col("first")
    answers = talks.join(numbers, "number").select(*kept, position.cast("int").alias("position"), F.col("id").alias("talk_id"))
    answers = answers.unionByName(pages.where(~filled).select(*kept, F.lit(None).cast("int").alias("position"),
                                                             F.lit(None).cast("string").alias("talk_id")))
    return lookup_join(named, answers, ["set", "page", "size"], "inner").select(
        "search_id", "match", "total", "position", "talk_id")
