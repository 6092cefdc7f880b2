"""The tag index, kept flat.

A tag's document in a nested index embeds every talk of the tag, which
for the most common tag means one row holding a tenth of the catalogue. Here
the index is two flat tables instead:

* postings - ``(tag, position, id)``: the distinct catalogue talks of each tag,
  numbered in id order, which pages and lookups read directly;
* totals   - ``(tag, talk_count, total_views)``: one row per tag, ranked.

Nested documents hold either all talks of a tag, in numbered parts of bounded
size (:func:`tag_document_parts`), or a capped number of them
(:func:`nested_tag_index`). Totals always cover every talk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.catalog import talk_view_counts
from lectern.operators.ordering import number_rows


def talk_ids(talks: DataFrame) -> DataFrame:
    """Distinct non-null talk ids."""
    return talks.where(F.col("id").isNotNull()).select("id").distinct()


def tag_members(tags: DataFrame, talks: DataFrame) -> DataFrame:
    """Distinct ``(tag, id)`` pairs whose id is a catalogue talk; the null tag included."""
    return tags.select("tag", "id").distinct().join(talk_ids(talks), "id", "left_semi")


def tag_postings(tags: DataFrame, talks: DataFrame) -> DataFrame:
    """``tag, position, id, tag_size``: a tag's talks numbered from 1 in id order (as text)."""
    members = tag_members(tags, talks).where(F.col("tag").isNotNull())
    numbered = number_rows(members, order=["id"], group=["tag"], name="position", size_name="tag_size")
    return numbered.select("tag", "position", "id", "tag_size")


def tag_sizes(postings: DataFrame) -> DataFrame:
    """One row per tag with postings: ``tag, tag_size``."""
    return postings.where(F.col("position") == 1).select("tag", F.col("tag_size").cast("bigint"))


def tag_totals(tags: DataFrame, talks: DataFrame, related: DataFrame) -> DataFrame:
    """One row per distinct tag value, null included: ``tag, talk_count, total_views``.

    ``total_views`` sums the view counts of the tag's *distinct* talks, a null
    count adding 0; a tag whose rows name no talk has 0 and 0.
    """
    views = talk_view_counts(related).select("id", "viewedCount")
    per_tag = (tag_members(tags, talks).join(views, "id", "left")
               .groupBy("tag")
               .agg(F.count(F.lit(1)).alias("talk_count"),
                    F.sum(F.coalesce("viewedCount", F.lit(0))).cast("bigint").alias("total_views")))
    every = tags.select("tag").distinct()
    joined = every.join(per_tag, every["tag"].eqNullSafe(per_tag["tag"]), "left").select(
        every["tag"],
        F.coalesce(per_tag["talk_count"], F.lit(0)).cast("bigint").alias("talk_count"),
        F.coalesce(per_tag["total_views"], F.lit(0)).cast("bigint").alias("total_views"))
    return joined


def ranked_tags(totals: DataFrame) -> DataFrame:
    """Totals with ``position`` 1..n: total_views descending, ties by tag ascending, null tag last."""
    return number_rows(totals, order=[F.col("total_views").desc(), F.col("tag").asc_nulls_last()],
                       name="position")


#: A talk as the tag index embeds it.
VIDEO_FIELDS = ["video_id", "video_title", "speakers", "url", "description", "duration", "url_img", "viewedCount",
                "tags", "related_videos"]


def _videos(catalog: DataFrame) -> DataFrame:
    """``id`` plus the VIDEO fields of each catalogue talk."""
    named = catalog.where(F.col("_id").isNotNull()).withColumns(
        {"id": F.col("_id"), "video_id": F.col("_id"), "video_title": F.col("title")})
    return named.select("id", *VIDEO_FIELDS)


def tag_entries(tags: DataFrame, talks: DataFrame, catalog: DataFrame) -> DataFrame:
    """The embedded talks of the tag index, flat: ``tag`` plus the VIDEO fields of each distinct
    catalogue talk of the tag (the null tag included)."""
    return tag_members(tags, talks).join(_videos(catalog), "id", "inner").drop("id")


def tag_document_parts(tags: DataFrame, catalog: DataFrame, index: DataFrame, part_size: int = 200) -> DataFrame:
    """Tag documents with every talk embedded: ``_id, part, parts, videos_list, talk_count,
    total_views``, given the totals ``index`` (``_id, talk_count, total_views``).

    A tag's talks, in id order, are dealt out over ``parts`` rows of at most
    ``part_size`` talks each, numbered from 1, so no row grows with the
    catalogue and the commonest tag is built by many tasks. Its ``videos_list``
    parts joined in order are the full list. A tag without talks has one part
    with an empty list.
    """
    if part_size <= 0:
        raise ValueError("part_size must be positive")
    videos = _videos(catalog)
    # Only ids are numbered; the wide talk documents join afterwards.
    placed = number_rows(tag_members(tags, videos.select("id")), order=["id"], group=["tag"], name="_at")
    talks = placed.withColumn("part", F.ceil(F.col("_at") / part_size).cast("int")).join(videos, "id").select(
        "tag", "part", F.struct("_at", F.struct(*VIDEO_FIELDS).alias("v")).alias("_v"))
    numbered = index.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("talk_count") / part_size)).cast("int"))
    totals = numbered.select(F.col("_id").alias("tag"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"),
                             "parts", "talk_count", "total_views")
    # The totals are grouped with the talks, not joined to the finished parts, which would move all talks again.
    return talks.unionByName(totals, allowMissingColumns=True).groupBy("tag", "part").agg(
        F.max("parts").alias("parts"), F.sort_array(F.collect_list("_v")).alias("_l"),
        F.max("talk_count").alias("talk_count"), F.max("total_views").alias("total_views")).where(
        F.col("parts").isNotNull()).select(
        F.col("tag").alias("_id"), "part", "parts", F.col("_l.v").alias("videos_list"), "talk_count", "total_views")


def capped_entries(tags: DataFrame, talks: DataFrame, related: DataFrame, cap: int = 10) -> DataFrame:
    """Per tag, its ``cap`` most viewed talks (ties by id): ``tag, slot, video_id, viewedCount``,
    plus the uncapped ``talk_count`` and ``total_views``. A tag without talks keeps one row
    with null slot and video_id.

    The ``row_number() <= cap`` filter becomes a group limit that Spark applies
    before and after the shuffle, so a hot tag sends at most ``cap`` rows per
    map task.
    """
    views = talk_view_counts(related).select("id", "viewedCount")
    members = tag_members(tags, talks).join(views, "id", "left")
    w = Window.partitionBy("tag").orderBy(F.col("viewedCount").desc_nulls_last(), F.col("id").asc())
    top = (members.withColumn("slot", F.row_number().over(w))
           .where(F.col("slot") <= cap)
           .select("tag", "slot", F.col("id").alias("video_id"), "viewedCount"))
    totals = tag_totals(tags, talks, related)
    out = totals.join(top, totals["tag"].eqNullSafe(top["tag"]), "left").select(
        totals["tag"], top["slot"].cast("int").alias("slot"), "video_id", "viewedCount",
        totals["talk_count"].cast("int").alias("talk_count"), "total_views")
    return out


def nested_tag_index(entries: DataFrame, index: DataFrame, cap: int) -> DataFrame:
    """Tag documents ``_id, videos_list, total_views`` for export: each tag's ``cap`` most
    viewed talks (ties by id) as VIDEO structs, with the uncapped ``talk_count`` and
    ``total_views`` of ``index`` (``_id, talk_count, total_views``).

    The cap is required: one document embedding every talk of the most common
    tag would be a single unbounded row. The group limit runs before the
    shuffle, so a hot tag sends at most ``cap`` rows per map task.
    """
    if cap <= 0:
        raise ValueError("cap must be positive")
    w = Window.partitionBy("tag").orderBy(F.col("viewedCount").desc_nulls_last(), F.col("video_id").asc())
    top = entries.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= cap)
    lists = top.groupBy("tag").agg(F.sort_array(F.collect_list(F.struct("_r", F.struct(*VIDEO_FIELDS).alias("v"))))
                                   .alias("_l"))
    lists = lists.select("tag", F.transform("_l", lambda x: x["v"]).alias("videos_list"))
    out = index.join(lists, index["_id"].eqNullSafe(lists["tag"]), "left")
    return out.select(index["_id"], F.coalesce("videos_list", F.array().cast(lists.schema["videos_list"].dataType))
                      .alias("videos_list"), "talk_count", "total_views")
