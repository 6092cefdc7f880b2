"""Endpoint jobs over whole request logs: paged tag search and watch-next, plus demand reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.parsing import fold_text
from lectern.operators import bitmaps as bm
from lectern.operators import catalog as cat
from lectern.operators import lookups as lk
from lectern.operators import requests as rq_ops
from lectern.operators import tags as tg
from lectern.operators.joins import lookup_join
from lectern.operators.ordering import number_rows
from lectern.sources.tables import Sources


def _postings(src: Sources) -> DataFrame:
    return tg.tag_postings(src.table("tags", ["id", "tag"]), src.table("talks", ["id"]))


def _searches(src: Sources) -> DataFrame:
    return rq_ops.valid_tag_searches(src.table("api_requests"))


def talks_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every logged tag search with its page of catalogue talk ids."""
    src = Sources(spark, source_dir)
    # The validated searches feed the error rows, the distinct pages, the hot
    # pages and the final join; they are checkpointed once instead of being
    # re-parsed by each.
    v = rq_ops.settled(rq_ops.validate(src.table("api_requests", ["request_id", "endpoint", "body"]),
                                       "get_talks_by_tag"))
    errors = v.where(F.col("status") == 500).select(
        "request_id", "status", "error", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("talk_id"))
    ok = v.where(F.col("status") == 200).select("request_id", "tag", "page", F.col("doc_per_page").alias("size"))
    pages = lk.pages_for_requests(ok, _postings(src)).select(
        "request_id", F.lit(200).alias("status"), F.lit(None).cast("string").alias("error"), "position", "talk_id")
    return pages.unionByName(errors)


def watch_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every logged watch-next lookup with the talk's recommendation list."""
    src = Sources(spark, source_dir)
    v = rq_ops.settled(rq_ops.validate(src.table("api_requests", ["request_id", "endpoint", "body"]),
                                       "get_watch_next_by_idx"))
    ok = v.where(F.col("status") == 200).select("request_id", "status", "error", "id")
    docs = _watch_lists(src, ok.select("id").distinct())
    ok = lookup_join(ok, docs.withColumn("talk_id", F.col("id")), ["id"], "left")
    rel_type = docs.schema["related_videos"].dataType
    bad = v.where(F.col("status") == 500).select(
        "request_id", "status", "error", F.lit(None).cast("string").alias("talk_id"),
        F.lit(None).cast(rel_type).alias("related_videos"))
    return ok.select("request_id", "status", "error", "talk_id", "related_videos").unionByName(bad)


def _enriched_for(src: Sources, ids: DataFrame, extra_talks: DataFrame | None = None) -> DataFrame:
    """Enriched rows of the talks with the given ``ids`` only: a talk's row depends only on
    source rows with its id, so every source is semi-joined to ``ids`` before the joins.
    ``extra_talks`` adds talks rows without an id (they need no attachments)."""
    talks = src.talks.join(ids, "id", "left_semi")
    if extra_talks is not None:
        talks = talks.unionByName(extra_talks)
    return cat.enriched_talks(talks, src.details.join(ids, "id", "left_semi"),
                              src.images.join(ids, "id", "left_semi"), src.tags.join(ids, "id", "left_semi"),
                              src.related_videos.join(ids, "id", "left_semi"))


def _watch_lists(src: Sources, asked: DataFrame) -> DataFrame:
    """``id, related_videos`` as in the catalogue, for the talks among the distinct ids ``asked``.
    Only their edges, and only talks that own a recommended slug, are joined."""
    known = tg.talk_ids(src.table("talks", ["id"])).join(asked, "id", "left_semi").checkpoint()
    related = src.table("related_videos", ["id", "related_id", "slug"]).join(known, "id", "left_semi")
    edges = cat.recommendation_edges(related).checkpoint()
    owners = src.talks.join(edges.select("slug").distinct(), "slug", "left_semi").checkpoint()
    owner_ids = owners.where(F.col("id").isNotNull()).select("id").distinct()
    enriched = _enriched_for(src, owner_ids, owners.where(F.col("id").isNull()))
    return known.join(cat.nested_recommendations(enriched, edges, edges_ready=True), "id", "left")


def talk_page_for_tag(spark: SparkSession, source_dir: str, tag: str = "technology", page: int = 2,
                      size: int = 10) -> DataFrame:
    """One page of catalogue talks carrying ``tag`` (single request given as arguments).
    Only the talks on the page are enriched."""
    src = Sources(spark, source_dir)
    rows = lk.page_for_tag(_postings(src), tag, page, size)
    en = _enriched_for(src, rows.select("id"))
    return rows.join(en, "id").select("position", F.col("id").alias("_id"), "title", "speakers", "url",
                                      "viewedCount", "tags")


def watch_next_for_talk(spark: SparkSession, source_dir: str, talk_id: str = "7") -> DataFrame:
    """The recommendation list of one talk, one row per entry in stored order.

    The talk's edges are filtered before anything is joined, and only the
    talks that own the recommended slugs (all rows of their ids, so each
    talk's chosen row is the catalogue's) are enriched.
    """
    src = Sources(spark, source_dir)
    exists = tg.talk_ids(src.table("talks", ["id"])).where(F.col("id") == talk_id)
    edges = src.table("related_videos", ["id", "related_id", "slug"]).where(F.col("id") == talk_id)
    slugs = edges.select("slug").distinct()
    owners = src.talks.join(slugs, "slug", "left_semi")
    owner_ids = owners.where(F.col("id").isNotNull()).select("id").distinct()
    en = _enriched_for(src, owner_ids, owners.where(F.col("id").isNull()))
    nested = cat.nested_recommendations(en, edges).join(exists, "id", "left_semi")
    return nested.select(F.posexplode("related_videos").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col(f"r.{c}").alias(c) for c in
          ["related_id", "title_rel", "speakers_rel", "url_rel", "description_rel", "duration_rel",
           "url_img_rel", "tags_rel"]])


def unknown_watch_next_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk ids asked for by valid watch-next requests that the catalogue does not hold."""
    src = Sources(spark, source_dir)
    v = rq_ops.validate(src.table("api_requests"), "get_watch_next_by_idx").where(F.col("status") == 200)
    unknown = lookup_join(v.select("id", "received_at"), tg.talk_ids(src.table("talks", ["id"])), ["id"],
                          "left_anti")
    return unknown.groupBy("id").agg(F.count(F.lit(1)).alias("requests"),
                                     F.min("received_at").alias("first_at"),
                                     F.max("received_at").alias("last_at"))


def _search_demand(src: Sources) -> DataFrame:
    """Valid searches pre-aggregated per (tag, page, size), joined to the tag's size."""
    per_key = _searches(src).groupBy("tag", "page", "size").agg(F.count(F.lit(1)).alias("searches"))
    sized = per_key.join(tg.tag_sizes(_postings(src)), "tag", "left")
    first, _ = lk.page_bounds()
    avail = F.coalesce(F.col("tag_size"), F.lit(0))
    return sized.withColumn("available", avail).withColumn(
        "_empty", F.coalesce(first > avail, F.lit(True)))


def tag_search_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searches per tag text as sent, the talks each could reach, and searches landing on empty pages."""
    d = _search_demand(Sources(spark, source_dir))
    return d.groupBy("tag").agg(
        F.sum("searches").cast("bigint").alias("searches"),
        F.max("available").cast("bigint").alias("available"),
        F.sum(F.when(F.col("_empty"), F.col("searches")).otherwise(0)).cast("bigint").alias("empty_pages"))


def page_depth_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searches per (page size, page) after defaults, and how many start past the tag's end."""
    d = _search_demand(Sources(spark, source_dir))
    return d.groupBy(F.col("size").alias("page_size"), "page").agg(
        F.sum("searches").cast("bigint").alias("searches"),
        F.sum(F.when(F.col("_empty"), F.col("searches")).otherwise(0)).cast("bigint").alias("past_end"))


def missed_tag_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searched tags with no exact posting whose trimmed, lower-cased form matches stored tags."""
    src = Sources(spark, source_dir)
    postings = _postings(src)
    stored = tg.tag_sizes(postings).select(F.col("tag").alias("stored"), fold_text(F.col("tag")).alias("norm"))
    per_tag = _searches(src).groupBy("tag").agg(F.count(F.lit(1)).alias("searches"))
    missed = per_tag.join(tg.tag_sizes(postings), "tag", "left_anti").withColumn("norm", fold_text(F.col("tag")))
    matched = missed.join(stored, "norm")
    suggestions = matched.groupBy("tag").agg(F.max("searches").alias("searches"),
                                             F.sort_array(F.collect_set("stored")).alias("suggestions"))
    reach = (matched.select("tag", "stored").join(postings.select(F.col("tag").alias("stored"), "id"), "stored")
             .groupBy("tag").agg(F.countDistinct("id").alias("reachable")))
    return suggestions.join(reach, "tag", "left").select(
        "tag", F.col("searches").cast("bigint").alias("searches"), "suggestions",
        F.coalesce("reachable", F.lit(0)).cast("bigint").alias("reachable"))


def approx_tag_search_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most searched tags, estimated in one pass with a bounded frequent-items sketch.

    ``approx_top_k`` tracks at most 10000 items per task (error at most about
    3.5/10000 of the searches). Tags are reported when their estimate reaches
    0.75% of all searches, which keeps every tag at or above 1% and excludes
    every tag below 0.5%.
    """
    s = _searches(Sources(spark, source_dir))
    agg = s.agg(F.count(F.lit(1)).alias("n"), F.expr("approx_top_k(tag, 200, 10000)").alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * 0.0075).select(
        F.col("t.item").alias("tag"), F.col("t.count").cast("bigint").alias("est_searches"))


def answer_tag_sets(src: Sources, searches: DataFrame) -> DataFrame:
    """Searches ``(search_id, tags, page, size)`` for talks that carry all, or any, of several tags
    (see :func:`lectern.operators.bitmaps.search_tags`)."""
    talks, tags = src.table("talks", ["id"]), src.table("tags", ["id", "tag"])
    numbers = number_rows(tg.talk_ids(talks), order=["id"], name="number").checkpoint()
    return bm.search_tags(searches, bm.tag_bitmaps(tg.tag_members(tags, talks), numbers), numbers)


def talk_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each talk was shown in search pages and watch-next lists, and looked up itself.

    Requests are counted per page and per talk first, so that a popular page
    costs as much as any other.
    """
    src = Sources(spark, source_dir)
    talks = tg.talk_ids(src.table("talks", ["id"]))
    asked = ["tag", "page", "size"]
    pages = _searches(src).groupBy(*asked).agg(F.count(F.lit(1)).alias("in_searches")).checkpoint()
    searched = lk.page_rows(pages.select(*asked), _postings(src)).where(F.col("talk_id").isNotNull()).join(pages, asked).select(
        F.col("talk_id").alias("id"), "in_searches", F.lit(0).alias("in_watch_next"), F.lit(0).alias("lookups"))
    looked_up = (rq_ops.fields(src.api_requests, "get_watch_next_by_idx", ["id"]).where(F.col("status") == 200)
                 .groupBy("id").agg(F.count(F.lit(1)).alias("lookups")).checkpoint())
    edges = cat.resolved_recommendations(src.table("talks", ["id", "slug"]), src.table("related_videos", ["id", "related_id", "slug"]))
    shown = (edges.select("id", "target_id").join(looked_up.join(talks, "id", "left_semi"), "id")
             .select(F.col("target_id").alias("id"), F.lit(0).alias("in_searches"), F.col("lookups").alias("in_watch_next"),
                     F.lit(0).alias("lookups")))
    own = looked_up.select("id", F.lit(0).alias("in_searches"), F.lit(0).alias("in_watch_next"), "lookups")
    kinds = ["in_searches", "in_watch_next", "lookups"]
    counts = searched.unionByName(shown).unionByName(own).groupBy("id").agg(*[F.sum(k).alias(k) for k in kinds])
    return talks.join(counts, "id", "left").fillna(0, kinds).select("id", *kinds)
