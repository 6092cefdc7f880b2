"""Catalogue assembly: one nested document per talk.

The raw exports repeat ids, so each source is first reduced to one row per id
(first row in a fixed order, so results never depend on file order). The four
per-talk attachments (details, image, view count, tag list) are all keyed and
partitioned by talk id, so Spark joins them without re-shuffling the talk rows
between joins. Recommendations are resolved by slug, the one join keyed by the
*target* talk, which is where the hottest key lives; it goes through
:func:`lectern.operators.joins.lookup_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.parsing import parse_count
from lectern.operators.joins import lookup_join
from lectern.operators.ordering import first_per_key
from lectern.schemas import CATALOG, CATALOG_COLUMNS, RELATED_FIELDS

# Row choice when an id repeats: smallest by these columns, nulls last.
TALK_ORDER = ["slug", "speakers", "title", "url"]
DETAIL_ORDER = ["description", "duration", "publishedAt"]
IMAGE_ORDER = ["url"]


def _asc_nulls_last(cols: list[str]):
    return [F.col(c).asc_nulls_last() for c in cols]


def chosen_talks(talks: DataFrame) -> DataFrame:
    """One talks row per non-null id (smallest by slug, speakers, title, url); null-id rows all stay."""
    return first_per_key(talks.select("id", *TALK_ORDER), ["id"], _asc_nulls_last(TALK_ORDER),
                         keep_null_keys=True)


def chosen_details(details: DataFrame) -> DataFrame:
    """One details row per id: smallest by (description, duration, publishedAt), nulls last."""
    return first_per_key(details.select("id", *DETAIL_ORDER), ["id"], _asc_nulls_last(DETAIL_ORDER))


def chosen_images(images: DataFrame) -> DataFrame:
    """One image per id, the smallest url, as ``url_img``."""
    first = first_per_key(images.select("id", "url"), ["id"], _asc_nulls_last(IMAGE_ORDER))
    return first.select("id", F.col("url").alias("url_img"))


def talk_view_counts(related: DataFrame) -> DataFrame:
    """Per source talk id: the largest parsed ``viewedCount`` of its recommendation rows.

    The scraped count describes the recommended *target*, so this is the count
    of the talk's most viewed recommendation; it is the catalogue's definition
    of a talk's views and is kept as such. Max and counts aggregate partially
    before the shuffle.
    """
    parsed = related.select("id", parse_count(F.col("viewedCount")).alias("_views"))
    return parsed.groupBy("id").agg(
        F.max("_views").alias("viewedCount"),
        F.count(F.lit(1)).alias("edge_rows"),
        F.count("_views").alias("parsed_rows"))


def talk_tag_lists(tags: DataFrame) -> DataFrame:
    """Per tags id: its non-null tags, repeats kept, ascending by code point ([] if all null)."""
    return tags.groupBy("id").agg(F.sort_array(F.collect_list("tag")).alias("tags")).select(
        "id", "tags", F.size(F.array_distinct("tags")).alias("distinct_tags"))


def enriched_talks(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame,
                   related: DataFrame) -> DataFrame:
    """Talk rows with details, image, view count and tag list attached (no recommendations).

    Null-id talks skip the joins (a null id matches nothing) and are added back
    with null attachments, so they never gather in one join task.
    """
    chosen = chosen_talks(talks)
    keyed = chosen.where(F.col("id").isNotNull())
    unkeyed = chosen.where(F.col("id").isNull())
    joined = (keyed
              .join(chosen_details(details), "id", "left")
              .join(chosen_images(images), "id", "left")
              .join(talk_view_counts(related).select("id", "viewedCount"), "id", "left")
              .join(talk_tag_lists(tags).select("id", "tags"), "id", "left"))
    cols = ["id", "slug", "speakers", "title", "url", "description", "duration", "publishedAt",
            "url_img", "viewedCount", "tags"]
    nulls = unkeyed.select(
        "id", "slug", "speakers", "title", "url",
        *[F.lit(None).cast("string").alias(c) for c in ["description", "duration", "publishedAt", "url_img"]],
        F.lit(None).cast("bigint").alias("viewedCount"),
        F.lit(None).cast("array<string>").alias("tags"))
    return joined.select(*cols).unionByName(nulls.select(*cols))


def recommendation_edges(related: DataFrame) -> DataFrame:
    """One edge per (source id, related_id), a null related_id forming one group,
    keeping the smallest non-null slug."""
    return related.groupBy("id", "related_id").agg(F.min("slug").alias("slug"))


def slug_owners(talks: DataFrame) -> DataFrame:
    """Per slug of the raw talks: the smallest non-null id (null if only null ids hold it)."""
    return talks.groupBy("slug").agg(F.min("id").alias("target_id"), F.lit(True).alias("resolved"))


def resolved_recommendations(talks: DataFrame, related: DataFrame, **join_opts) -> DataFrame:
    """Edges resolved by slug: ``id, related_id, slug, target_id, resolved``. Self-loops stay."""
    out = lookup_join(recommendation_edges(related), slug_owners(talks), ["slug"], "left", **join_opts)
    return out.select("id", "related_id", "slug", "target_id",
                      F.coalesce("resolved", F.lit(False)).alias("resolved"))


def resolved_edge_pairs(talks: DataFrame, related: DataFrame, **join_opts) -> DataFrame:
    """Resolved edges with a non-null source and target: ``src, dst`` (self-loops kept, repeats kept)."""
    r = resolved_recommendations(talks, related, **join_opts)
    return r.where(F.col("id").isNotNull() & F.col("target_id").isNotNull()).select(
        F.col("id").alias("src"), F.col("target_id").alias("dst"))


def recommendation_targets(enriched: DataFrame) -> DataFrame:
    """Per slug, the catalogue row the slug resolves to (smallest non-null id, nulls last),
    as the fields a recommendation copies."""
    order = [F.col("id").asc_nulls_last()] + _asc_nulls_last(["speakers", "title", "url"])
    first = first_per_key(enriched, ["slug"], order)
    return first.select(
        "slug",
        F.col("speakers").alias("speakers_rel"), F.col("title").alias("title_rel"),
        F.col("url").alias("url_rel"), F.col("description").alias("description_rel"),
        F.col("duration").alias("duration_rel"), F.col("url_img").alias("url_img_rel"),
        F.col("tags").alias("tags_rel"))


def nested_recommendations(enriched: DataFrame, related: DataFrame, edges_ready: bool = False,
                           **join_opts) -> DataFrame:
    """Per source id: ``related_videos``, one RELATED struct per related_id, sorted by
    related_id with null first. ``related`` is raw edge rows, or already deduplicated
    edges when ``edges_ready``."""
    edges = related if edges_ready else recommendation_edges(related)
    resolved = lookup_join(edges, recommendation_targets(enriched), ["slug"], "left", **join_opts)
    # Moved before they are grouped, copies of a target stay next to each other and compress well.
    return resolved.repartition("id").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in RELATED_FIELDS]))).alias("related_videos"))


def build_catalog(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame,
                  related: DataFrame, **join_opts) -> DataFrame:
    """The catalogue: one document per kept talks row, in the column order of
    :data:`lectern.schemas.CATALOG`."""
    # Both the documents and the recommendation targets read the enriched talks,
    # and the edges feed both hot-key detection and the join: each is computed
    # once and checkpointed to the shared folder instead of being recomputed
    # from the raw sources by every use.
    enriched = enriched_talks(talks, details, images, tags, related).checkpoint()
    edges = recommendation_edges(related).checkpoint()
    nested = nested_recommendations(enriched, edges, edges_ready=True, **join_opts)
    keyed = enriched.where(F.col("id").isNotNull()).join(nested, "id", "left")
    unkeyed = enriched.where(F.col("id").isNull()).withColumn(
        "related_videos", F.lit(None).cast(nested.schema["related_videos"].dataType))
    both = keyed.unionByName(unkeyed.select(*keyed.columns))
    return both.withColumnRenamed("id", "_id").select(*CATALOG_COLUMNS)


def documents_without_id(talks: DataFrame) -> DataFrame:
    """The catalogue's documents of talks without an id, to which nothing can be attached."""
    own = {"speakers", "title", "url"}
    return talks.where(F.col("id").isNull()).select(*[
        F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in CATALOG.fields])


def key_profile(df: DataFrame, key: str = "id") -> DataFrame:
    """``total_rows``, ``keyed_rows`` and ``distinct_ids`` of one source, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count(key).alias("keyed_rows"),
                  F.countDistinct(key).alias("distinct_ids"))
