"""Catalogue jobs: enrichment, recommendation resolution and the nested catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.parsing import count_parse_outcome, parse_count
from lectern.operators import catalog as cat
from lectern.session import scratch_path
from lectern.sources import store
from lectern.sources.tables import CATALOG_SOURCES, Sources


def _catalog(src: Sources) -> DataFrame:
    return cat.build_catalog(src.talks, src.details, src.images, src.tags, src.related_videos)


def talk_view_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source talk's view count from its recommendation rows, with row and parse counts."""
    src = Sources(spark, source_dir)
    return cat.talk_view_counts(src.table("related_videos", ["id", "viewedCount"])).select(
        "id", "viewedCount", "edge_rows", "parsed_rows")


TALK_VIEW_COUNTS_SQL = r"""
SELECT id,
       max(TRY_CAST(NULLIF(regexp_extract(regexp_replace(viewedCount, '^\s+|\s+$', '', 'g'),
                   '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS BIGINT)) AS viewedCount,
       count(*) AS edge_rows,
       count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(viewedCount, '^\s+|\s+$', '', 'g'),
                   '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS BIGINT)) AS parsed_rows
FROM related_videos GROUP BY id
"""


def talk_tag_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sorted tag list per tagged id, repeats kept, with its number of distinct tags."""
    src = Sources(spark, source_dir)
    return cat.talk_tag_lists(src.table("tags", ["id", "tag"]))


TALK_TAG_LISTS_SQL = """
SELECT id, list_sort(coalesce(list(tag) FILTER (WHERE tag IS NOT NULL), [])) AS tags,
       CAST(count(DISTINCT tag) AS INTEGER) AS distinct_tags
FROM tags GROUP BY id
"""


def enriched_talks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat talk rows with details, image, view count and tags (before recommendations)."""
    src = Sources(spark, source_dir)
    return cat.enriched_talks(src.talks, src.details, src.images, src.tags, src.related_videos)


ENRICHED_TALKS_SQL = r"""
WITH t AS (
  SELECT id, slug, speakers, title, url FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY slug NULLS LAST, speakers NULLS LAST,
                                 title NULLS LAST, url NULLS LAST) AS rn
    FROM talks WHERE id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT id, slug, speakers, title, url FROM talks WHERE id IS NULL),
d AS (SELECT id, description, duration, publishedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY description NULLS LAST, duration NULLS LAST,
                                 publishedAt NULLS LAST) AS rn FROM details) WHERE rn = 1),
i AS (SELECT id, min(url) AS url_img FROM images GROUP BY id),
v AS (SELECT id, max(TRY_CAST(NULLIF(regexp_extract(regexp_replace(viewedCount, '^\s+|\s+$', '', 'g'),
                 '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS BIGINT)) AS viewedCount
      FROM related_videos GROUP BY id),
g AS (SELECT id, list_sort(coalesce(list(tag) FILTER (WHERE tag IS NOT NULL), [])) AS tags FROM tags GROUP BY id)
SELECT t.id, t.slug, t.speakers, t.title, t.url, d.description, d.duration, d.publishedAt, i.url_img,
       v.viewedCount, g.tags
FROM t LEFT JOIN d ON t.id = d.id LEFT JOIN i ON t.id = i.id LEFT JOIN v ON t.id = v.id
       LEFT JOIN g ON t.id = g.id
"""


def resolved_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One edge per (talk, recommended id), resolved by slug to its target talk."""
    src = Sources(spark, source_dir)
    return cat.resolved_recommendations(src.table("talks", ["id", "slug"]),
                                        src.table("related_videos", ["id", "related_id", "slug"]))


RESOLVED_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT id, related_id, min(slug) AS slug FROM related_videos GROUP BY id, related_id),
     o AS (SELECT slug, min(id) AS target_id FROM talks GROUP BY slug)
SELECT e.id, e.related_id, e.slug, o.target_id, (o.slug IS NOT NULL) AS resolved
FROM e LEFT JOIN o ON e.slug = o.slug
"""


def build_catalog(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the nested catalogue (one document per kept talks row, see
    :mod:`lectern.operators.catalog`), report total and keyed talk rows, and store the
    documents with an id as the catalogue collection at ``target`` (a new committed run
    replaces the previous one). Returns every built row, null-id talks included.
    """
    src = Sources(spark, source_dir)
    profile = cat.key_profile(src.table("talks", ["id"])).first()
    print(f"talk rows: {profile['total_rows']} total, {profile['keyed_rows']} keyed")
    target = target or scratch_path(spark, "catalog")
    store.publish(_catalog(src), target, key="_id", placed=True)
    return store.read_published(spark, target).unionByName(cat.documents_without_id(src.talks))


BUILD_CATALOG_SQL = "WITH en AS (" + ENRICHED_TALKS_SQL + r"""),
tg AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY id NULLS LAST, speakers NULLS LAST,
                                 title NULLS LAST, url NULLS LAST) AS rn FROM en) WHERE rn = 1),
e AS (SELECT id, related_id, min(slug) AS slug FROM related_videos GROUP BY id, related_id),
r AS (SELECT e.id, list({'related_id': e.related_id, 'speakers_rel': tg.speakers, 'title_rel': tg.title,
                         'url_rel': tg.url, 'description_rel': tg.description,
                         'duration_rel': tg.duration, 'url_img_rel': tg.url_img,
                         'tags_rel': tg.tags} ORDER BY e.related_id NULLS FIRST) AS related_videos
      FROM e LEFT JOIN tg ON e.slug = tg.slug GROUP BY e.id)
SELECT en.id AS _id, speakers, title, url, description, duration, publishedAt, url_img, viewedCount,
       tags, r.related_videos
FROM en LEFT JOIN r ON en.id = r.id
"""


def source_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, keyed rows and distinct ids of each raw catalogue source, as the catalogue job reports."""
    src = Sources(spark, source_dir)
    parts = [cat.key_profile(src.table(name, ["id"])).select(F.lit(name).alias("source"), "*")
             for name in CATALOG_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SOURCE_KEY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, count(*) AS total_rows, count(id) AS keyed_rows, "
    f"count(DISTINCT id) AS distinct_ids FROM {t}" for t in CATALOG_SOURCES)


def talk_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact card records for client lists: null speaker and url shown as empty text."""
    src = Sources(spark, source_dir)
    talks = cat.chosen_talks(src.talks)
    # Talks without an id match no details and stay out of the join, where they would meet in one task.
    described = talks.where(F.col("id").isNotNull()).join(
        cat.chosen_details(src.details).select("id", "description"), "id", "left")
    c = described.unionByName(talks.where(F.col("id").isNull()).withColumn("description", F.lit(None).cast("string")))
    return c.select("id", "title", F.col("description").alias("details"),
                    F.coalesce("speakers", F.lit("")).alias("mainSpeaker"),
                    F.coalesce("url", F.lit("")).alias("url"))


def view_count_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each distinct scraped view-count text parses, with its row count."""
    rv = Sources(spark, source_dir).table("related_videos", ["viewedCount"])
    per_text = rv.groupBy("viewedCount").agg(F.count(F.lit(1)).alias("rows"))
    return per_text.select("viewedCount", count_parse_outcome(F.col("viewedCount")).alias("outcome"),
                           parse_count(F.col("viewedCount")).alias("parsed"), "rows")


VIEW_COUNT_PARSE_AUDIT_SQL = r"""
WITH c AS (SELECT viewedCount, count(*) AS rows FROM related_videos GROUP BY viewedCount),
t AS (SELECT *, regexp_replace(viewedCount, '^\s+|\s+$', '', 'g') AS s FROM c),
p AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(s, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS BIGINT) AS parsed FROM t)
SELECT viewedCount,
       CASE WHEN viewedCount IS NULL THEN 'null'
            WHEN regexp_full_match(s, '[+-]?[0-9]+') AND parsed IS NOT NULL THEN 'integer'
            WHEN regexp_full_match(s, '[+-]?[0-9]+\.[0-9]+') AND parsed IS NOT NULL THEN 'truncated'
            WHEN regexp_full_match(s, '([+-]?[0-9]+)(\.[0-9]+)?') THEN 'out_of_range'
            ELSE 'unparsable' END AS outcome,
       parsed, rows
FROM p
"""
