"""Data-quality reports over the raw sources and the built catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.parsing import is_blank, publish_year, strip_space
from lectern.operators import catalog as cat
from lectern.operators import tags as tg
from lectern.operators.joins import lookup_join
from lectern.operators.ordering import first_per_key
from lectern.operators.repair import reached_talks, repaired
from lectern.session import scratch_path
from lectern.sources.tables import CATALOG_SOURCES, SOURCE_COLUMNS, Sources


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_talk_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk ids on more than one row of talks, details or images, with their distinct versions."""
    src = Sources(spark, source_dir)
    parts = []
    for name in ["talks", "details", "images"]:
        df = src.table(name)
        parts.append(df.where(F.col("id").isNotNull()).groupBy("id").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*df.columns)).alias("versions"))
            .where(F.col("rows") >= 2).select(F.lit(name).alias("source"), "id", "rows", "versions"))
    return _union(parts)


DUPLICATE_TALK_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, id, count(*) AS rows, count(DISTINCT ({', '.join(SOURCE_COLUMNS[t])})) AS versions "
    f"FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2" for t in ["talks", "details", "images"])


def conflicting_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """(talk, recommended id) groups whose rows name several different target slugs."""
    rv = Sources(spark, source_dir).table("related_videos", ["id", "related_id", "slug"])
    g = rv.groupBy("id", "related_id").agg(F.sort_array(F.collect_set("slug")).alias("slugs"),
                                          F.count(F.lit(1)).alias("rows"))
    return g.where(F.size("slugs") >= 2).select("id", "related_id", "slugs", F.col("slugs")[0].alias("chosen"), "rows")


def dangling_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source talk: its edges whose target slug names no talk."""
    src = Sources(spark, source_dir)
    r = cat.resolved_recommendations(src.table("talks", ["id", "slug"]),
                                     src.table("related_videos", ["id", "related_id", "slug"]))
    dangling = F.col("slug").isNull() | ~F.col("resolved")
    g = r.groupBy("id").agg(
        F.count(F.when(dangling, 1)).alias("dangling"), F.count(F.lit(1)).alias("edges"),
        F.sort_array(F.collect_set(F.when(dangling, F.col("slug")))).alias("dangling_slugs"))
    return g.where(F.col("dangling") > 0)


def shared_slugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slugs held by talks rows with at least two distinct ids (null ids counting as one)."""
    t = Sources(spark, source_dir).table("talks", ["id", "slug"])
    g = t.groupBy("slug").agg(F.sort_array(F.collect_set("id")).alias("ids"),
                              F.max(F.col("id").isNull().cast("int")).alias("_null"))
    return g.where(F.size("ids") + F.col("_null") >= 2).select("slug", "ids", F.get("ids", 0).alias("winner"))


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, blank values and distinct values of every column of the five sources.

    Each table is unpivoted to (column, value) rows and aggregated once; the
    distinct count runs as a two-phase aggregation on (column, value), so a
    long-text column spreads across tasks.
    """
    src = Sources(spark, source_dir)
    parts = []
    for name in CATALOG_SOURCES:
        df = src.table(name)
        long = df.unpivot([], df.columns, "column", "value")
        parts.append(long.groupBy("column").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
            F.count(F.when(is_blank(F.col("value")), 1)).alias("blanks"),
            F.countDistinct("value").alias("distinct")).select(F.lit(name).alias("source"), "*"))
    return _union(parts).select("source", "column", "rows", "nulls", "blanks", "distinct")


def talk_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per talk id: which sources lack it (details, image, tags, edges) and whether it has no view count."""
    src = Sources(spark, source_dir)
    ids = tg.talk_ids(src.table("talks", ["id"]))

    def present(df: DataFrame, flag: str) -> DataFrame:
        return df.select("id").distinct().withColumn(flag, F.lit(False))

    views = cat.talk_view_counts(src.table("related_videos", ["id", "viewedCount"])).where(
        F.col("viewedCount").isNotNull()).select("id", F.lit(False).alias("no_views"))
    out = (ids.join(present(src.table("details", ["id"]), "no_details"), "id", "left")
           .join(present(src.table("images", ["id"]), "no_image"), "id", "left")
           .join(present(src.table("tags", ["id"]), "no_tags"), "id", "left")
           .join(present(src.table("related_videos", ["id"]), "no_edges"), "id", "left")
           .join(views, "id", "left"))
    flags = ["no_details", "no_image", "no_tags", "no_edges", "no_views"]
    out = out.select("id", *[F.coalesce(F.col(f), F.lit(True)).alias(f) for f in flags])
    return out.withColumn("gaps", reduce(lambda a, b: a + b, [F.col(f).cast("int") for f in flags]))


def stale_recommendation_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommendation rows whose scraped title disagrees with the title of the talk the slug names."""
    src = Sources(spark, source_dir)
    talks = src.table("talks", ["id", "slug", "speakers", "title", "url"])
    order = [F.col("id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ["speakers", "title", "url"]]

    targets = first_per_key(talks, ["slug"], order).select("slug", F.col("title").alias("current_title"))
    rows = src.table("related_videos", ["id", "related_id", "slug", "title"]).distinct()

    j = lookup_join(rows, targets, ["slug"], "inner")
    stale = j.where(~F.col("title").eqNullSafe(F.col("current_title")))
    return stale.select("id", "related_id", "slug", F.col("title").alias("scraped_title"), "current_title",
                        F.coalesce(F.lower("title") == F.lower("current_title"), F.lit(False)).alias("case_only"))


def speaker_talk_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talks and summed view counts per speaker (trimmed; blank or null speakers together)."""
    src = Sources(spark, source_dir)
    chosen = cat.chosen_talks(src.table("talks")).where(F.col("id").isNotNull())
    views = cat.talk_view_counts(src.table("related_videos", ["id", "viewedCount"])).select("id", "viewedCount")
    s = strip_space(F.col("speakers"))
    rows = chosen.join(views, "id", "left").select(F.when(s != "", s).alias("speaker"), "viewedCount")
    return rows.groupBy("speaker").agg(F.count(F.lit(1)).alias("talks"),
                                       F.sum(F.coalesce("viewedCount", F.lit(0))).cast("bigint").alias("total_views"))


def talks_per_publish_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue talks per publication year parsed from the chosen details row (null year included)."""
    src = Sources(spark, source_dir)
    ids = tg.talk_ids(src.table("talks", ["id"]))
    d = cat.chosen_details(src.table("details", ["id", "description", "duration", "publishedAt"]))
    return ids.join(d, "id", "left").groupBy(publish_year(F.col("publishedAt")).alias("year")).agg(
        F.count(F.lit(1)).alias("talks"))


TALKS_PER_PUBLISH_YEAR_SQL = r"""
WITH d AS (SELECT id, publishedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY description NULLS LAST, duration NULLS LAST,
                                 publishedAt NULLS LAST) AS rn FROM details) WHERE rn = 1),
i AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL)
SELECT CAST(NULLIF(regexp_extract(regexp_replace(d.publishedAt, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-', 1), '')
            AS INTEGER) AS year, count(*) AS talks
FROM i LEFT JOIN d ON i.id = d.id GROUP BY 1
"""


def most_recommended_talks(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` talks recommended by the most distinct other talks (ties by id)."""
    src = Sources(spark, source_dir)
    talks = src.table("talks")
    pairs = cat.resolved_edge_pairs(talks.select("id", "slug"), src.table("related_videos", ["id", "related_id", "slug"]))
    counts = (pairs.where(F.col("src") != F.col("dst")).groupBy("dst")
              .agg(F.countDistinct("src").alias("recommenders")))
    best = counts.orderBy(F.col("recommenders").desc(), F.col("dst").asc()).limit(top)
    titles = cat.chosen_talks(talks).select(F.col("id").alias("dst"), "title")
    ranked = best.join(titles, "dst", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(
            F.col("recommenders").desc(), F.col("dst").asc())))
    return ranked.select(F.col("rank").cast("int"), F.col("dst").alias("id"), "title", "recommenders")


CONFLICTING_RECOMMENDATIONS_SQL = """
SELECT id, related_id, list_sort(list(DISTINCT slug) FILTER (WHERE slug IS NOT NULL)) AS slugs,
       min(slug) AS chosen, count(*) AS rows
FROM related_videos GROUP BY id, related_id HAVING count(DISTINCT slug) >= 2
"""

SHARED_SLUGS_SQL = """
SELECT slug, coalesce(list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)), []) AS ids, min(id) AS winner
FROM talks GROUP BY slug
HAVING count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) >= 2
"""

SPEAKER_TALK_COUNTS_SQL = r"""
WITH t AS (SELECT id, speakers FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY slug NULLS LAST, speakers NULLS LAST,
                                 title NULLS LAST, url NULLS LAST) AS rn
    FROM talks WHERE id IS NOT NULL) WHERE rn = 1),
v AS (SELECT id, max(TRY_CAST(NULLIF(regexp_extract(regexp_replace(viewedCount, '^\s+|\s+$', '', 'g'),
                 '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS BIGINT)) AS viewedCount
      FROM related_videos GROUP BY id)
SELECT NULLIF(regexp_replace(t.speakers, '^\s+|\s+$', '', 'g'), '') AS speaker, count(*) AS talks,
       CAST(sum(coalesce(v.viewedCount, 0)) AS BIGINT) AS total_views
FROM t LEFT JOIN v ON t.id = v.id GROUP BY 1
"""

TALK_COVERAGE_GAPS_SQL = r"""
WITH i AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL),
v AS (SELECT id FROM related_videos GROUP BY id
      HAVING max(TRY_CAST(NULLIF(regexp_extract(regexp_replace(viewedCount, '^\s+|\s+$', '', 'g'),
                 '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS BIGINT)) IS NOT NULL),
f AS (SELECT i.id,
        i.id NOT IN (SELECT id FROM details) AS no_details,
        i.id NOT IN (SELECT id FROM images) AS no_image,
        i.id NOT IN (SELECT id FROM tags) AS no_tags,
        i.id NOT IN (SELECT id FROM related_videos) AS no_edges,
        i.id NOT IN (SELECT id FROM v) AS no_views FROM i)
SELECT *, CAST(no_details::INT + no_image::INT + no_tags::INT + no_edges::INT + no_views::INT AS INTEGER) AS gaps
FROM f
"""

DANGLING_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT id, related_id, min(slug) AS slug FROM related_videos GROUP BY id, related_id),
d AS (SELECT e.*, (e.slug IS NULL OR e.slug NOT IN (SELECT slug FROM talks WHERE slug IS NOT NULL)) AS dangling FROM e)
SELECT id, count(*) FILTER (WHERE dangling) AS dangling, count(*) AS edges,
       coalesce(list_sort(list(DISTINCT slug) FILTER (WHERE dangling AND slug IS NOT NULL)), []) AS dangling_slugs
FROM d GROUP BY id HAVING count(*) FILTER (WHERE dangling) > 0
"""

STALE_RECOMMENDATION_TITLES_SQL = """
WITH t AS (SELECT slug, title FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY id NULLS LAST, speakers NULLS LAST,
                                 title NULLS LAST, url NULLS LAST) AS rn FROM talks) WHERE rn = 1),
r AS (SELECT DISTINCT id, related_id, slug, title FROM related_videos)
SELECT r.id, r.related_id, r.slug, r.title AS scraped_title, t.title AS current_title,
       coalesce(lower(r.title) = lower(t.title), false) AS case_only
FROM r JOIN t ON r.slug = t.slug WHERE r.title IS DISTINCT FROM t.title
"""

MOST_RECOMMENDED_TALKS_SQL = """
WITH e AS (
  SELECT r.id AS src, o.target_id AS dst
  FROM (SELECT id, related_id, min(slug) AS slug FROM related_videos GROUP BY id, related_id) r
  JOIN (SELECT slug, min(id) AS target_id FROM talks GROUP BY slug) o ON r.slug = o.slug
  WHERE r.id IS NOT NULL AND o.target_id IS NOT NULL),
c AS (SELECT dst AS id, count(DISTINCT src) AS recommenders FROM e WHERE src <> dst GROUP BY dst),
t AS (SELECT id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY slug NULLS LAST, speakers NULLS LAST,
                                 title NULLS LAST, url NULLS LAST) AS rn
    FROM talks WHERE id IS NOT NULL) WHERE rn = 1),
r AS (SELECT c.*, row_number() OVER (ORDER BY recommenders DESC, id) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.id, t.title, r.recommenders FROM r LEFT JOIN t ON r.id = t.id
WHERE r.rank <= 20
"""


def repair_recommendations(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the watch-next table with dead links mended, copied fields refreshed and repeats merged
    to ``<target>/repaired``, and rows that lead to no talk unchanged to ``<target>/quarantine``;
    return the repaired table as stored."""
    src = Sources(spark, source_dir)
    target = target or scratch_path(spark, "repair_recommendations")
    reached = reached_talks(src.related_videos, src.table("talks", ["id", "slug"])).checkpoint()
    reached.where(F.col("reached").isNull()).drop("reached").write.mode("overwrite").parquet(f"{target}/quarantine")
    repaired(reached, src.talks).write.mode("overwrite").parquet(f"{target}/repaired")
    return spark.read.parquet(f"{target}/repaired")
