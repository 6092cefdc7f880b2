"""Tag jobs: postings, rankings, capped index, paging index and tag-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.parsing import fold_text, parse_duration_seconds
from lectern.operators import catalog as cat
from lectern.operators import tags as tg
from lectern.sources.tables import Sources


def _inputs(spark: SparkSession, source_dir: str):
    src = Sources(spark, source_dir)
    return (src.table("tags", ["id", "tag"]), src.table("talks", ["id"]),
            src.table("related_videos", ["id", "viewedCount"]))


def tag_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat inverted index: each tag's distinct catalogue talks numbered in id order."""
    tags, talks, _ = _inputs(spark, source_dir)
    return tg.tag_postings(tags, talks)


TAG_POSTINGS_SQL = """
WITH m AS (SELECT DISTINCT tag, id FROM tags
           WHERE tag IS NOT NULL AND id IN (SELECT id FROM talks WHERE id IS NOT NULL))
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY id) AS INTEGER) AS position, id,
       CAST(count(*) OVER (PARTITION BY tag) AS INTEGER) AS tag_size
FROM m
"""


_TAG_TOTALS_SQL = r"""
WITH v AS (SELECT id, max(TRY_CAST(NULLIF(regexp_extract(regexp_replace(viewedCount, '^\s+|\s+$', '', 'g'),
                 '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS BIGINT)) AS viewedCount
           FROM related_videos GROUP BY id),
m AS (SELECT DISTINCT tag, id FROM tags WHERE id IN (SELECT id FROM talks WHERE id IS NOT NULL)),
t AS (SELECT m.tag, count(*) AS talk_count, CAST(sum(coalesce(v.viewedCount, 0)) AS BIGINT) AS total_views
      FROM m LEFT JOIN v ON m.id = v.id GROUP BY m.tag),
a AS (SELECT DISTINCT tag FROM tags),
totals AS (SELECT a.tag, coalesce(t.talk_count, 0) AS talk_count, coalesce(t.total_views, 0) AS total_views
           FROM a LEFT JOIN t ON a.tag IS NOT DISTINCT FROM t.tag),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY total_views DESC, tag ASC NULLS LAST) AS INTEGER)
                  AS position FROM totals)
"""


def tag_view_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags ranked by total views of their distinct talks, computed from flat rows only."""
    tags, talks, related = _inputs(spark, source_dir)
    ranked = tg.ranked_tags(tg.tag_totals(tags, talks, related))
    return ranked.select(F.col("position").alias("rank"), "tag", F.col("talk_count").alias("talks"),
                         "total_views")


TAG_VIEW_RANKING_SQL = _TAG_TOTALS_SQL + "SELECT position AS rank, tag, talk_count AS talks, total_views FROM ranked"


def list_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tag of the index, most viewed first (the all-tags endpoint; unpaged)."""
    tags, talks, related = _inputs(spark, source_dir)
    return tg.ranked_tags(tg.tag_totals(tags, talks, related)).select("position", "tag", "total_views")


LIST_TAGS_SQL = _TAG_TOTALS_SQL + "SELECT position, tag, total_views FROM ranked"


def capped_tag_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tag index with at most ten embedded talks per tag (most viewed), totals uncapped."""
    tags, talks, related = _inputs(spark, source_dir)
    return tg.capped_entries(tags, talks, related, cap=10)


CAPPED_TAG_INDEX_SQL = _TAG_TOTALS_SQL + """,
top AS (SELECT * FROM (SELECT m.tag, m.id AS video_id, v.viewedCount,
          row_number() OVER (PARTITION BY m.tag ORDER BY v.viewedCount DESC NULLS LAST, m.id) AS slot
        FROM m LEFT JOIN v ON m.id = v.id) WHERE slot <= 10)
SELECT totals.tag, CAST(top.slot AS INTEGER) AS slot, top.video_id, top.viewedCount,
       CAST(totals.talk_count AS INTEGER) AS talk_count, totals.total_views
FROM totals LEFT JOIN top ON totals.tag IS NOT DISTINCT FROM top.tag
"""


def tag_page_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """For page size 10: which talks of each tag fall on which page and slot."""
    tags, talks, _ = _inputs(spark, source_dir)
    p = tg.tag_postings(tags, talks)
    return p.select(
        "tag",
        (F.floor((F.col("position") - 1) / 10) + 1).cast("int").alias("page"),
        ((F.col("position") - 1) % 10 + 1).cast("int").alias("slot"),
        "id",
        F.ceil(F.col("tag_size") / 10).cast("int").alias("pages_in_tag"))


TAG_PAGE_INDEX_SQL = """
WITH p AS (""" + TAG_POSTINGS_SQL + """)
SELECT tag, CAST((position - 1) // 10 + 1 AS INTEGER) AS page, CAST((position - 1) % 10 + 1 AS INTEGER) AS slot,
       id, CAST(ceil(tag_size / 10) AS INTEGER) AS pages_in_tag FROM p
"""


def orphan_tag_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag (null included): tag rows naming no talk, and their distinct ids."""
    tags, talks, _ = _inputs(spark, source_dir)
    orphans = tags.join(tg.talk_ids(talks), "id", "left_anti")
    return orphans.groupBy("tag").agg(F.count(F.lit(1)).alias("orphan_rows"),
                                      F.countDistinct("id").alias("orphan_ids"))


ORPHAN_TAG_ROWS_SQL = """
SELECT tag, count(*) AS orphan_rows, count(DISTINCT id) AS orphan_ids FROM tags
WHERE id NOT IN (SELECT id FROM talks WHERE id IS NOT NULL) GROUP BY tag
"""


def tag_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag spellings that differ only in case or surrounding spaces, grouped by normal form."""
    tags = Sources(spark, source_dir).table("tags", ["id", "tag"]).where(F.col("tag").isNotNull())
    # Aggregate per raw spelling first: the shuffle carries one row per spelling, not per tag row.
    per_spelling = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    ids = tags.select(fold_text(F.col("tag")).alias("normal_tag"), "id").distinct()
    forms = per_spelling.groupBy(fold_text(F.col("tag")).alias("normal_tag")).agg(
        F.sort_array(F.collect_list("tag")).alias("variants"), F.sum("rows").alias("rows"))
    talks = ids.groupBy("normal_tag").agg(F.count(F.lit(1)).alias("talks"))
    return (forms.where(F.size("variants") >= 2).join(talks, "normal_tag", "left")
            .select("normal_tag", "variants", F.col("rows").cast("bigint").alias("rows"), "talks"))


def duration_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talk lengths per tag from the parsed duration text of each talk's chosen details row."""
    src = Sources(spark, source_dir)
    postings = tg.tag_members(src.table("tags", ["id", "tag"]), src.table("talks", ["id"])).where(
        F.col("tag").isNotNull())
    secs = cat.chosen_details(src.table("details", ["id", "description", "duration", "publishedAt"])).select(
        "id", parse_duration_seconds(F.col("duration")).alias("seconds"))
    return postings.join(secs, "id", "left").groupBy("tag").agg(
        F.count(F.lit(1)).alias("talks"), F.count("seconds").alias("timed"),
        F.avg("seconds").alias("mean_seconds"), F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"))


def tag_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many talks each pair of tags shares, and the pair's Jaccard index.

    Talks are first grouped by their exact tag set, so a pair expansion runs
    once per distinct set (weighted by how many talks carry it) rather than
    once per talk; the hot tag no longer multiplies the work.
    """
    tags, talks, _ = _inputs(spark, source_dir)
    postings = tg.tag_members(tags, talks).where(F.col("tag").isNotNull())
    sets = postings.groupBy("id").agg(F.sort_array(F.collect_set("tag")).alias("tag_set"))
    weighted = sets.groupBy("tag_set").agg(F.count(F.lit(1)).alias("talks"))
    per_tag = postings.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    a = weighted.select("talks", F.posexplode("tag_set").alias("i", "tag_a"), "tag_set")
    pairs = a.select("talks", "tag_a", F.explode(F.slice("tag_set", F.col("i") + 2, F.size("tag_set"))).alias("tag_b"))
    shared = pairs.groupBy("tag_a", "tag_b").agg(F.sum("talks").alias("shared"))
    na = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("na"))
    nb = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("nb"))
    out = shared.join(na, "tag_a").join(nb, "tag_b")
    return out.select("tag_a", "tag_b", F.col("shared").cast("bigint").alias("shared"),
                      (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"))


TAG_COOCCURRENCE_SQL = """
WITH m AS (SELECT DISTINCT tag, id FROM tags
           WHERE tag IS NOT NULL AND id IN (SELECT id FROM talks WHERE id IS NOT NULL)),
n AS (SELECT tag, count(*) AS n FROM m GROUP BY tag),
s AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared FROM m a JOIN m b ON a.id = b.id AND a.tag < b.tag
      GROUP BY a.tag, b.tag)
SELECT s.tag_a, s.tag_b, s.shared, s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON s.tag_a = na.tag JOIN n nb ON s.tag_b = nb.tag
"""


def approx_view_quantiles_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile view counts of each tag's talks.

    ``percentile_approx`` keeps a bounded-size sketch per tag and merges
    partial sketches across tasks; accuracy 10000 bounds the rank error by
    counted/10000, well inside the one-percent tolerance.
    """
    tags, talks, related = _inputs(spark, source_dir)
    views = cat.talk_view_counts(related).select("id", "viewedCount")
    counted = (tg.tag_members(tags, talks).where(F.col("tag").isNotNull())
               .join(views, "id", "inner").where(F.col("viewedCount").isNotNull()))
    return counted.groupBy("tag").agg(
        F.count(F.lit(1)).alias("counted"),
        F.percentile_approx("viewedCount", 0.5, 10000).alias("p50"),
        F.percentile_approx("viewedCount", 0.9, 10000).alias("p90"))


TAG_SPELLING_VARIANTS_SQL = r"""
WITH t AS (SELECT id, tag, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS normal_tag FROM tags WHERE tag IS NOT NULL)
SELECT normal_tag, list_sort(list(DISTINCT tag)) AS variants, count(*) AS rows, count(DISTINCT id) AS talks
FROM t GROUP BY normal_tag HAVING count(DISTINCT tag) >= 2
"""

DURATION_BY_TAG_SQL = r"""
WITH d AS (SELECT id, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY description NULLS LAST, duration NULLS LAST,
                                 publishedAt NULLS LAST) AS rn FROM details) WHERE rn = 1),
s AS (SELECT id, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS t FROM d),
secs AS (SELECT id, CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT)
                         WHEN regexp_full_match(t, '[0-9]{1,2}:[0-9]{2}')
                         THEN CAST(split_part(t, ':', 1) AS BIGINT) * 60 + CAST(split_part(t, ':', 2) AS BIGINT)
                    END AS seconds FROM s),
m AS (SELECT DISTINCT tag, id FROM tags
      WHERE tag IS NOT NULL AND id IN (SELECT id FROM talks WHERE id IS NOT NULL))
SELECT m.tag, count(*) AS talks, count(secs.seconds) AS timed, avg(secs.seconds) AS mean_seconds,
       min(secs.seconds) AS min_seconds, max(secs.seconds) AS max_seconds
FROM m LEFT JOIN secs ON m.id = secs.id GROUP BY m.tag
"""
