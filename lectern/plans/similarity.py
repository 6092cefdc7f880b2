"""Similarity jobs over talks' tag sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import similarity as sim
from lectern.operators import tags as tg
from lectern.sources.tables import Sources


def _sets(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    postings = tg.tag_members(src.table("tags", ["id", "tag"]), src.table("talks", ["id"])).where(
        F.col("tag").isNotNull())
    return sim.tag_sets(postings)


def similar_talks_by_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each tagged talk, the five most similar talks by Jaccard of tag sets (ties by id)."""
    return sim.top_similar(_sets(spark, source_dir), k=5)


SIMILAR_TALKS_BY_TAGS_SQL = """
WITH m AS (SELECT DISTINCT tag, id FROM tags
           WHERE tag IS NOT NULL AND id IN (SELECT id FROM talks WHERE id IS NOT NULL)),
n AS (SELECT id, count(*) AS n FROM m GROUP BY id),
s AS (SELECT a.id AS id, b.id AS other_id, count(*) AS shared FROM m a JOIN m b ON a.tag = b.tag AND a.id <> b.id
      GROUP BY a.id, b.id),
j AS (SELECT s.id, s.other_id, s.shared / (na.n + nb.n - s.shared) AS jaccard
      FROM s JOIN n na ON s.id = na.id JOIN n nb ON s.other_id = nb.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, other_id) AS rank FROM j)
SELECT id, CAST(rank AS INTEGER) AS rank, other_id, jaccard FROM r WHERE rank <= 5
"""


def near_duplicate_talks_by_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of talks (sets of at least three tags) with nearly identical tag sets."""
    sets = _sets(spark, source_dir).where(F.col("n") >= 3)
    return sim.near_duplicate_pairs(sets)
