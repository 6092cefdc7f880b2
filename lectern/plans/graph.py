"""Watch-next graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import catalog as cat
from lectern.operators import graph as gr
from lectern.operators import tags as tg
from lectern.operators.joins import lookup_join
from lectern.sources.tables import Sources


def _pairs(src: Sources) -> DataFrame:
    return cat.resolved_edge_pairs(src.table("talks", ["id", "slug"]),
                                   src.table("related_videos", ["id", "related_id", "slug"]))


def _graph(src: Sources, self_loops: bool = True):
    nodes = tg.talk_ids(src.table("talks", ["id"]))
    return nodes, gr.graph_edges(_pairs(src), nodes, self_loops)


def recommendation_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per talk: distinct talks it recommends, distinct talks recommending it, and self-recommendation."""
    src = Sources(spark, source_dir)
    e = _pairs(src).distinct()
    out_d = e.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.max((F.col("src") == F.col("dst")).cast("int")).alias("_self"))
    in_d = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    nodes = tg.talk_ids(src.table("talks", ["id"]))
    return nodes.join(out_d, "id", "left").join(in_d, "id", "left").select(
        "id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce(F.col("_self") == 1, F.lit(False)).alias("self_loop"))


def reciprocal_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of distinct talks that recommend each other, as ``id_a < id_b``."""
    e = _pairs(Sources(spark, source_dir)).where(F.col("src") != F.col("dst")).distinct()
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = e.join(back, ["src", "dst"], "left_semi").where(F.col("src") < F.col("dst"))
    return both.select(F.col("src").alias("id_a"), F.col("dst").alias("id_b"))


def two_hop_watch_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Talks two recommendation steps away that a talk does not already recommend, with the
    number of distinct middle talks (see :func:`lectern.operators.graph.two_hop_paths`)."""
    return gr.two_hop_paths(_pairs(Sources(spark, source_dir)))


TWO_HOP_WATCH_NEXT_SQL = """
WITH e AS (
  SELECT DISTINCT r.id AS src, o.target_id AS dst
  FROM (SELECT id, related_id, min(slug) AS slug FROM related_videos GROUP BY id, related_id) r
  JOIN (SELECT slug, min(id) AS target_id FROM talks GROUP BY slug) o ON r.slug = o.slug
  WHERE r.id IS NOT NULL AND o.target_id IS NOT NULL)
SELECT a.src AS id, b.dst AS candidate, count(DISTINCT a.dst) AS paths
FROM e a JOIN e b ON a.dst = b.src
WHERE b.dst <> a.src AND NOT EXISTS (SELECT 1 FROM e d WHERE d.src = a.src AND d.dst = b.dst)
GROUP BY a.src, b.dst
"""


def recommendation_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of talks in the undirected watch-next graph, with their sizes."""
    nodes, edges = _graph(Sources(spark, source_dir))
    comp = gr.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", "component", "size")


def recommendation_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every talk in the watch-next graph (self-loops removed, damping 0.85)."""
    nodes, edges = _graph(Sources(spark, source_dir), self_loops=False)
    return gr.pagerank(nodes, edges)


def hops_from_talk(spark: SparkSession, source_dir: str, start: str = "7") -> DataFrame:
    """Shortest watch-next distance from ``start`` to every reachable talk, with path counts."""
    _, edges = _graph(Sources(spark, source_dir))
    return gr.shortest_path_counts(edges, start).select("id", F.col("hops").cast("int"), "paths")


def recommendation_tag_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recommending talk: its resolved edges, their mean tag Jaccard, and edges sharing no tag."""
    src = Sources(spark, source_dir)
    e = _pairs(src)
    sets = (src.table("tags", ["id", "tag"]).where(F.col("tag").isNotNull()).groupBy("id")
            .agg(F.collect_set("tag").alias("_set")))
    a = e.join(sets.withColumnRenamed("id", "src").withColumnRenamed("_set", "_a"), "src", "left")
    b = lookup_join(a, sets.withColumnRenamed("id", "dst").withColumnRenamed("_set", "_b"), ["dst"], "left")
    empty = F.array().cast("array<string>")
    sa, sb = F.coalesce("_a", empty), F.coalesce("_b", empty)
    inter = F.size(F.array_intersect(sa, sb))
    union = F.size(F.array_union(sa, sb))
    j = b.select("src", F.when(union == 0, F.lit(0.0)).otherwise(inter / union).alias("_j"),
                 (inter == 0).alias("_none"))
    return j.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("edges"), F.avg("_j").alias("mean_jaccard"),
        F.count(F.when(F.col("_none"), 1)).alias("no_overlap"))


_RESOLVED_EDGES_SQL = """
WITH e AS (
  SELECT DISTINCT r.id AS src, o.target_id AS dst
  FROM (SELECT id, related_id, min(slug) AS slug FROM related_videos GROUP BY id, related_id) r
  JOIN (SELECT slug, min(id) AS target_id FROM talks GROUP BY slug) o ON r.slug = o.slug
  WHERE r.id IS NOT NULL AND o.target_id IS NOT NULL)
"""

RECOMMENDATION_DEGREES_SQL = _RESOLVED_EDGES_SQL + """,
i AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL),
o AS (SELECT src AS id, count(*) AS out_degree, bool_or(src = dst) AS self_loop FROM e GROUP BY src),
n AS (SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst)
SELECT i.id, coalesce(o.out_degree, 0) AS out_degree, coalesce(n.in_degree, 0) AS in_degree,
       coalesce(o.self_loop, false) AS self_loop
FROM i LEFT JOIN o ON i.id = o.id LEFT JOIN n ON i.id = n.id
"""

RECIPROCAL_RECOMMENDATIONS_SQL = _RESOLVED_EDGES_SQL + """
SELECT a.src AS id_a, a.dst AS id_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

RECOMMENDATION_TAG_OVERLAP_SQL = """
WITH e AS (
  SELECT r.id AS src, o.target_id AS dst
  FROM (SELECT id, related_id, min(slug) AS slug FROM related_videos GROUP BY id, related_id) r
  JOIN (SELECT slug, min(id) AS target_id FROM talks GROUP BY slug) o ON r.slug = o.slug
  WHERE r.id IS NOT NULL AND o.target_id IS NOT NULL),
s AS (SELECT id, list(DISTINCT tag) AS tset FROM tags WHERE tag IS NOT NULL GROUP BY id),
j AS (SELECT e.src, coalesce(a.tset, []) AS ta, coalesce(b.tset, []) AS tb
      FROM e LEFT JOIN s a ON e.src = a.id LEFT JOIN s b ON e.dst = b.id),
k AS (SELECT src, len(list_intersect(ta, tb)) AS inter, len(ta) + len(tb) - len(list_intersect(ta, tb)) AS uni FROM j)
SELECT src AS id, count(*) AS edges, avg(CASE WHEN uni = 0 THEN 0.0 ELSE inter / uni END) AS mean_jaccard,
       count(*) FILTER (WHERE inter = 0) AS no_overlap
FROM k GROUP BY src
"""
