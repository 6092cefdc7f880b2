"""Daily deliveries applied to what is stored: the catalogue and the tag ranking.

Both jobs keep the delivered rows (see :class:`lectern.sources.deliveries.Deliveries`)
and rebuild only what a delivery can change. A delivery has a name; applying it
again under the same name changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import catalog as cat
from lectern.operators import changes as ch
from lectern.operators import tags as tg
from lectern.sources import store
from lectern.sources.deliveries import Deliveries
from lectern.sources.tables import CATALOG_SOURCES

RANKING_SOURCES = ["talks", "tags", "related_videos"]


def start_catalog(spark: SparkSession, tables: dict[str, DataFrame], target: str, delivery: str = "first") -> None:
    """Build and store the catalogue of the first delivery below ``target``."""
    kept = Deliveries(spark, f"{target}/sources")
    kept.add(delivery, tables)
    catalog = cat.build_catalog(*[kept.table(name) for name in CATALOG_SOURCES])
    store.publish(catalog, f"{target}/catalog", key="_id", placed=True)


def refresh_catalog(spark: SparkSession, tables: dict[str, DataFrame], target: str, delivery: str) -> DataFrame:
    """Bring the catalogue below ``target`` up to date with the rows in ``tables``; return
    ``_id, change`` of every document that was ``inserted`` or ``updated``.

    Changed documents are written as one run, which readers see from its commit
    on and not before. If the job stops earlier, running it again completes it.
    """
    kept = Deliveries(spark, f"{target}/sources")
    kept.add(delivery, tables)
    sources = {name: kept.table(name) for name in CATALOG_SOURCES}
    new = {name: kept.table(name, only=delivery) for name in CATALOG_SOURCES}
    ids = ch.affected_documents(sources, new).checkpoint()
    changed = ch.changed_documents(store.read_published(spark, f"{target}/catalog"), ch.rebuilt_documents(sources, ids)).checkpoint()
    if not changed.isEmpty():
        store.publish(changed.drop("change"), f"{target}/catalog", key="_id", changes=True)
    return changed.select("_id", "change")


def _store_ranking(totals: DataFrame, target: str, delivery: str) -> DataFrame:
    ranking = tg.ranked_tags(totals).select(F.col("position").alias("rank"), "tag", "talk_count", "total_views",
                                            F.lit(delivery).alias("delivery"))
    store.publish(ranking, target)
    return store.read_published(totals.sparkSession, target)


def rank_delivery(spark: SparkSession, tables: dict[str, DataFrame], target: str, delivery: str) -> DataFrame:
    """Bring the tag ranking below ``target`` up to date with the rows in ``tables``; return
    ``tag, rank, talks, total_views, rank_before`` of every tag that is new or moved in any of them.

    The first delivery creates the ranking. The stored ranking names the
    delivery it was last brought up to date with; that one changes nothing again.
    """
    kept, place = Deliveries(spark, f"{target}/sources"), f"{target}/ranking"
    kept.add(delivery, tables)
    sources = {name: kept.table(name) for name in RANKING_SOURCES}
    before = {name: kept.table(name, without=delivery) for name in RANKING_SOURCES}
    if before["tags"].isEmpty() and before["talks"].isEmpty() and before["related_videos"].isEmpty():
        old = spark.createDataFrame([], "rank int, tag string, talk_count bigint, total_views bigint")
        now = _store_ranking(tg.tag_totals(sources["tags"], sources["talks"], sources["related_videos"]), place, delivery)
    else:
        old = store.read_published(spark, place)
        if old.where(F.col("delivery") == delivery).isEmpty():
            new = {name: kept.table(name, only=delivery) for name in RANKING_SOURCES}
            now = _store_ranking(ch.moved_totals(old, before, sources, new), place, delivery)
        else:
            now = old
    was = old.select(F.col("tag").alias("_tag"), F.col("rank").alias("rank_before"),
                     F.struct("rank", "talk_count", "total_views").alias("_was"))
    both = now.join(was, F.col("tag").eqNullSafe(F.col("_tag")), "left")
    return both.where(~F.struct("rank", "talk_count", "total_views").eqNullSafe(F.col("_was"))).select(
        "tag", "rank", F.col("talk_count").alias("talks"), "total_views", "rank_before")
