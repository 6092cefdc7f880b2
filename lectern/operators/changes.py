"""What a delivery of source rows can change, and rebuilding only that.

A talk's document depends on the rows with its own id and, through the slugs of
its recommendations, on the talks that own those slugs. So a delivery can change
the documents of the ids it names, and those that recommend a slug which one of
these ids has or had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators import catalog as cat
from lectern.operators import tags as tg
from lectern.schemas import CATALOG_COLUMNS


def touched_ids(delivery: dict[str, DataFrame]) -> DataFrame:
    """The distinct non-null ids that the rows of a delivery name."""
    ids = reduce(DataFrame.union, [rows.select("id") for rows in delivery.values()])
    return ids.where(F.col("id").isNotNull()).distinct()


def _of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, "id", "left_semi")


def affected_documents(sources: dict[str, DataFrame], delivery: dict[str, DataFrame]) -> DataFrame:
    """Ids of all documents that ``delivery`` can change, given all ``sources`` with it."""
    ids = touched_ids(delivery)
    slugs = _of(sources["talks"], ids).select("slug").union(
        delivery["talks"].where(F.col("id").isNull()).select("slug")).distinct()
    recommending = sources["related_videos"].join(slugs, "slug", "left_semi").select("id")
    return ids.union(recommending.where(F.col("id").isNotNull())).distinct()


def rebuilt_documents(sources: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """The catalogue documents of the talks in ``ids``, from the rows they depend on."""
    edges = _of(sources["related_videos"], ids)
    slugs = edges.select("slug").distinct()
    owners = sources["talks"].join(slugs, "slug", "left_semi").select("id", *cat.TALK_ORDER).checkpoint()
    needed = ids.union(owners.where(F.col("id").isNotNull()).select("id")).distinct().checkpoint()
    talks = _of(sources["talks"], needed).select(*owners.columns).unionByName(owners.where(F.col("id").isNull()))
    enriched = cat.enriched_talks(talks, *[_of(sources[name], needed) for name in ["details", "images", "tags", "related_videos"]]
                                  ).checkpoint()
    nested = cat.nested_recommendations(enriched, edges)
    return (_of(enriched, ids).join(nested, "id", "left").withColumnRenamed("id", "_id").select(*CATALOG_COLUMNS))


def changed_documents(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The rows of ``rebuilt`` that are new to ``stored`` or differ from it in any field, with
    ``change``: ``inserted`` or ``updated``."""
    fields = [c for c in CATALOG_COLUMNS if c != "_id"]
    old = stored.join(rebuilt.select("_id"), "_id", "left_semi").select("_id", F.struct(*fields).alias("_old"))
    both = rebuilt.join(old, "_id", "left").where(~F.struct(*fields).eqNullSafe(F.col("_old")))
    return both.withColumn("change", F.when(F.col("_old").isNull(), "inserted").otherwise("updated")).drop("_old")


def moved_totals(totals: DataFrame, before: dict[str, DataFrame], sources: dict[str, DataFrame],
                 delivery: dict[str, DataFrame]) -> DataFrame:
    """Tag totals (see :func:`lectern.operators.tags.tag_totals`) after ``delivery``, from those before it.

    Only talks that the delivery names are counted, once as they were and once
    as they are; the difference per tag is added to ``totals``.
    """
    ids = touched_ids(delivery).checkpoint()

    def counted(tables: dict[str, DataFrame], sign: int) -> DataFrame:
        found = tg.tag_totals(*[_of(tables[name], ids) for name in ["tags", "talks", "related_videos"]])
        return found.select("tag", (sign * F.col("talk_count")).alias("talk_count"), (sign * F.col("total_views")).alias("total_views"))

    parts = [totals.select("tag", "talk_count", "total_views"), counted(before, -1), counted(sources, 1),
             # Rows without an id add their tag, but no talk.
             delivery["tags"].where(F.col("id").isNull()).select("tag", F.lit(0).alias("talk_count"), F.lit(0).alias("total_views"))]
    return reduce(DataFrame.unionByName, parts).groupBy("tag").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["talk_count", "total_views"]])
