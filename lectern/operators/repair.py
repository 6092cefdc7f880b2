"""Repairing scraped recommendations: where they lead, and what the talk there is called today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.parsing import parse_count
from lectern.operators import catalog as cat
from lectern.operators.joins import lookup_join
from lectern.operators.tags import talk_ids


def reached_talks(related: DataFrame, talks: DataFrame) -> DataFrame:
    """``related`` with ``reached``: the talk a row leads to by its slug, failing that by its
    ``related_id``; null if it leads to none."""
    owners = cat.slug_owners(talks).select("slug", F.col("target_id").alias("_owner"))
    by_slug = lookup_join(related, owners, ["slug"], "left")
    # Only rows whose slug leads nowhere need the second join.
    lost = by_slug.withColumn("_id", F.when(F.col("_owner").isNull(), F.col("related_id")))
    known = talk_ids(talks).select(F.col("id").alias("_id"), F.lit(True).alias("_known"))
    return lookup_join(lost, known, ["_id"], "left").select(
        *related.columns, F.coalesce("_owner", F.when(F.col("_known"), F.col("_id"))).alias("reached"))


def repaired(reached: DataFrame, talks: DataFrame) -> DataFrame:
    """``id, related_id, slug, title, viewedCount``: one row per talk and talk it recommends, with
    the fields of the recommended talk and the largest count scraped for it anywhere."""
    whole = reached.where(F.col("reached").isNotNull())
    views = whole.groupBy("reached").agg(F.max(parse_count(F.col("viewedCount"))).alias("viewedCount"))
    current = cat.chosen_talks(talks).select(F.col("id").alias("reached"), "slug", "title").join(views, "reached")
    return lookup_join(whole.select("id", "reached").distinct(), current, ["reached"], "inner").select(
        "id", F.col("reached").alias("related_id"), "slug", "title", "viewedCount")
