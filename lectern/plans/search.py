"""Search jobs over the text of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import catalog as cat
from lectern.operators import requests as rq_ops
from lectern.operators import search as se
from lectern.sources.tables import Sources


def talk_texts(src: Sources) -> DataFrame:
    """``id, text``: title, speakers, description and distinct tags of every catalogue talk."""
    talks = cat.chosen_talks(src.talks).where(F.col("id").isNotNull()).select("id", "title", "speakers")
    tags = src.table("tags", ["id", "tag"]).groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    described = cat.chosen_details(src.table("details", ["id", *cat.DETAIL_ORDER])).select("id", "description")
    return talks.join(described, "id", "left").join(tags, "id", "left").select(
        "id", F.concat_ws(" ", "title", "speakers", "description", "tags").alias("text"))


def search_talk_text(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Logged tag searches answered as free text: the best matching talks of each distinct search."""
    src = Sources(spark, source_dir)
    searches = rq_ops.fields(src.api_requests, "get_talks_by_tag", ["tag"]).where(F.col("status") == 200)
    queries = searches.select(F.col("tag").alias("query")).distinct().checkpoint()
    words = queries.select(F.explode(se.words_of(F.col("query"))).alias("word")).distinct()
    found = se.search(queries, se.word_index(talk_texts(src), only=words), top)
    return found.withColumnRenamed("id", "talk_id")
