"""Free-text search: an inverted index of words with ranked scoring (BM25).

The index holds what each word adds to a document's score, so a search only
adds up the entries of its words. Queries with the same words share one search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join

#: How fast repeated words stop to count, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of letters, marks and numbers of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def word_index(documents: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """``word, id, weight`` for documents ``id, text``: what a word adds to the score of a document.

    The weight grows with the word's occurrences in the document and falls with
    the number of documents that have it. ``only`` (``word``) limits the
    index to the words it lists, without changing their weights.
    """
    counted = documents.select("id", words_of(F.col("text")).alias("_words")).select(
        "id", F.size("_words").alias("_length"), "_words")
    corpus = counted.agg(F.count(F.lit(1)).alias("n"), F.avg(F.coalesce("_length", F.lit(0))).alias("mean")).first()
    entries = counted.select("id", "_length", F.explode("_words").alias("word"))
    if only is not None:
        entries = entries.join(only, "word", "left_semi")
    entries = entries.groupBy("word", "id", "_length").agg(F.count(F.lit(1)).alias("_f")).checkpoint()
    holders = entries.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    rarity = F.log1p((corpus["n"] - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("_length") / F.lit(corpus["mean"] or 1.0))
    return lookup_join(entries, holders, ["word"], "inner").select(
        "word", "id", (rarity * (SATURATION + 1) * F.col("_f") / (F.col("_f") + held_back)).alias("weight"))


def search(queries: DataFrame, index: DataFrame, top: int = 10) -> DataFrame:
    """``query, rank, id, score``: the ``top`` documents that share a word with each distinct ``query``,
    best first, ties by id. Scores are rounded to six decimals. Queries without a match have no rows."""
    asked = queries.select("query", F.array_sort(F.array_distinct(words_of(F.col("query")))).alias("_words")).distinct()
    asked = asked.select("query", F.to_json("_words").alias("_set"), "_words").checkpoint()
    sets = asked.select("_set", "_words").distinct().select("_set", F.explode("_words").alias("word"))
    scored = (lookup_join(index, sets, ["word"], "inner").groupBy("_set", "id")
              .agg(F.round(F.sum("weight"), 6).alias("score")))
    best = Window.partitionBy("_set").orderBy(F.col("score").desc(), "id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return asked.select("query", "_set").join(ranked, "_set").select("query", "rank", "id", "score")
