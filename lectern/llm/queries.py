"""Corpus jobs over the tables of one folder, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import audit, bpe, privacy
from lectern.llm import secrets as secret_scan
from lectern.llm.clusters import cluster_vectors
from lectern.llm.exact import exact_duplicates
from lectern.llm.features import held_out
from lectern.llm.html import extract_text
from lectern.llm.mixing import mix_sources
from lectern.llm.near import similar_documents
from lectern.llm.neighbours import nearest_neighbours
from lectern.llm.quality import learn_quality, quality
from lectern.llm.spans import count_of, of_rank_below, written
from lectern.llm.tokens import count_tokens
from lectern.llm.toxicity import learn_toxicity, toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the newest document with the same text, which is the one to keep."""
    return exact_duplicates(_table(spark, source_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document."""
    return mix_sources(_table(spark, source_dir, "documents"), SOURCE_WEIGHTS).withColumnRenamed("id", "doc_id")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of nearly equal documents (nine tenths of their three-word shingles) of each document."""
    found = similar_documents(_table(spark, source_dir, "documents"), similarity=0.9, width=3)
    return found.withColumnRenamed("id", "doc_id")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    model = learn_toxicity(docs, _table(spark, source_dir, "labels").where(~held_out("doc_id")))
    return toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document (0 junk, 1 sound but toxic, 2 sound) and whether to keep it.

    A document is kept if it is more likely sound than junk. Ratings are
    learned from four fifths of the labelled documents.
    """
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(~held_out("doc_id"))
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = learn_quality(docs, labels.select("doc_id", grade.alias("grade")))
    return quality(docs, model, grade=1).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "expected_grade", "tail",
        (F.col("tail") >= 0.5).alias("kept"))


def token_ids_path() -> str:
    """The rank file of the multilingual vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of every document's token ids and of the text they decode to."""
    ranks = bpe.read_ranks(ranks_path or token_ids_path())
    tokens = bpe.encode(_table(spark, source_dir, "documents"), ranks)
    texts = bpe.decode(tokens.select(F.struct("id", "n_tokens", F.sha2("ids", 256).alias("sha")).alias("of"), "ids"),
                       ranks, id_col="of")
    return texts.select(F.col("id.id").alias("doc_id"), "id.n_tokens", F.col("id.sha").alias("ids_sha256"),
                        F.sha2("data", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, source_dir, "pages")
    texts = extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), id_col="page")
    return texts.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest vectors to every twentieth one."""
    vectors = _table(spark, source_dir, "embeddings")
    found = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
    return found.withColumnRenamed("id", "vec_id")


def _report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of the pattern ``kinds`` and all spans as text, with a checksum of the pattern spans."""
    def checksum(spans: Column) -> Column:
        return F.sha2(written(of_rank_below(spans, len(kinds))), 256)

    return found.select(F.col("id").alias("doc_id"), *[count_of(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
                        checksum(F.col("spans")).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return _report(privacy.personal_data(_table(spark, source_dir, "documents")), list(privacy.PATTERNS))


def secrets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return _report(secret_scan.secrets(_table(spark, source_dir, "documents")), secret_scan.KINDS[:3])


#: Documents with more tokens than this do not fit a model's context.
MOST_TOKENS = 512


def token_lengths(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context of a small model."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as tokenizer:
        sizes = count_tokens(_table(spark, source_dir, "documents"), tokenizer.read())
    return sizes.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five common filters remove from each language, in every order they could run in.

    A document fails A with fewer than 200 words, B if under half of its words
    are distinct, C if over 3% of it are capital letters, D if it holds markup
    characters, and E if a document with a smaller id has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "lang", "text", F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    filters = {"A": F.col("words") < 200, "B": 100 * F.col("distinct") < 50 * F.col("words"),
               "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}
    lost = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    counts = audit.failure_counts(docs, filters, copies="E", labels=_table(spark, source_dir, "labels"), lost=lost)
    return audit.order_effects(counts, [*filters, "E"], list(lost))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, starting from vectors picked by a digest of their ids."""
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(_table(spark, source_dir, "embeddings"), first).withColumnRenamed("id", "vec_id")
