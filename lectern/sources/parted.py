"""Append-only collections split into parts by key, for jobs that add a little at a time.

A job that must know whether a key is stored already would otherwise read the
whole collection for every small batch. Here each row lies in the part that its
key names, ``<root>/batch=<name>/part=<number>``, so a batch reads only the
parts that can hold its own keys. That helps batches with fewer scattered keys
than the store has parts, and any batch of neighbouring numbers; a larger batch
of scattered keys still reads most parts, unless the store is given more.

Appending a batch again replaces it, so a repeated attempt adds nothing.
Batches leave small files behind; to merge them, append the rows of the store
as one batch to a new store and continue there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a store. Fixed for its lifetime, as it decides where a key lies.
PARTS = 64


def scattered(key: str, parts: int = PARTS) -> Column:
    """The part of a key by its hash: even parts, whatever the keys look like."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def in_runs(key: str, run: int = 65_536, parts: int = PARTS) -> Column:
    """The part of a rising number: ``run`` neighbours share one, so that a batch of
    neighbouring numbers touches few parts."""
    return F.pmod(F.floor(F.col(key) / run), F.lit(parts)).cast("int")


class PartedStore:
    """Rows of ``schema`` below ``root``, split by ``part``, an expression over the column ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, part: Column):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.part = part

    def append(self, rows: DataFrame, batch: str) -> None:
        """Store ``rows`` as ``batch``, replacing an earlier attempt at it."""
        placed = rows.withColumn("part", self.part)
        # Rebalancing gathers small parts in one task and spreads a large one over several.
        (placed.hint("rebalance", "part").sortWithinPartitions("part", self.key)
         .write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/batch={batch}"))

    def _stored(self, besides: str | None) -> DataFrame | None:
        try:
            df = self.spark.read.schema(f"{self.schema}, batch string, part int").parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing stored yet
        return df if besides is None else df.where(F.col("batch") != besides)

    def rows(self, besides: str | None = None) -> DataFrame:
        """All rows, without the batch ``besides``."""
        df = self._stored(besides)
        return self.spark.createDataFrame([], self.schema) if df is None else df.drop("batch", "part")

    def near(self, keys: DataFrame, besides: str | None = None) -> DataFrame:
        """The rows of all parts that may hold one of ``keys``, which has the column ``key``.
        The driver learns only the numbers of those parts."""
        df = self._stored(besides)
        if df is None:
            return self.rows(besides)
        found = keys.select(self.part.alias("part")).distinct().collect()
        return df.where(F.col("part").isin([row.part for row in found])).drop("batch", "part")
