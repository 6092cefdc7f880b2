"""Keyed pseudonyms: stable names for values that only the holder of a key can compute."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


def pseudonym_key(spark: SparkSession, path: str) -> DataFrame:
    """The key stored at ``path``, made at random on first use.

    ``path`` belongs where readers of the pseudonyms have no access: with the
    key, anybody can test which pseudonym an address has.
    """
    key = secrets.token_bytes(_BLOCK)
    inner, outer = bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)
    # An existing key is left as it is.
    spark.createDataFrame([(inner, outer)], "inner binary, outer binary").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def pseudonym(value: Column, key: DataFrame) -> Column:
    """HMAC-SHA-256 of a text under ``key`` in hex; null for null.

    The key enters as a subquery, so that no plan or event log shows it.
    """
    def digest(pad: str, message: Column) -> Column:
        return F.sha2(F.concat(key.select(pad).scalar(), message), 256)

    return digest("outer", F.unhex(digest("inner", value.cast("binary"))))
