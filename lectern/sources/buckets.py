"""Keyed collections stored as bucketed tables, for lookups that come again and again.

The rows of a bucketed table lie in files by a hash of their key, as a shuffle
would arrange them. A join on the key then moves only the other side, however
large the collection is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import shuffle_partitions


def write_buckets(df: DataFrame, table: str, path: str, key: str = "_id", buckets: int | None = None) -> None:
    """Store the rows of ``df`` that have a ``key`` as the new table ``table`` with its files at ``path``.

    Choose ``buckets`` so that one holds a few hundred megabytes; the default is the number of
    shuffle partitions. Joins read one bucket in one task.
    """
    buckets = buckets or shuffle_partitions(df.sparkSession)
    # The same hash as the buckets', so that each task writes one file.
    (df.where(F.col(key).isNotNull()).repartition(buckets, key)
     .write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))


def look_up(spark: SparkSession, table: str, keys: DataFrame, key: str = "_id") -> DataFrame:
    """The rows of ``table`` with one of the distinct ``keys`` (columns ``key`` and any others, which
    are kept). Fan results out to repeated requests afterwards, so that hot keys stay cheap."""
    return keys.join(spark.table(table), key)
