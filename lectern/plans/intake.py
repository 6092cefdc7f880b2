"""Loading CSV exports of which some records may be damaged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources import store
from lectern.sources.records import csv_records, header_of, parsed


def load_export(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Store the whole records of the export at ``path`` as a table, and the broken ones unchanged as rejects.

    The table lies at ``target`` and has the header's columns, all text; the
    rejects lie at ``<target>_rejects`` with the file and the number of each
    record. A record is broken if its number of fields differs from the
    header's. ``path`` is a file or a folder of files with equal headers.
    Returns ``fields, rejected``, one row per record, as stored.
    """
    header = header_of(spark, path)
    records = csv_records(spark, path).where(F.col("number") > 1)
    records = records.withColumn("fields", parsed(F.col("record"), len(header))).checkpoint()
    whole = records.where(F.col("fields").isNotNull())
    store.publish(whole.select(*[F.col("fields")[i].alias(name) for i, name in enumerate(header)]), target)
    store.publish(records.where(F.col("fields").isNull()).select("file", "number", "record"), f"{target}_rejects")
    loaded = store.read_published(spark, target).select(
        F.array(*[F.col(f"`{name}`") for name in header]).alias("fields"), F.lit(None).cast("string").alias("rejected"))
    rejects = store.read_published(spark, f"{target}_rejects").select(
        F.lit(None).cast("array<string>").alias("fields"), F.col("record").alias("rejected"))
    return loaded.unionByName(rejects)


def load_exports(spark: SparkSession, exports: dict[str, str], target: str) -> DataFrame:
    """``source, fields, rejected``: every record of the ``exports`` (paths by source name), stored below ``target``."""
    return reduce(DataFrame.unionByName, [
        load_export(spark, path, f"{target}/{name}").select(F.lit(name).alias("source"), "fields", "rejected")
        for name, path in exports.items()])
