"""The records of CSV exports as they were written, whole or broken.

A quoted value may span lines, so a line starts a record only where all quotes
before it in its file are closed. Large files are read in blocks by many
tasks in blocks of a bounded number of lines: each block counts its quotes, and
running totals over the blocks tell every block whether it begins inside a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: One field with the comma before it. A doubled quote closes a quoted stretch and opens the next.
FIELD = r',((?:[^",]++|"[^"]*+")*+)'

#: Lines of a block at most. A task holds whole blocks in memory.
BLOCK_LINES = 8_192


def header_of(spark: SparkSession, path: str) -> list[str]:
    return spark.read.option("header", "true").option("escape", '"').csv(path).columns


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, number, record``: the exact text of each record, numbered from 1 (the header) in its file.

    Records end in a line feed, which is not part of them. A quote that is
    never closed joins what follows, up to the next quote, into one record.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), text,
        (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"))
    # Lines are numbered in the order of the file only within a part that one task reads.
    lines = lines.withColumn("block", F.struct("start", F.floor(F.col("line") / BLOCK_LINES).alias("run"))).drop("start")
    in_block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("odd", before % 2)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.sum("odd").alias("odd_lines"), F.count(F.lit(1)).alias("lines"))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("inside") == 1, F.col("odd_lines")).otherwise(F.col("lines") - F.col("odd_lines"))
    blocks = blocks.withColumn("starts", starts).select(
        "file", "block", "inside", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.sum(F.when(F.col("odd") == F.col("inside"), 1).otherwise(0)).over(in_block)
    numbered = lines.join(blocks, ["file", "block"]).select("file", number.alias("number"), "block", "line", "value")
    return numbered.groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("lines")).select(
        "file", "number", F.array_join(F.col("lines.value"), "\n").alias("record"))


def _value(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def parsed(record: Column, width: int) -> Column:
    """The values of a record, empty ones null; null if it does not have ``width`` fields or leaves a quote open."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    closed = (F.length(record) - F.length(F.replace(record, F.lit('"'), F.lit("")))) % 2 == 0
    return F.when(closed & (F.size(fields) == width), F.transform(fields, _value))
