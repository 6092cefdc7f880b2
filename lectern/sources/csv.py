"""Headered CSV exports of the catalogue sources.

Values are quoted with double quotes and a quote inside a value is doubled.
``multiLine`` keeps values that span lines whole. Every column is read as
text, and columns are selected by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.sources.tables import select_text_columns


def read_csv(spark: SparkSession, path: str, name: str | None = None, columns: list[str] | None = None,
             escape: str = '"', multi_line: bool = True) -> DataFrame:
    """Read a headered CSV export; with ``name`` (a source name) select its columns by header."""
    df = (spark.read.option("header", "true").option("quote", '"').option("escape", escape)
          .option("multiLine", str(multi_line).lower()).option("inferSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("mode", "PERMISSIVE").csv(path))
    return select_text_columns(df, name, columns) if (name or columns) else df


#: Records of one written file at most: one task reads a whole file, as its values may span lines.
FILE_RECORDS = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV export with doubled-quote escaping and empty strings quoted,
    so that an empty value and a null stay distinguishable. Surrounding spaces are kept
    (Spark's CSV writer trims them unless told otherwise). The export is a folder of files
    with equal headers, none of which grows with the table."""
    (df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("nullValue", "")
     .option("maxRecordsPerFile", str(FILE_RECORDS)).csv(path))
