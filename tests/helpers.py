"""Writing small hand-made source folders for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lectern.sources.tables import SOURCE_COLUMNS


def write_sources(spark: SparkSession, folder: str, tables: dict[str, list[tuple]],
                  requests: list[tuple] | None = None) -> str:
    """Write each table (rows in :data:`SOURCE_COLUMNS` order; missing trailing columns are
    null) as ``<folder>/<name>.parquet``; every catalogue source is written, empty if absent."""
    for name, cols in SOURCE_COLUMNS.items():
        rows = [tuple(r) + (None,) * (len(cols) - len(r)) for r in tables.get(name, [])]
        schema = ", ".join(f"`{c}` string" for c in cols)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    if requests is not None:
        spark.createDataFrame(
            requests, "request_id bigint, endpoint string, received_at timestamp, body string"
        ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/api_requests.parquet")
    return folder
