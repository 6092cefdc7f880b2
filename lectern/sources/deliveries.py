"""Raw catalogue rows kept by the delivery they came with.

Each delivery has its own folder per source, which a repeated attempt replaces,
so a delivery is never counted twice however often it is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import SOURCE_COLUMNS


class Deliveries:
    """All rows of the catalogue sources delivered so far, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, delivery: str, tables: dict[str, DataFrame]) -> None:
        """Keep the rows of one delivery; sources it does not name deliver nothing."""
        for name, rows in tables.items():
            rows.select(*SOURCE_COLUMNS[name]).write.mode("overwrite").parquet(f"{self.root}/{name}/delivery={delivery}")

    def table(self, name: str, only: str | None = None, without: str | None = None) -> DataFrame:
        """Rows of a source: all, those of one delivery, or those of all others."""
        columns = SOURCE_COLUMNS[name]
        schema = ", ".join(f"`{c}` string" for c in [*columns, "delivery"])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        if only is not None:
            rows = rows.where(F.col("delivery") == only)
        if without is not None:
            rows = rows.where(F.col("delivery") != without)
        return rows.select(*columns)
