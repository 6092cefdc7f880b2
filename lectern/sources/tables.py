"""Raw catalogue sources, read by column name with every catalogue column as text.

The exports were CSV files, so every catalogue column is text; ids are decimal
strings that sort as text. Readers select columns by name (never by position)
so that extra or reordered columns in an export do not shift values, and they
accept ``interalId`` as a spelling of ``internalId``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column lists of the raw exports, in export order.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "talks": ["id", "slug", "speakers", "title", "url"],
    "details": ["id", "slug", "internalId", "description", "duration",
                "socialDescription", "presenterDisplayName", "publishedAt"],
    "images": ["id", "slug", "url"],
    "tags": ["id", "slug", "internalId", "tag"],
    "related_videos": ["id", "internalId", "related_id", "slug", "title", "duration",
                       "viewedCount", "presenterDisplayName"],
    "accounts": ["_id", "username", "password"],
    "notes": ["_id", "id_video", "testo"],
}

#: The five sources the catalogue is built from.
CATALOG_SOURCES = ["talks", "details", "images", "tags", "related_videos"]

#: Accepted alternative spellings of a column name.
COLUMN_ALIASES = {"internalId": ["interalId"]}

REQUEST_COLUMNS = ["request_id", "endpoint", "received_at", "body"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _pick(df: DataFrame, name: str) -> Column:
    present = set(df.columns)
    for candidate in [name, *COLUMN_ALIASES.get(name, [])]:
        if candidate in present:
            return F.col(f"`{candidate}`").cast("string").alias(name)
    raise ValueError(f"column {name!r} is missing; found {sorted(present)}")


def select_text_columns(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Select ``columns`` of source ``name`` by header name, all as text."""
    wanted = columns or SOURCE_COLUMNS[name]
    return df.select(*[_pick(df, c) for c in wanted])


def read_source(spark: SparkSession, source_dir: str, name: str,
                columns: list[str] | None = None) -> DataFrame:
    """Read one catalogue source stored as Parquet, selecting ``columns`` by name.

    Only the selected columns reach the Parquet scan (``ReadSchema``), so a
    two-column report never reads the long description text.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    return select_text_columns(df, name, columns)


def read_requests(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The request log: ``request_id BIGINT, endpoint, received_at TIMESTAMP, body``."""
    df = spark.read.parquet(table_path(source_dir, "api_requests"))
    return df.select(*(columns or REQUEST_COLUMNS))


class Sources:
    """Lazy access to the raw tables of one source folder, each read at most once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[tuple, DataFrame] = {}

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        key = (name, tuple(columns or ()))
        if key not in self._cache:
            if name == "api_requests":
                self._cache[key] = read_requests(self.spark, self.source_dir, columns)
            else:
                self._cache[key] = read_source(self.spark, self.source_dir, name, columns)
        return self._cache[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_COLUMNS or name == "api_requests":
            return self.table(name)
        raise AttributeError(name)
