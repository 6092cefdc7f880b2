"""Stored collections that readers never see half-written.

Each run writes a complete copy into its own folder ``<target>/runs/<run_id>``
and only then appends a one-line commit record to ``<target>/_commits``.
Readers open the newest committed run, so a failed or running job is never
visible, and a rerun after a failure simply writes a new run. Keyed
collections drop null keys (a keyed store takes none) and are hash-partitioned
and sorted by key, so point lookups skip most row groups by their min/max
statistics.

A run may also hold only the changed rows of a keyed collection. Readers then
see the newest complete run with all later changes applied, so an update costs
as much as it changes; the next complete run takes the changes up.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: How JSON Lines are written. Catalogue documents repeat each other's fields, so they shrink to a
#: fraction; one task reads a whole compressed file, so none grows with the collection.
JSON_LINES = {"compression": "gzip", "maxRecordsPerFile": "50000"}

_COMMIT = "run_id string, format string, key string, changes boolean"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, target: str, key: str | None = None, fmt: str = "parquet",
            run_id: str | None = None, changes: bool = False, placed: bool = False, **options: str) -> str:
    """Write ``df`` as a new committed run of the collection at ``target``; return the run id.

    With ``changes``, ``df`` holds only new and changed rows, which replace
    those with the same ``key``. With ``placed``, the rows of a key lie
    together already, as after a join on it or if there is one row per key, and
    are not shuffled again.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    out = df
    if key is not None:
        out = df.where(F.col(key).isNotNull())
        out = (out if placed else out.repartition(F.col(key))).sortWithinPartitions(key)
    out.write.format(fmt).options(**options).mode("overwrite").save(f"{target}/runs/{run_id}")
    commit = spark.createDataFrame([(run_id, fmt, key, changes)], _COMMIT)
    commit.coalesce(1).write.mode("append").json(f"{target}/_commits")
    return run_id


def is_published(spark: SparkSession, target: str) -> bool:
    """Whether the collection at ``target`` has a complete run."""
    try:
        return bool(committed_runs(spark, target))
    except FileNotFoundError:
        return False


def committed_runs(spark: SparkSession, target: str) -> list[Row]:
    """The newest complete run and the later changes to it, oldest first (one small row each)."""
    try:
        commits = spark.read.schema(_COMMIT).json(f"{target}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no committed run at {target}") from error
    complete = commits.where(~F.coalesce("changes", F.lit(False))).agg(F.max("run_id")).first()[0]
    if complete is None:
        raise FileNotFoundError(f"no committed run at {target}")
    return commits.where(F.col("run_id") >= complete).orderBy("run_id").collect()


def read_published(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The current rows of a collection, optionally through a declared (partial) schema."""
    current = None
    for run in committed_runs(spark, target):
        reader = spark.read.format(run["format"])
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.load(f"{target}/runs/{run['run_id']}")
        current = rows if current is None else current.join(rows, run["key"], "left_anti").unionByName(rows)
    return current


def write_documents(df: DataFrame, target: str, fmt: str = "json", key: str | None = "_id",
                    **options: str) -> str:
    """Store nested rows as a document collection (compressed JSON Lines by default, nulls
    written as ``null``). Any Spark data source name works for ``fmt``; extra ``options`` pass through,
    so a document-store connector on the classpath can be selected the same way."""
    opts = {"ignoreNullFields": "false", **JSON_LINES, **options} if fmt == "json" else options
    return publish(df, target, key=key, fmt=fmt, **opts)


def read_documents(spark: SparkSession, target: str, schema) -> DataFrame:
    """Read a document collection through a declared schema. Declaring the schema keeps
    numeric-looking text ids as text and leaves undeclared fields out."""
    return read_published(spark, target, schema=schema)
