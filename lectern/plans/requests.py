"""Request-log jobs: outcomes, deduplication, quarantine, volumes and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions import requests as rq
from lectern.functions.pseudonyms import pseudonym, pseudonym_key
from lectern.functions.time import utc_floor
from lectern.operators import accounts as acc
from lectern.operators import requests as rq_ops
from lectern.session import scratch_path, shared_dir
from lectern.sources.tables import Sources


def _requests(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return Sources(spark, source_dir).table("api_requests", columns)


def request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and error code of every distinct logged request, all five endpoints in one pass."""
    v = rq_ops.validate(_requests(spark, source_dir, ["request_id", "endpoint", "body"]))
    return v.select("request_id", "endpoint", "status", "error")


def deduplicate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The request log without redelivered copies, with the number of copies of each request."""
    r = _requests(spark, source_dir)
    return r.groupBy("request_id").agg(
        F.first("endpoint").alias("endpoint"), F.first("received_at").alias("received_at"),
        F.first("body").alias("body"), F.count(F.lit(1)).cast("int").alias("copies"))


DEDUPLICATE_REQUESTS_SQL = """
SELECT request_id, any_value(endpoint) AS endpoint, any_value(received_at) AT TIME ZONE 'UTC' AS received_at,
       any_value(body) AS body, CAST(count(*) AS INTEGER) AS copies
FROM api_requests GROUP BY request_id
"""


def split_requests(requests: DataFrame, target: str) -> DataFrame:
    """Write every distinct request below ``target``: to ``outcome=clean`` when it is fit to serve, to
    ``outcome=quarantine`` with its reason when not. Returns the quarantine as stored."""
    v = rq_ops.validate(requests).select(
        "request_id", "endpoint", "received_at", "body", F.col("error").alias("reason"),
        F.when(F.col("status") == 200, "clean").otherwise("quarantine").alias("outcome"))
    v.write.mode("overwrite").partitionBy("outcome").parquet(target)
    stored = requests.sparkSession.read.schema(v.schema).parquet(target)
    return stored.where(F.col("outcome") == "quarantine").drop("outcome")


def request_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid requests with their reason; clean requests go to a sibling folder."""
    return split_requests(_requests(spark, source_dir), scratch_path(spark, "request_quarantine"))


def shareable_requests(requests: DataFrame, accounts: DataFrame, key: DataFrame) -> DataFrame:
    """Distinct requests without credentials: ``request_id, endpoint, received_at, body, status, error, account``.

    Bodies of sign-ins, and all others that carry an e-mail or password field,
    are null. ``account`` is the pseudonym of a sign-in's e-mail under
    ``key``. Bodies are read and cleared before anything is shuffled.
    """
    body = rq.body_variant(F.col("body"))
    private = rq.is_json_object(body) & (rq.field(body, "email").isNotNull() | rq.field(body, "password").isNotNull())
    others = rq_ops.validate(requests.where(F.col("endpoint") != "login"), dedupe=False).select(
        "request_id", "endpoint", "received_at", F.when(~private, F.col("body")).alias("body"), "status", "error",
        F.lit(None).cast("string").alias("account"))
    logins = acc.check_logins(requests, accounts).select(
        "request_id", F.lit("login").alias("endpoint"), "received_at", F.lit(None).cast("string").alias("body"), "status", "error",
        pseudonym(F.col("email"), key).alias("account"))
    return rq_ops.distinct_requests(others).unionByName(logins)


def shareable_request_log(spark: SparkSession, source_dir: str, target: str | None = None,
                          key_path: str | None = None) -> DataFrame:
    """Write the request log for analysts to ``target`` and return it as stored.

    The key of the pseudonyms lies at ``key_path``, by default in a folder of
    its own below the shared work folder, and is used again by later runs.
    """
    src = Sources(spark, source_dir)
    key = pseudonym_key(spark, key_path or f"{shared_dir(spark)}/lectern/keys/accounts")
    target = target or scratch_path(spark, "shareable_requests")
    shareable_requests(src.api_requests, src.table("accounts", ["_id", "password"]), key).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def endpoint_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, errors and redelivered copies per endpoint and UTC hour."""
    r = _requests(spark, source_dir)
    copies = r.groupBy("request_id").agg(F.count(F.lit(1)).alias("_copies"))
    v = rq_ops.validate(r).join(copies, "request_id")
    return v.groupBy("endpoint", utc_floor(F.col("received_at"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == 500, 1)).alias("errors"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("redeliveries"))


def late_request_report(spark: SparkSession, source_dir: str, block: int = 1 << 20) -> DataFrame:
    """Requests stamped more than ten minutes before a request logged ahead of them.

    The running maximum of ``received_at`` over request-id order is a global
    prefix scan, run as two distributed passes over fixed blocks of ``block``
    consecutive request ids (each block holds at most ``block`` distinct
    requests): the maximum of each block, then a running maximum within each
    block seeded with the maxima of the blocks before it. The seed table has
    one row per block.
    """
    r = rq_ops.distinct_requests(_requests(spark, source_dir, ["request_id", "endpoint", "received_at"]))
    r = r.withColumn("_blk", F.floor(F.col("request_id") / F.lit(block)))
    block_max = r.groupBy("_blk").agg(F.max("received_at").alias("_bmax"))
    seeds = block_max.select("_blk", F.max("_bmax").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_seed"))
    w = Window.partitionBy("_blk").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    local = r.withColumn("_lmax", F.max("received_at").over(w)).join(seeds, "_blk")
    prior = F.greatest(F.col("_lmax"), F.col("_seed"))
    lag = F.floor((F.unix_micros(prior) - F.unix_micros("received_at")) / F.lit(1_000_000))
    out = local.withColumn("lag_seconds", F.when(prior.isNotNull(), lag.cast("bigint")))
    return out.where(F.col("lag_seconds") > 600).select("request_id", "endpoint", "received_at", "lag_seconds")


LATE_REQUEST_REPORT_SQL = """
WITH d AS (SELECT request_id, any_value(endpoint) AS endpoint, any_value(received_at) AS received_at
           FROM api_requests GROUP BY request_id),
l AS (SELECT *, max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d)
SELECT request_id, endpoint, received_at AT TIME ZONE 'UTC' AS received_at,
       CAST(floor((epoch_us(prior) - epoch_us(received_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM l WHERE floor((epoch_us(prior) - epoch_us(received_at)) / 1000000.0) > 600
"""


def _missing_sql(field: str) -> str:
    t, v = f"json_type(b, '$.{field}')", f"json_extract(b, '$.{field}')"
    return (f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND json_extract_string(b, '$.{field}') = '')"
            f" OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({v} AS DOUBLE) = 0)"
            f" OR ({t} = 'BOOLEAN' AND NOT TRY_CAST({v} AS BOOLEAN)))")


def _invalid_sql(field: str) -> str:
    return f"(json_type(b, '$.{field}') IN ('OBJECT', 'ARRAY'))"


def _paging_bad_sql(field: str) -> str:
    t, v = f"json_type(b, '$.{field}')", f"TRY_CAST(json_extract(b, '$.{field}') AS DOUBLE)"
    ok = (f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND ({v} = 0 OR "
          f"({v} > 0 AND {v} = floor({v})))))")
    return f"(NOT {ok})"


def _error_sql() -> str:
    required = {"get_talks_by_tag": ["tag"], "get_watch_next_by_idx": ["id"], "get_all_tags": [],
                "login": ["email", "password"], "add_note": ["id", "video", "nota"]}
    branches = []
    for endpoint, fields in required.items():
        checks = []
        for f in fields:
            checks += [f"WHEN {_missing_sql(f)} THEN 'missing_{f}'", f"WHEN {_invalid_sql(f)} THEN 'invalid_{f}'"]
        if endpoint == "get_talks_by_tag":
            checks += [f"WHEN {_paging_bad_sql(f)} THEN 'invalid_{f}'" for f in ["page", "doc_per_page"]]
        inner = f"CASE {' '.join(checks)} END" if checks else "NULL"
        branches.append(f"WHEN endpoint = '{endpoint}' THEN {inner}")
    return f"CASE WHEN NOT is_object THEN 'malformed_json' {' '.join(branches)} END"


def validated_requests_sql() -> str:
    """A ``WITH`` prefix ending in view ``e``: one row per request id with ``endpoint``,
    ``received_at``, the body ``b`` (``{}`` unless it is a JSON object) and ``error``."""
    return f"""
WITH d AS (SELECT request_id, any_value(endpoint) AS endpoint, any_value(received_at) AS received_at,
                  any_value(body) AS body FROM api_requests GROUP BY request_id),
p AS (SELECT request_id, endpoint, received_at, CASE WHEN body IS NULL OR body = '' THEN '{{}}' ELSE body END AS b
      FROM d),
v AS (SELECT *, coalesce(json_valid(b), false) AS is_json FROM p),
o AS (SELECT request_id, endpoint, received_at,
             is_json AND json_type(CASE WHEN is_json THEN b END) = 'OBJECT' AS is_object,
             CASE WHEN is_json AND json_type(CASE WHEN is_json THEN b END) = 'OBJECT' THEN b ELSE '{{}}' END AS b
      FROM v),
e AS (SELECT request_id, endpoint, received_at, b, {_error_sql()} AS error FROM o)
"""


def scalar_text_sql(field: str) -> str:
    """The text of a scalar body field (null for absent, null, objects and arrays)."""
    return (f"CASE WHEN json_type(b, '$.{field}') IN ('OBJECT', 'ARRAY') THEN NULL "
            f"ELSE json_extract_string(b, '$.{field}') END")


REQUEST_OUTCOMES_SQL = validated_requests_sql() + """
SELECT request_id, endpoint, CASE WHEN error IS NULL THEN 200 ELSE 500 END AS status, error FROM e
"""
