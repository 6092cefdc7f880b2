"""Account jobs: sign-in audit, attack bursts, daily outcomes and key hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import requests as rq
from lectern.functions.parsing import fold_text
from lectern.functions.time import utc_day
from lectern.operators import accounts as acc
from lectern.operators import requests as rq_ops
from lectern.plans.requests import scalar_text_sql, validated_requests_sql
from lectern.sources import store
from lectern.session import scratch_path
from lectern.sources.tables import Sources


def _logins(src: Sources) -> DataFrame:
    return acc.check_logins(src.table("api_requests"), src.table("accounts", ["_id", "password"]))


def check_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct sign-in attempt labelled 200 (matched), 404 (no_match) or 500 (invalid)."""
    return _logins(Sources(spark, source_dir)).select("request_id", "status", "error", "email")


def failed_login_bursts(spark: SparkSession, source_dir: str, min_failures: int = 5) -> DataFrame:
    """E-mails with at least ``min_failures`` refused sign-ins in a fixed ten-minute window."""
    src = Sources(spark, source_dir)
    refused = _logins(src).where(F.col("status") == 404)
    bursts = (refused.groupBy("email", F.window("received_at", "10 minutes").start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("failures"), F.min("received_at").alias("first_at"),
                   F.max("received_at").alias("last_at"))
              .where(F.col("failures") >= min_failures))
    known = src.table("accounts", ["_id"]).select(F.col("_id").alias("email"), F.lit(True).alias("_known"))
    return bursts.join(known, "email", "left").select(
        "email", "window_start", "failures", "first_at", "last_at",
        F.coalesce("_known", F.lit(False)).alias("known_account"))


def login_outcomes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched, refused and invalid sign-ins per UTC day, and distinct e-mails tried."""
    o = _logins(Sources(spark, source_dir))
    return o.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.when(F.col("status") == 200, 1)).alias("matched"),
        F.count(F.when(F.col("status") == 404, 1)).alias("refused"),
        F.count(F.when(F.col("status") == 500, 1)).alias("invalid"),
        F.countDistinct("email").alias("emails"))


def approx_distinct_login_emails_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct e-mails per UTC day among sign-in attempts that sent one.

    HyperLogLog++ with a 1% relative standard deviation: each task keeps a
    fixed-size register array per day, merged across tasks.
    """
    r = rq_ops.distinct_requests(Sources(spark, source_dir).table("api_requests"))
    r = r.where(F.col("endpoint") == "login").withColumn("_v", rq.body_variant(F.col("body")))
    email = F.when(rq.is_json_object(F.col("_v")), rq.scalar_text(rq.field(F.col("_v"), "email")))
    attempts = r.select(utc_day(F.col("received_at")).alias("day"), email.alias("email")).where(
        F.col("email").isNotNull())
    return attempts.groupBy("day").agg(F.approx_count_distinct("email", rsd=0.01).alias("est_emails"))


def account_key_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account e-mails that a normally typed address can never match: stray white space,
    capitals, or a clash with another account after folding."""
    a = Sources(spark, source_dir).table("accounts", ["_id"])
    folded = a.select("_id", fold_text(F.col("_id")).alias("folded"))
    clash = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_n"))
    out = folded.join(clash, "folded").select(
        "_id", "folded",
        (F.col("_id") != F.regexp_replace("_id", r"^\s+|\s+$", "")).alias("has_space"),
        F.col("_id").rlike(r"\p{Lu}").alias("has_upper"),
        (F.col("_n") > 1).alias("clashes"))
    return out.where(F.col("has_space") | F.col("has_upper") | F.col("clashes"))


ACCOUNT_KEY_ANOMALIES_SQL = r"""
WITH f AS (SELECT _id, lower(regexp_replace(_id, '^\s+|\s+$', '', 'g')) AS folded FROM accounts),
c AS (SELECT folded, count(*) AS n FROM f GROUP BY folded),
o AS (SELECT f._id, f.folded, (f._id <> regexp_replace(f._id, '^\s+|\s+$', '', 'g')) AS has_space,
             regexp_matches(f._id, '\p{Lu}') AS has_upper, (c.n > 1) AS clashes
      FROM f JOIN c ON f.folded = c.folded)
SELECT * FROM o WHERE has_space OR has_upper OR clashes
"""


def load_accounts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Copy the account list unchanged into the account collection keyed by ``_id``; return it
    as stored."""
    accounts = Sources(spark, source_dir).table("accounts", ["_id", "username", "password"])
    target = target or scratch_path(spark, "accounts")
    store.publish(accounts, target, key="_id")
    return store.read_published(spark, target)


LOAD_ACCOUNTS_SQL = "SELECT _id, username, password FROM accounts"


CHECK_LOGINS_SQL = validated_requests_sql() + f"""
, l AS (SELECT request_id, error, {scalar_text_sql("email")} AS email, {scalar_text_sql("password")} AS pw
        FROM e WHERE endpoint = 'login')
SELECT request_id,
       CASE WHEN error IS NOT NULL THEN 500
            WHEN EXISTS (SELECT 1 FROM accounts a WHERE a._id = l.email AND a.password = l.pw) THEN 200
            ELSE 404 END AS status,
       CASE WHEN error IS NOT NULL THEN error
            WHEN EXISTS (SELECT 1 FROM accounts a WHERE a._id = l.email AND a.password = l.pw) THEN NULL
            ELSE 'no_match' END AS error,
       email
FROM l
"""


LOGIN_OUTCOMES_DAILY_SQL = validated_requests_sql() + f"""
, l AS (SELECT request_id, received_at, error, {scalar_text_sql("email")} AS email,
               {scalar_text_sql("password")} AS pw FROM e WHERE endpoint = 'login'),
s AS (SELECT *, CASE WHEN error IS NOT NULL THEN 500
                     WHEN EXISTS (SELECT 1 FROM accounts a WHERE a._id = l.email AND a.password = l.pw) THEN 200
                     ELSE 404 END AS status FROM l)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE status = 200) AS matched, count(*) FILTER (WHERE status = 404) AS refused,
       count(*) FILTER (WHERE status = 500) AS invalid, count(DISTINCT email) AS emails
FROM s GROUP BY 1
"""
