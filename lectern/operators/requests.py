"""The request log as tables: deduplication and validation of every endpoint.

An endpoint answers one JSON request at a time;
here a whole log of requests is validated in one pass. Every row gets a
``status`` (200 or 500) and an ``error`` code: ``malformed_json``,
``missing_<field>`` or ``invalid_<field>``, naming only the first failing
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import requests as rq
from lectern.session import REPEATED_KEYS


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``. Redelivered copies are identical, so any copy serves."""
    return requests.dropDuplicates(["request_id"])


def _fields_of(endpoint: str | None) -> list[str]:
    if endpoint is None:
        names = sorted({f for fields in rq.REQUIRED_FIELDS.values() for f in fields})
    else:
        names = list(rq.REQUIRED_FIELDS[endpoint])
    if endpoint in (None, "get_talks_by_tag"):
        names += [name for name, _ in rq.PAGING_DEFAULTS]
    return names


def _error_for(endpoint: str) -> Column:
    checks: list[tuple[Column, str]] = [(~F.col("_obj"), "malformed_json")]
    for name in rq.REQUIRED_FIELDS[endpoint]:
        checks.append((rq.part_missing(name), f"missing_{name}"))
        checks.append((rq.part_structured(name), f"invalid_{name}"))
    if endpoint == "get_talks_by_tag":
        for name, default in rq.PAGING_DEFAULTS:
            _, ok = rq.part_paging(name, default)
            checks.append((~ok, f"invalid_{name}"))
    return rq.first_error(checks)


def validate(requests: DataFrame, endpoint: str | None = None, dedupe: bool = True) -> DataFrame:
    """Add ``status`` and ``error`` to distinct requests (of one ``endpoint``, or of all).

    The body is parsed once per row into a VARIANT; the kind, text and number
    of each field are extracted once into their own columns, and every check
    compares those plain values. For a single endpoint the scalar text of each
    required field is added as a column named after the field; for tag
    searches the defaulted ``page`` and ``doc_per_page`` too.
    """
    # Copies of a request share its endpoint, so filtering first shrinks the
    # deduplication shuffle without changing which requests remain.
    requests.sparkSession.conf.set(REPEATED_KEYS, "true")
    df = requests if endpoint is None else requests.where(F.col("endpoint") == endpoint)
    df = distinct_requests(df) if dedupe else df
    names = _fields_of(endpoint)
    df = df.withColumn("_v", rq.body_variant(F.col("body")))
    df = df.select("*", rq.is_json_object(F.col("_v")).alias("_obj"),
                   *[p for name in names for p in rq.field_parts(F.col("_v"), name)])
    if endpoint is None:
        error = F.lit(None).cast("string")
        for ep in reversed(list(rq.REQUIRED_FIELDS)):
            error = F.when(F.col("endpoint") == ep, _error_for(ep)).otherwise(error)
    else:
        error = _error_for(endpoint)
    df = df.withColumn("error", error).withColumn(
        "status", F.when(F.col("error").isNull(), F.lit(200)).otherwise(F.lit(500)))
    if endpoint is not None:
        for name in rq.REQUIRED_FIELDS[endpoint]:
            df = df.withColumn(name, rq.part_text(name))
        if endpoint == "get_talks_by_tag":
            for name, default in rq.PAGING_DEFAULTS:
                value, _ = rq.part_paging(name, default)
                df = df.withColumn(name, value)
    helpers = ["_v", "_obj"] + [f"_{k}_{n}" for n in names for k in "ftnl"]
    return df.drop(*helpers)


def fields(requests: DataFrame, endpoint: str, names: list[str], dedupe: bool = True) -> DataFrame:
    """``request_id, status, error`` and the fields ``names`` of distinct requests to one endpoint.
    Copies are dropped after the bodies are read, so that no body is shuffled or stored."""
    v = validate(requests, endpoint, dedupe=False).select("request_id", "status", "error", *names)
    return distinct_requests(v) if dedupe else v


def settled(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder when it is a batch DataFrame, so that several
    branches read one validated copy instead of re-parsing every body; streams pass through."""
    return df if df.isStreaming else df.checkpoint()


def valid_tag_searches(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Tag searches that pass validation: ``request_id, received_at, tag, page, size``."""
    v = validate(requests, "get_talks_by_tag", dedupe).where(F.col("status") == 200)
    return v.select("request_id", "received_at", "tag", "page", F.col("doc_per_page").alias("size"))
