"""Sign-in audit: matching a log of attempts against the account list.

Passwords are compared exactly, by a digest of e-mail and password that is made
as soon as a request is read, before any shuffle; outcome rows carry the e-mail
and a status only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators import requests as rq_ops
from lectern.operators.joins import lookup_join


def _credential(email: Column, password: Column) -> Column:
    """A digest of an e-mail and its password, so that shuffles and checkpoints never hold the password."""
    return F.sha2(F.concat_ws(":", F.char_length(email), email, password), 256)


def check_logins(requests: DataFrame, accounts: DataFrame, dedupe: bool = True, attach: tuple[str, ...] = (),
                 **join_opts) -> DataFrame:
    """``request_id, received_at, status, error, email`` for every distinct login request.

    200: an account has exactly this e-mail and password; 404 ``no_match``
    otherwise (an unknown user and a wrong password look the same); 500 for a
    malformed body or a missing or invalid field. ``attach`` names columns of
    the matched account to add.
    """
    v = rq_ops.validate(requests, "login", dedupe=False).select(
        "request_id", "received_at", "status", "error", "email",
        # Invalid requests have no key and match nothing.
        F.when(F.col("status") == 200, _credential(F.col("email"), F.col("password"))).alias("_key"))
    v = rq_ops.distinct_requests(v) if dedupe else v
    known = accounts.select(_credential(F.col("_id"), F.col("password")).alias("_key"), F.lit(True).alias("_match"),
                            *attach)
    if v.isStreaming:
        # Within a stream each micro-batch is joined to the static account table.
        matched = v.join(known, "_key", "left")
    else:
        matched = lookup_join(v, known, ["_key"], "left", **join_opts)
    refused = (F.col("status") == 200) & F.col("_match").isNull()
    return matched.select(
        "request_id", "received_at", F.when(refused, F.lit(404)).otherwise(F.col("status")).alias("status"),
        F.when(refused, F.lit("no_match")).otherwise(F.col("error")).alias("error"), "email", *attach)
