"""Note ingestion: validate add-note requests and insert each new note id once.

A note id is taken by a stored note or by the earliest accepted request
(lowest ``request_id``) that asks for it; later requests for a taken id are
refused with ``duplicate_id``. Invalid requests take no id. The first
accepted request per id is found with a ``min`` aggregation, which combines
partially before the shuffle, so an id requested very often stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators import requests as rq_ops
from lectern.operators.joins import lookup_join


def note_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct add-note requests with ``status``, ``error`` and their fields ``id, video, nota``."""
    return rq_ops.settled(rq_ops.fields(requests, "add_note", ["received_at", "id", "video", "nota"], dedupe))


def note_outcomes(requests: DataFrame, stored: DataFrame, dedupe: bool = True, **join_opts) -> DataFrame:
    """``request_id, received_at, status, error, note_id, video, nota, accepted`` per distinct
    add-note request, given the notes already ``stored``."""
    return decided(note_requests(requests, dedupe), stored, **join_opts)


def decided(v: DataFrame, stored: DataFrame, **join_opts) -> DataFrame:
    """The outcomes of :func:`note_requests` rows ``v``; ``stored`` needs to hold only the stored
    notes that have one of their ids."""
    valid = v.where(F.col("status") == 200)
    taken = stored.select(F.col("_id").alias("id")).distinct()
    fresh = lookup_join(valid.select("request_id", "id"), taken, ["id"], "left_anti", **join_opts)
    winners = fresh.groupBy("id").agg(F.min("request_id").alias("request_id")).select(
        "request_id", F.lit(True).alias("accepted"))
    graded = valid.join(winners, "request_id", "left").select(
        "request_id", "received_at",
        F.when(F.col("accepted"), F.lit(200)).otherwise(F.lit(500)).alias("status"),
        F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(F.lit("duplicate_id")).alias("error"),
        F.col("id").alias("note_id"), "video", "nota",
        F.coalesce("accepted", F.lit(False)).alias("accepted"))
    bad = v.where(F.col("status") == 500).select(
        "request_id", "received_at", "status", "error", F.col("id").alias("note_id"), "video", "nota",
        F.lit(False).alias("accepted"))
    return graded.unionByName(bad)


def accepted_notes(outcomes: DataFrame) -> DataFrame:
    """Accepted requests as note documents ``(_id, id_video, testo)``."""
    return outcomes.where(F.col("accepted")).select(
        F.col("note_id").alias("_id"), F.col("video").alias("id_video"), F.col("nota").alias("testo"))
