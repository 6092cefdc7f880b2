"""Note jobs: batch ingestion, per-talk counts, daily activity and the store audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.time import utc_day
from lectern.operators import notes as nt
from lectern.operators import tags as tg
from lectern.plans.requests import scalar_text_sql, validated_requests_sql
from lectern.session import scratch_path
from lectern.sources.parted import PARTS, PartedStore, scattered
from lectern.sources.store import is_published, publish
from lectern.sources.tables import Sources


class NoteStore:
    """An append-only note collection: the original notes plus the notes of each ingested batch.

    Re-applying a batch replaces that batch's own notes and leaves them out of
    the taken-id check, so a replay adds nothing and changes nothing.

    Ingested notes are split by a hash of their id, and a batch reads only the
    parts that can hold its ids. The original notes are read whole, which suits
    a job that runs once; :meth:`split_originals` takes them into the parts too,
    for jobs that apply many batches. ``parts`` is fixed for the life of a store;
    choose it well above the number of notes in a usual batch.
    """

    ORIGINALS = "original"

    def __init__(self, spark: SparkSession, base: DataFrame, root: str, parts: int = PARTS):
        self.spark = spark
        self.base = base.select("_id", "id_video", "testo")
        self.root = root.rstrip("/")
        self.parts = PartedStore(spark, f"{self.root}/batches", "_id string, id_video string, testo string", "_id",
                                 scattered("_id", parts))

    def split_originals(self) -> None:
        """Copy the original notes into the parts, once in the life of the store."""
        if self.base is not None and not is_published(self.spark, f"{self.root}/split"):
            self.parts.append(self.base, self.ORIGINALS)
            # Only this record makes the copy count, so one that was cut short is made again.
            publish(self.spark.createDataFrame([(self.ORIGINALS,)], "batch string"), f"{self.root}/split")
        self.base = None

    def notes(self) -> DataFrame:
        return self.parts.rows() if self.base is None else self.base.unionByName(self.parts.rows())

    def apply(self, requests: DataFrame, batch: str, dedupe: bool = True) -> DataFrame:
        """Apply one batch of requests; write its accepted notes; return its outcomes."""
        asked = nt.note_requests(requests, dedupe)
        near = self.parts.near(asked.where(F.col("status") == 200).select(F.col("id").alias("_id")), besides=batch)
        stored = near if self.base is None else self.base.unionByName(near)
        outcomes = nt.decided(asked, stored).checkpoint()
        self.parts.append(nt.accepted_notes(outcomes), batch)
        return outcomes


def _outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return nt.note_outcomes(src.table("api_requests"), src.table("notes", ["_id"]))


def add_notes(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the logged add-note requests as one batch to the stored notes; return one outcome
    per request. Accepted notes are appended to the note store."""
    src = Sources(spark, source_dir)
    store = NoteStore(spark, src.table("notes"), store_root or scratch_path(spark, "notes"))
    out = store.apply(src.table("api_requests"), batch="log")
    return out.select("request_id", "status", "error", "note_id")


def notes_per_talk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored notes per talk id (null included), whether the talk exists, and mean note length."""
    src = Sources(spark, source_dir)
    per = src.table("notes", ["id_video", "testo"]).groupBy("id_video").agg(
        F.count(F.lit(1)).alias("notes"), F.avg(F.char_length("testo")).alias("mean_chars"))
    known = tg.talk_ids(src.table("talks", ["id"])).select(F.col("id").alias("id_video"), F.lit(True).alias("_k"))
    return per.join(known, "id_video", "left").select(
        "id_video", "notes", F.coalesce("_k", F.lit(False)).alias("known_talk"), "mean_chars")


NOTES_PER_TALK_SQL = """
SELECT id_video, count(*) AS notes,
       coalesce(id_video IN (SELECT id FROM talks WHERE id IS NOT NULL), false) AS known_talk,
       avg(length(testo)) AS mean_chars
FROM notes GROUP BY id_video
"""


def note_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add-note requests per UTC day: stored, refused as duplicates, and invalid."""
    o = _outcomes(spark, source_dir)
    return o.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.when(F.col("status") == 200, 1)).alias("stored"),
        F.count(F.when(F.col("error") == "duplicate_id", 1)).alias("duplicates"),
        F.count(F.when((F.col("status") == 500) & (F.col("error") != "duplicate_id"), 1)).alias("invalid"))


ADD_NOTES_SQL = validated_requests_sql() + f"""
, n AS (SELECT request_id, error, {scalar_text_sql("id")} AS note_id FROM e WHERE endpoint = 'add_note'),
f AS (SELECT request_id, note_id FROM n
      WHERE error IS NULL AND note_id NOT IN (SELECT _id FROM notes WHERE _id IS NOT NULL)),
w AS (SELECT note_id, min(request_id) AS request_id FROM f GROUP BY note_id)
SELECT n.request_id,
       CASE WHEN n.error IS NOT NULL THEN 500 WHEN w.request_id IS NOT NULL THEN 200 ELSE 500 END AS status,
       CASE WHEN n.error IS NOT NULL THEN n.error WHEN w.request_id IS NOT NULL THEN NULL ELSE 'duplicate_id' END
           AS error,
       n.note_id
FROM n LEFT JOIN w ON n.request_id = w.request_id
"""


NOTE_ACTIVITY_DAILY_SQL = validated_requests_sql() + f"""
, n AS (SELECT request_id, received_at, error, {scalar_text_sql("id")} AS note_id FROM e WHERE endpoint = 'add_note'),
f AS (SELECT request_id, note_id FROM n
      WHERE error IS NULL AND note_id NOT IN (SELECT _id FROM notes WHERE _id IS NOT NULL)),
w AS (SELECT note_id, min(request_id) AS request_id FROM f GROUP BY note_id),
oc AS (SELECT n.received_at, n.error, w.request_id IS NOT NULL AS accepted FROM n LEFT JOIN w ON n.request_id = w.request_id)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE error IS NULL AND accepted) AS stored,
       count(*) FILTER (WHERE error IS NULL AND NOT accepted) AS duplicates,
       count(*) FILTER (WHERE error IS NOT NULL) AS invalid
FROM oc GROUP BY 1
"""
