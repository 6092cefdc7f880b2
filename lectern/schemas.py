"""Output schemas of the stored collections."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

#: One recommendation inside a catalogue document.
RELATED = T.StructType([T.StructField(n, S) for n in
                        ["related_id", "speakers_rel", "title_rel", "url_rel", "description_rel",
                         "duration_rel", "url_img_rel"]]
                       + [T.StructField("tags_rel", T.ArrayType(S))])

#: A catalogue document (collection keyed by ``_id``).
CATALOG = T.StructType(
    [T.StructField(n, S) for n in ["_id", "speakers", "title", "url", "description", "duration",
                                    "publishedAt", "url_img"]]
    + [T.StructField("viewedCount", T.LongType()),
       T.StructField("tags", T.ArrayType(S)),
       T.StructField("related_videos", T.ArrayType(RELATED))])

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
RELATED_FIELDS = [f.name for f in RELATED.fields]

#: An account document (collection keyed by ``_id``, the e-mail address).
ACCOUNT = T.StructType([T.StructField(n, S) for n in ["_id", "username", "password"]])

#: A note document.
NOTE = T.StructType([T.StructField(n, S) for n in ["_id", "id_video", "testo"]])

#: The request log.
REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", S),
])
