"""Exact de-duplication by merging sorted runs of text digests in a tree.

Every input partition is one run of text digests. Runs are merged in rounds:
in each round ``fan_in`` neighbouring runs exchange their digests and merge,
keeping per digest the identifier that stays and the number of rows. A text
with very many copies thus shrinks by the fan-in each round and never meets in
one task; the survivors travel back down the same tree to reach every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import shuffle_partitions

#: Runs merged into one in each round.
FAN_IN = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.

    Texts are equal when they are identical; a null text counts as empty. Of
    equal texts the row with the ``keep`` (``smallest`` or ``largest``) id
    stays. Rows repeated with one id are counted each but stay or go together.
    A row without an id never stays for others; if no row of a group has an
    id, all of them are kept. Digest equality is verified by the text's byte
    length. Other columns of ``docs`` are ignored; an empty input gives an
    empty result.
    """
    if keep not in {"smallest", "largest"}:
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"),
                       F.octet_length(text).alias("bytes"),
                       F.spark_partition_id().alias("run")).checkpoint()
    text_key = ["digest", "bytes"]
    levels = [rows.groupBy(*text_key, "run").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))]
    runs = max(shuffle_partitions(docs.sparkSession), rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        levels.append(merged.groupBy(*text_key, "run").agg(best("keep_id").alias("keep_id"), F.sum("n").alias("n")))
        runs = -(-runs // fan_in)
    found = levels.pop()
    while levels:
        below = levels.pop().select(*text_key, F.col("run").alias("_run"),
                                    F.floor(F.col("run") / fan_in).cast("int").alias("run"))
        found = below.join(found, [*text_key, "run"]).select(*text_key, F.col("_run").alias("run"), "keep_id", "n")
    return (rows.join(found, [*text_key, "run"])
            .select("id", "keep_id", F.col("n").alias("group_size"),
                    F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    F.col("digest").alias("text_sha256")))
