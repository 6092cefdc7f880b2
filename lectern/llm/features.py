"""Hashed text features and bounded training samples, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.words import slices

#: Features are hashed into this many slots.
SLOTS = 1 << 20
#: Rows that training looks at, unless told otherwise: the model does not get better with more.
SAMPLE_ROWS = 16_000

#: ``texts -> slots, owners``: the feature slots of all texts and the text each belongs to.
Extract = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """``id, label, text`` of at most ``rows`` labelled documents, chosen by a hash of the id."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull())
              .orderBy(F.xxhash64("id"), "id", "label").limit(rows))
    return docs.select(F.col(id_col).alias("id"), F.col("text")).join(F.broadcast(chosen), "id").select("id", "label", "text")


def train_in_one_task(rows: DataFrame, extract: Extract, fit: Callable, model: str) -> list:
    """Fit a sequential learner on the bounded sample ``rows`` and return its rows.

    Features are made where the texts are; one task then learns from them in a
    fixed order, so that the same rows always give the same model.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                slots, owners = extract(texts)
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(len(texts) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(slots[order].astype(np.int32)))
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), lists], ["id", "label", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, examples = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            slots = batch.column("slots")
            examples += [slots[i].values.to_numpy() for i in range(len(slots))]
        yield from fit(labels, examples)

    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(features, f"id {kind}, label int, slots array<int>")
    one = made.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "label")
    return one.select("label", "slots").mapInArrow(learn, model).collect()


def score(docs: DataFrame, extract: Extract, weigh: Callable, schema: str, text_col: str, id_col: str) -> DataFrame:
    """Add to each document's id what ``weigh(slots, owners, n)`` makes of its features (a list of columns)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                columns = weigh(*extract(texts), len(texts))
                ids = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", *[c.split()[0] for c in schema.split(", ")]]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, {schema}")


def held_out(id_col: str | Column) -> Column:
    """A fifth of all ids, chosen by checksum, that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0
