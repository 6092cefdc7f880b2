"""Stored collections: refresh run, JSON export, partial read, CSV intake and upsert."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from lectern.operators import tags as tg
from lectern.schemas import CATALOG
from lectern.sources import csv, store
from lectern.sources.csv import write_csv


def test_publish_and_read_latest(spark, tmp_path):
    target = str(tmp_path / "c")
    store.publish(spark.createDataFrame([("1", "a")], "_id string, v string"), target, key="_id")
    store.publish(spark.createDataFrame([("2", "b"), (None, "n")], "_id string, v string"), target, key="_id")
    assert [tuple(r) for r in store.read_published(spark, target).collect()] == [("2", "b")]


def _made_up_catalog(spark):
    rows = [(str(i), f"title {i}") for i in range(30)]
    documents = spark.createDataFrame(rows, "_id string, title string").repartition(3)
    return documents.select(*[F.col(f.name) if f.name in documents.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in CATALOG.fields])


def test_placed_rows_are_stored_where_they_are(spark, tmp_path):
    documents = _made_up_catalog(spark)
    store.publish(documents, str(tmp_path / "c"), key="_id", placed=True)
    stored = store.read_published(spark, str(tmp_path / "c"))
    assert len(stored.inputFiles()) == 3 and rows_of_spark(stored) == rows_of_spark(documents)


def test_finished_tag_documents_are_not_moved_again(spark):
    tags = spark.createDataFrame([(str(i), t) for i in range(30) for t in ("a", None)], "id string, tag string")
    index = spark.createDataFrame([("a", 30, 0), ("unused", 0, 0)], "_id string, talk_count bigint, total_views bigint")
    parts = tg.tag_document_parts(tags, _made_up_catalog(spark), index, part_size=20)
    assert sorted((r["_id"], r.part, r.parts, len(r.videos_list)) for r in parts.collect()) == [
        ("a", 1, 2, 20), ("a", 2, 2, 10), ("unused", 1, 1, 0)]
    after = parts._jdf.queryExecution().sparkPlan().toString().split("Aggregate")[0]
    assert "Join" not in after


def test_csv_exports_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "FILE_RECORDS", 4)
    rows = spark.createDataFrame([(str(i), f'made-up "text",\nline {i}', None) for i in range(10)], "id string, slug string, url string")
    csv.write_csv(rows.coalesce(1), str(tmp_path / "images.csv"))
    read = csv.read_csv(spark, str(tmp_path / "images.csv"), name="images")
    assert len(read.inputFiles()) == 3 and rows_of_spark(read) == rows_of_spark(rows)
