"""The catalogue and tag index on a hand-worked case, and against the same question asked in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import importlib

import pytest

from conftest import duck, rows_of_duck, rows_of_spark
from helpers import write_sources
from lectern.plans import catalog, lookups, tags


def row(talks_id, slug, title):
    return (talks_id, slug, None, title, None)


HAND = {
    "talks": [row("1", "a", "A"), row("2", "b", "B"), row("3", "c", "C"), row(None, "d", "D")],
    "details": [("1", None, None, "da"), ("2", None, None, "db")],
    "images": [("1", None, "i2"), ("1", None, "i1"), ("2", None, "i3")],
    "tags": [("1", None, None, "x"), ("1", None, None, "x"), ("1", None, None, "y"), ("2", None, None, "x"),
             ("2", None, None, None), ("9", None, None, "z")],
    "related_videos": [("1", None, "r2", "b", None, None, "50"), ("1", None, "r2", "b", None, None, "50"),
                       ("1", None, "r2", "c", None, None, "9"), ("1", None, "r7", "gone", None, None, "70"),
                       ("2", None, "r1", "a", None, None, "30"), ("2", None, "r4", "d", None, None, "n/a")],
}

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
# Made-up tag searches for the paging rules.
SEARCHES = [(i, "get_talks_by_tag", T0, body) for i, body in enumerate([
    '{"tag": "x", "page": 1, "doc_per_page": 1}', '{"tag": "x", "page": 2, "doc_per_page": 1}',
    '{"tag": "x", "page": 3, "doc_per_page": 1}', '{"tag": "X"}', '{"tag": "x"}'], start=1)]


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_sources(spark, str(tmp_path_factory.mktemp("hand")), HAND, SEARCHES)


def test_hand_worked_catalogue(spark, hand_dir):
    got = {r["_id"]: r for r in catalog.build_catalog(spark, hand_dir).collect()}
    assert set(got) == {"1", "2", "3", None}
    one, two = got["1"], got["2"]
    assert (one.title, one.description, one.url_img, one.viewedCount, one.tags) == ("A", "da", "i1", 70, ["x", "x", "y"])
    assert [(r.related_id, r.title_rel) for r in one.related_videos] == [("r2", "B"), ("r7", None)]
    assert (two.viewedCount, two.tags) == (30, ["x"])
    assert [(r.related_id, r.title_rel) for r in two.related_videos] == [("r1", "A"), ("r4", "D")]
    assert got["3"].tags is None and got["3"].related_videos is None and got["3"].viewedCount is None
    assert got[None].title == "D"


def test_hand_worked_tag_index(spark, hand_dir):
    ranked = [(r.position, r.tag, r.total_views) for r in tags.list_tags(spark, hand_dir).collect()]
    assert sorted(ranked) == [(1, "x", 100), (2, "y", 70), (3, None, 30), (4, "z", 0)]
    capped = sorted((r.tag or "", r.slot or 0, r.video_id or "") for r in tags.capped_tag_index(spark, hand_dir).collect())
    assert capped == [("", 1, "2"), ("x", 1, "1"), ("x", 2, "2"), ("y", 1, "1"), ("z", 0, "")]


def test_hand_worked_paging(spark, hand_dir):
    got = sorted((r.request_id, r.status, r.position, r.talk_id) for r in lookups.talks_by_tag(spark, hand_dir).collect())
    assert got == [(1, 200, 1, "1"), (2, 200, 1, "2"), (3, 200, None, None), (4, 200, None, None),
                   (5, 200, 1, "1"), (5, 200, 2, "2")]


def _sql_cases():
    cases = []
    for mod_name in ["catalog", "tags", "requests", "accounts", "notes", "quality", "graph", "similarity"]:
        mod = importlib.import_module(f"lectern.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(mod, attr[:-4].lower()):
                cases.append((mod_name, attr[:-4].lower()))
    return cases


@pytest.mark.parametrize("mod_name,fn", _sql_cases())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb_sql(spark, mod_name, fn, folder):
    from conftest import data_root
    import os
    source = os.path.join(data_root(), folder)
    mod = importlib.import_module(f"lectern.plans.{mod_name}")
    got = rows_of_spark(getattr(mod, fn)(spark, source))
    expected = rows_of_duck(duck(source), getattr(mod, fn.upper() + "_SQL"))
    assert got == expected


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ["3", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows_of_spark(catalog.build_catalog(spark, odd_dir)),
                            rows_of_spark(tags.tag_postings(spark, odd_dir)),
                            rows_of_spark(tags.list_tags(spark, odd_dir)),
                            rows_of_spark(lookups.talks_by_tag(spark, odd_dir))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
