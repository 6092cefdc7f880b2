"""Searches for several tags, impressions of talks and repaired recommendations, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from conftest import rows_of_spark
from helpers import write_sources
from lectern.operators import bitmaps
from lectern.operators.catalog import talk_view_counts
from lectern.plans.catalog import enriched_talks, resolved_recommendations
from lectern.plans.lookups import talk_impressions, talks_by_tag, watch_next
from lectern.plans.quality import repair_recommendations


@pytest.mark.parametrize(("ranges", "task_sets"), [(bitmaps.RANGES, bitmaps.TASK_SETS), (2, 9)])
def test_tag_sets_equal_plain_set_operations(spark, monkeypatch, ranges, task_sets):
    # Few ranges hold several bitmaps each, as in a large catalogue.
    monkeypatch.setattr(bitmaps, "RANGES", ranges)
    monkeypatch.setattr(bitmaps, "TASK_SETS", task_sets)
    rnd = random.Random(8)
    talks = sorted((str(i) for i in range(70_000)), key=str)  # more than two bitmaps
    carried = {"common": set(talks[::2]), "late": set(talks[66_000:66_050]), "rare": {talks[0], talks[40_000]}, "odd": set(rnd.sample(talks, 900))}
    numbers = spark.createDataFrame([(n, i) for n, i in enumerate(talks, 1)], "number int, id string")
    members = spark.createDataFrame([(t, i) for t, ids in carried.items() for i in ids], "tag string, id string")
    asked = [(n, rnd.choices([*carried, "unknown"], k=rnd.randrange(1, 4)), rnd.choice([1, 2, 30, 2**62]), rnd.choice([1, 7, 40])) for n in range(60)]
    searches = spark.createDataFrame(asked, "search_id long, tags array<string>, page long, size long")
    got = defaultdict(set)
    for r in bitmaps.search_tags(searches, bitmaps.tag_bitmaps(members, numbers), numbers).collect():
        got[r.search_id, r.match].add((r.total, r.position, r.talk_id))
    for n, tags, page, size in asked:
        sets = [carried.get(t, set()) for t in tags]
        for match, ids in {"all": set.intersection(*sets), "any": set.union(*sets)}.items():
            rows = enumerate(sorted(ids)[size * (page - 1):size * page], 1)
            assert got[n, match] == ({(len(ids), p, i) for p, i in rows} or {(len(ids), None, None)})


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_impressions_equal_counting_replies(spark, folder, request):
    folder = request.getfixturevalue(folder)
    searches = Counter(r.talk_id for r in talks_by_tag(spark, folder).collect())
    lookups = Counter(r.talk_id for r in watch_next(spark, folder).collect())
    shown = Counter()
    for r in resolved_recommendations(spark, folder).collect():
        if r.id is not None:
            shown[r.target_id] += lookups[r.id]
    ids = {r.id for r in spark.read.parquet(f"{folder}/talks.parquet").collect()} - {None}
    assert rows_of_spark(talk_impressions(spark, folder)) == sorted([(i, searches[i], shown[i], lookups[i]) for i in ids], key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_repaired_recommendations(spark, folder, request, tmp_path):
    folder = request.getfixturevalue(folder)
    talks = [r for r in spark.read.parquet(f"{folder}/talks.parquet").collect() if r.id is not None]
    owner = {}
    for r in talks:
        owner[r.slug] = min(r.id, owner.get(r.slug, r.id))
    current = {r.id: r for r in enriched_talks(spark, folder).collect()}
    related = spark.read.parquet(f"{folder}/related_videos.parquet").collect()
    ids, views, reached, lost = {r.id for r in talks}, {}, set(), []
    count = {}  # parsed by the job that derives counts per talk, one text at a time
    texts = spark.createDataFrame([(v,) for v in {r.viewedCount for r in related}], "viewedCount string").selectExpr("coalesce(viewedCount, '-') AS id", "viewedCount")
    for r in talk_view_counts(texts).collect():
        count[r.id] = r.viewedCount
    for r in related:
        talk = owner.get(r.slug) or (r.related_id if r.related_id in ids else None)
        if talk is None:
            lost.append(tuple(r[c] for c in ["id", "related_id", "slug", "viewedCount"]))
            continue
        reached.add((r.id, talk))
        n = count[r.viewedCount if r.viewedCount is not None else "-"]
        views[talk] = n if views.get(talk) is None else max(views[talk], n if n is not None else views[talk])
    got = repair_recommendations(spark, folder, str(tmp_path))
    assert rows_of_spark(got) == sorted([(i, t, current[t].slug, current[t].title, views[t]) for i, t in reached], key=repr)
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").select("id", "related_id", "slug", "viewedCount")
    assert rows_of_spark(quarantined) == sorted(lost, key=repr)


def test_rows_that_lead_nowhere_are_set_apart(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path / "in"), {
        "talks": [("1", "a", "s", "A"), (None, "nameless", "s", "B")],
        "related_videos": [("1", None, "9", "gone"), ("1", None, "1", "gone"), ("1", None, None, "nameless"), ("1", None, "9", "a")]})
    assert rows_of_spark(repair_recommendations(spark, folder, str(tmp_path / "out"))) == [("1", "1", "a", "A", None)]
    assert rows_of_spark(spark.read.parquet(f"{tmp_path}/out/quarantine").select("related_id", "slug")) == [("9", "gone"), (None, "nameless")]
