"""Deliveries applied to stored collections equal a full build of everything delivered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from helpers import write_sources
from lectern.operators import catalog as cat
from lectern.operators import tags as tg
from lectern.plans.incremental import RANKING_SOURCES, rank_delivery, refresh_catalog, start_catalog
from lectern.sources import store
from lectern.sources.tables import CATALOG_SOURCES, Sources


def _split(src: Sources, name: str, end: str):
    late = F.coalesce(F.col("id").endswith(end), F.lit(False))
    return src.table(name).where(~late), src.table(name).where(late)


def _full(src: Sources):
    return cat.build_catalog(*[src.table(name) for name in CATALOG_SOURCES]).where(F.col("_id").isNotNull())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_refreshed_catalogue_equals_a_full_build(spark, folder, request, tmp_path):
    src, target = Sources(spark, request.getfixturevalue(folder)), str(tmp_path)
    parts = {name: _split(src, name, "3") for name in CATALOG_SOURCES}
    start_catalog(spark, {name: p[0] for name, p in parts.items()}, target)
    before = {r["_id"]: r for r in store.read_published(spark, f"{target}/catalog").collect()}
    changes = {r["_id"]: r.change for r in refresh_catalog(spark, {name: p[1] for name, p in parts.items()}, target, "two").collect()}
    stored = store.read_published(spark, f"{target}/catalog")
    assert rows_of_spark(stored) == rows_of_spark(_full(src))
    after = {r["_id"]: r for r in stored.collect()}
    assert changes == {i: "updated" if i in before else "inserted" for i, r in after.items() if before.get(i) != r}
    assert {"inserted", "updated"} <= set(changes.values())
    again = refresh_catalog(spark, {name: p[1] for name, p in parts.items()}, target, "two")
    assert again.isEmpty() and rows_of_spark(store.read_published(spark, f"{target}/catalog")) == rows_of_spark(stored)


def test_a_slug_that_resolves_differently_changes_who_recommends_it(spark, tmp_path):
    first = Sources(spark, write_sources(spark, str(tmp_path / "first"), {
        "talks": [("2", "a", "s", "A"), ("5", "b", "s", "B"), ("9", "c", "s", "C"), (None, "d", "s", "nameless")],
        "related_videos": [("5", None, "2", "a"), ("9", None, "8", "gone"), ("2", None, "4", "d")]}))
    second = Sources(spark, write_sources(spark, str(tmp_path / "second"), {
        # Talk 1 takes over slug a; talk 8 gives the dangling slug an owner; talk 4 comes before the nameless one.
        "talks": [("1", "a", "s", "New A"), ("8", "gone", "s", "Found"), ("4", "d", "s", "Named")]}))
    target = str(tmp_path / "target")
    start_catalog(spark, {name: first.table(name) for name in CATALOG_SOURCES}, target)
    changes = refresh_catalog(spark, {name: second.table(name) for name in CATALOG_SOURCES}, target, "second")
    assert {tuple(r) for r in changes.collect()} == {("1", "inserted"), ("8", "inserted"), ("4", "inserted"), ("5", "updated"),
                                                      ("9", "updated"), ("2", "updated")}
    titles = {r["_id"]: [v.title_rel for v in r.related_videos or []] for r in store.read_published(spark, f"{target}/catalog").collect()}
    assert (titles["5"], titles["9"], titles["2"]) == (["New A"], ["Found"], ["Named"])


def test_ranking_equals_a_full_count_after_every_delivery(spark, sf001, tmp_path):
    src, target, so_far, before = Sources(spark, sf001), str(tmp_path), dict.fromkeys(RANKING_SOURCES), {}
    for number, end in enumerate(["[^36]$|^$", "6$", "3$"], 1):
        new = {name: src.table(name).where(F.coalesce("id", F.lit("")).rlike(end)) for name in RANKING_SOURCES}
        so_far = {name: new[name] if number == 1 else so_far[name].unionByName(new[name]) for name in RANKING_SOURCES}
        moved = {r.tag: tuple(r)[1:] for r in rank_delivery(spark, new, target, str(number)).collect()}
        full = tg.ranked_tags(tg.tag_totals(so_far["tags"], so_far["talks"], so_far["related_videos"]))
        expected = {r.tag: (r.position, r.talk_count, r.total_views) for r in full.collect()}
        stored = store.read_published(spark, f"{target}/ranking")
        assert {r.tag: (r["rank"], r.talk_count, r.total_views) for r in stored.collect()} == expected
        assert moved == {t: (*v, before.get(t, (None,))[0]) for t, v in expected.items() if before.get(t) != v}
        assert rank_delivery(spark, new, target, str(number)).isEmpty() or number == 1
        before = expected
