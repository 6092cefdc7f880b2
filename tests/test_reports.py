"""Reports over requests and the catalogue, recounted row by row in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from conftest import rows_of_spark
from lectern.operators import requests as rq_ops
from lectern.plans import catalog, lookups, requests, tags
from lectern.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def searches(spark, folder):
    return rq_ops.valid_tag_searches(Sources(spark, folder).api_requests).collect()


@pytest.fixture(scope="module")
def postings(spark, folder):
    ids = defaultdict(set)
    for r in tags.tag_postings(spark, folder).collect():
        ids[r.tag].add(r.id)
    return ids


@pytest.fixture(scope="module")
def empty_pages(spark, folder):
    return {r.request_id for r in lookups.talks_by_tag(spark, folder).collect() if r.status == 200 and r.talk_id is None}


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_demand_and_page_depth(spark, folder, searches, postings, empty_pages):
    asked, empty = Counter(s.tag for s in searches), Counter(s.tag for s in searches if s.request_id in empty_pages)
    assert _rows(lookups.tag_search_demand(spark, folder)) == {
        (tag, n, len(postings.get(tag, ())), empty[tag]) for tag, n in asked.items()}
    pages = Counter((s.size, s.page) for s in searches)
    past = Counter((s.size, s.page) for s in searches if s.request_id in empty_pages)
    assert _rows(lookups.page_depth_distribution(spark, folder)) == {(*k, n, past[k]) for k, n in pages.items()}


def test_missed_searches_name_the_stored_spellings(spark, folder, searches, postings):
    spellings = defaultdict(set)
    for tag in postings:
        spellings[tag.strip().lower()].add(tag)
    expected = {}
    for tag, n in Counter(s.tag for s in searches if s.tag not in postings).items():
        if found := spellings.get(tag.strip().lower()):
            expected[tag] = (n, sorted(found), len(set().union(*[postings[t] for t in found])))
    got = {r.tag: (r.searches, r.suggestions, r.reachable) for r in lookups.missed_tag_searches(spark, folder).collect()}
    assert got == expected


def test_unknown_talks_asked_for(spark, folder):
    src = Sources(spark, folder)
    held = {r.id for r in src.table("talks", ["id"]).collect()}
    times = defaultdict(list)
    for r in rq_ops.validate(src.api_requests, "get_watch_next_by_idx").where("status = 200").collect():
        if r.id not in held:
            times[r.id].append(r.received_at)
    assert _rows(lookups.unknown_watch_next_ids(spark, folder)) == {(i, len(t), min(t), max(t)) for i, t in times.items()}


def test_every_request_is_clean_or_quarantined(spark, folder, tmp_path):
    log = Sources(spark, folder).api_requests
    outcomes = {r.request_id: r for r in requests.request_outcomes(spark, folder).collect()}
    sent = {r.request_id: (r.endpoint, r.received_at, r.body) for r in log.collect()}
    quarantine = requests.split_requests(log, str(tmp_path / "split")).collect()
    clean = spark.read.parquet(str(tmp_path / "split" / "outcome=clean")).collect()
    assert sorted(r.request_id for r in quarantine + clean) == sorted(sent)
    assert {r.request_id: r.reason for r in quarantine} == {
        i: r.error for i, r in outcomes.items() if r.status == 500}
    assert all((r.endpoint, r.received_at, r.body) == sent[r.request_id] for r in quarantine + clean)


def test_cards_show_the_catalogue(spark, folder):
    built = catalog.build_catalog(spark, folder).selectExpr(
        "_id", "title", "description", "coalesce(speakers, '')", "coalesce(url, '')")
    assert rows_of_spark(catalog.talk_cards(spark, folder)) == rows_of_spark(built)
