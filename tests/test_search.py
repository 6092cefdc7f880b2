"""Free-text search against a plain scorer, and the request log for analysts."""

from __future__ import annotations

import hashlib
import hmac
import json
import math
from collections import Counter
from glob import glob

import pytest
import regex

from conftest import rows_of_spark
from helpers import write_sources
from lectern.operators.search import search, word_index
from lectern.plans.accounts import check_logins
from lectern.plans.catalog import enriched_talks
from lectern.plans.lookups import talks_by_tag
from lectern.plans.requests import request_outcomes, shareable_request_log
from lectern.plans.search import search_talk_text


def _words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def _search_plainly(queries: set[str], texts: dict[str, str]) -> set[tuple]:
    counts = {i: Counter(_words(t)) for i, t in texts.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    holders = Counter(w for c in counts.values() for w in c)
    out = set()
    for query in queries:
        scores = {}
        for i, c in counts.items():
            shared = set(_words(query)) & set(c)
            if shared:
                scores[i] = round(sum(
                    math.log(1 + (len(counts) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w]
                    / (c[w] + 0.3 + 0.9 * c.total() / mean) for w in sorted(shared)), 6)
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]
        out |= {(query, rank, i, score) for rank, (i, score) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_search_equals_a_plain_scorer(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r.id: " ".join(x for x in [r.title, r.speakers, r.description, *sorted(set(r.tags or []))] if x is not None)
             for r in enriched_talks(spark, folder).collect() if r.id is not None}
    ok = {r.request_id for r in talks_by_tag(spark, folder).collect() if r.status == 200}
    queries = set()
    for r in spark.read.parquet(f"{folder}/api_requests.parquet").collect():
        if r.endpoint == "get_talks_by_tag" and r.request_id in ok:
            tag = json.loads(r.body)["tag"]
            queries.add(tag if isinstance(tag, str) else json.dumps(tag))
    found = {tuple(r) for r in search_talk_text(spark, folder).collect()}
    expected = _search_plainly(queries, texts)
    assert {r[:3] for r in found} == {r[:3] for r in expected}
    assert sorted(r[3] for r in found) == pytest.approx(sorted(r[3] for r in expected), abs=2e-6)


def test_search_ignores_case_order_and_repeats(spark):
    documents = spark.createDataFrame([("1", "Élan vital, élan!"), ("2", "vital signs"), ("3", None), ("4", "")], "id string, text string")
    queries = spark.createDataFrame([("VITAL élan",), ("élan... vital vital",), ("elan",), ("?",)], "query string")
    rows = search(queries, word_index(documents)).collect()
    by_query = {q: [(r["rank"], r.id, r.score) for r in rows if r.query == q] for q in ["VITAL élan", "élan... vital vital"]}
    assert by_query["VITAL élan"] == by_query["élan... vital vital"] and [r[1] for r in by_query["VITAL élan"]] == ["1", "2"]
    assert len(rows) == 4


def test_shareable_log_has_no_credentials(spark, sf001, tmp_path):
    key, target = str(tmp_path / "key"), str(tmp_path / "log")
    log = {r.request_id: r for r in shareable_request_log(spark, sf001, target, key).collect()}
    source = {r.request_id: r for r in spark.read.parquet(f"{sf001}/api_requests.parquet").collect()}
    outcomes = {r.request_id: (r.status, r.error) for r in request_outcomes(spark, sf001).collect()}
    logins = {r.request_id: r for r in check_logins(spark, sf001).collect()}
    stored = spark.read.parquet(key).first()
    secret = bytes(b ^ 0x36 for b in stored.inner)
    assert log.keys() == source.keys()
    for i, r in log.items():
        assert (r.endpoint, r.received_at) == (source[i].endpoint, source[i].received_at)
        if r.endpoint == "login":
            email = logins[i].email
            assert (r.status, r.error, r.body) == (logins[i].status, logins[i].error, None)
            assert r.account == (email and hmac.new(secret, email.encode(), hashlib.sha256).hexdigest())
        else:
            assert (r.status, r.error, r.account) == (*outcomes[i], None)
            assert r.body == source[i].body
    written = b"".join(open(f, "rb").read() for f in glob(f"{target}/part-*"))
    for account in spark.read.parquet(f"{sf001}/accounts.parquet").collect():
        assert account.password.encode() not in written and account["_id"].encode() not in written
    again = shareable_request_log(spark, sf001, str(tmp_path / "again"), key)
    assert {r.request_id: r.account for r in again.collect()} == {i: r.account for i, r in log.items()}


def test_bodies_with_credentials_are_cleared_whatever_the_endpoint(spark, tmp_path):
    # Made-up requests for this test.
    bodies = ['{"tag": "a", "password": null}', '{"\\u0065mail": "x@example.com"}', '{"tag": {"email": 1}}', '["email"]', '{"email": ', "", None]
    folder = write_sources(spark, str(tmp_path / "in"), {}, [(i, "get_talks_by_tag", None, b) for i, b in enumerate(bodies)])
    rows = rows_of_spark(shareable_request_log(spark, folder, str(tmp_path / "out"), str(tmp_path / "key")).select("request_id", "body"))
    assert rows == sorted([(i, None if i < 2 else b) for i, b in enumerate(bodies)], key=repr)
