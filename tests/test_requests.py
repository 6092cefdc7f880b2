"""Request-driven jobs against a plain Python reading of the endpoint rules."""

from __future__ import annotations

import collections
import json
import math

import duckdb
import pytest

from lectern.plans import accounts, lookups, notes, requests, tags

REQUIRED = {"get_talks_by_tag": ["tag"], "get_watch_next_by_idx": ["id"], "get_all_tags": [],
            "login": ["email", "password"], "add_note": ["id", "video", "nota"]}


def _number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, float) and x.is_integer() and "e" not in repr(x):
        return str(int(x)) if abs(x) < 1e15 else repr(x)
    return x if isinstance(x, str) else (None if x is None or isinstance(x, (dict, list)) else str(x))


def expected_outcome(endpoint, body):
    """``(error, fields)`` for one request, following the service's validation rules."""
    if body is None or body == "":
        b = {}
    else:
        try:
            b = json.loads(body)
        except ValueError:
            return "malformed_json", {}
    if not isinstance(b, dict):
        return "malformed_json", {}
    fields = {f: _text(b.get(f)) for f in REQUIRED[endpoint]}
    for f in REQUIRED[endpoint]:
        x = b.get(f)
        if x is None or x == "" or x is False or (_number(x) and x == 0):
            return f"missing_{f}", fields
        if isinstance(x, (dict, list)):
            return f"invalid_{f}", fields
    if endpoint == "get_talks_by_tag":
        for f, default in [("page", 1), ("doc_per_page", 10)]:
            x = b.get(f)
            if x is None or (_number(x) and x == 0):
                fields[f] = default
            elif _number(x) and x > 0 and float(x).is_integer():
                fields[f] = int(x)
            else:
                return f"invalid_{f}", fields
    return None, fields


@pytest.fixture(scope="module")
def log(odd_dir):
    rows = duckdb.connect().execute(f"""
        select request_id, any_value(endpoint), any_value(body), any_value(received_at), count(*)
        from '{odd_dir}/api_requests.parquet' group by 1 order by 1""").fetchall()
    return [(rid, ep, body, at.replace(tzinfo=None), n) for rid, ep, body, at, n in rows]


def test_talks_by_tag_pages(spark, odd_dir, log):
    con = duckdb.connect()
    postings = collections.defaultdict(list)
    for tag, i in con.execute(f"""select distinct tag, id from '{odd_dir}/tags.parquet'
                                 where tag is not null and id in (select id from '{odd_dir}/talks.parquet')
                                 order by tag, id""").fetchall():
        postings[tag].append(i)
    expected = set()
    for rid, ep, body, _, _ in log:
        if ep != "get_talks_by_tag":
            continue
        err, f = expected_outcome(ep, body)
        if err:
            expected.add((rid, 500, err, None, None))
            continue
        size, page = f["doc_per_page"], f["page"]
        ids = postings.get(f["tag"], [])[size * (page - 1): size * page]
        expected |= {(rid, 200, None, k + 1, i) for k, i in enumerate(ids)} or {(rid, 200, None, None, None)}
    got = {tuple(r) for r in lookups.talks_by_tag(spark, odd_dir).collect()}
    assert got == expected


def test_watch_next_and_logins_and_notes(spark, odd_dir, log):
    con = duckdb.connect()
    talk_ids = {r[0] for r in con.execute(f"select id from '{odd_dir}/talks.parquet' where id is not null").fetchall()}
    accts = dict(con.execute(f"select _id, password from '{odd_dir}/accounts.parquet'").fetchall())
    taken = {r[0] for r in con.execute(f"select _id from '{odd_dir}/notes.parquet'").fetchall()}
    exp_next, exp_login, exp_notes = set(), set(), set()
    for rid, ep, body, _, _ in log:
        err, f = expected_outcome(ep, body) if ep in REQUIRED else (None, {})
        if ep == "get_watch_next_by_idx":
            known = f.get("id") if not err and f.get("id") in talk_ids else None
            exp_next.add((rid, 500 if err else 200, err, known))
        elif ep == "login":
            if err:
                exp_login.add((rid, 500, err, f.get("email")))
            else:
                ok = accts.get(f["email"]) == f["password"]
                exp_login.add((rid, 200 if ok else 404, None if ok else "no_match", f["email"]))
        elif ep == "add_note":
            if err:
                exp_notes.add((rid, 500, err, f.get("id")))
            elif f["id"] in taken:
                exp_notes.add((rid, 500, "duplicate_id", f["id"]))
            else:
                taken.add(f["id"])
                exp_notes.add((rid, 200, None, f["id"]))
    assert {(r.request_id, r.status, r.error, r.talk_id) for r in lookups.watch_next(spark, odd_dir).collect()} == exp_next
    assert {tuple(r) for r in accounts.check_logins(spark, odd_dir).collect()} == exp_login
    assert {tuple(r) for r in notes.add_notes(spark, odd_dir).collect()} == exp_notes


def test_hourly_volume(spark, odd_dir, log):
    expected = collections.Counter()
    errors, copies = collections.Counter(), collections.Counter()
    for rid, ep, body, at, n in log:
        key = (ep, at.replace(minute=0, second=0, microsecond=0))
        expected[key] += 1
        errors[key] += expected_outcome(ep, body)[0] is not None
        copies[key] += n - 1
    got = {(r.endpoint, r.hour): (r.requests, r.errors, r.redeliveries)
           for r in requests.endpoint_hourly_volume(spark, odd_dir).collect()}
    assert got == {k: (v, errors[k], copies[k]) for k, v in expected.items()}


def test_approximate_reports_within_bounds(spark, sf01, odd_dir):
    from lectern.plans.lookups import approx_tag_search_counts
    con = duckdb.connect()
    rows = con.execute(f"select request_id, any_value(endpoint), any_value(body) from '{sf01}/api_requests.parquet' "
                       "group by 1").fetchall()
    counts = collections.Counter()
    for _, ep, body in rows:
        if ep == "get_talks_by_tag":
            err, f = expected_outcome(ep, body)
            if not err:
                counts[f["tag"]] += 1
    n = sum(counts.values())
    got = {r.tag: r.est_searches for r in approx_tag_search_counts(spark, sf01).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n and abs(got[t] - counts[t]) <= 0.001 * n for t in got)

    q = {r.tag: r for r in tags.approx_view_quantiles_by_tag(spark, odd_dir).collect()}
    truth = collections.defaultdict(list)
    for tag, _, v in con.execute(f"""
        with v as (select id, max(TRY_CAST(NULLIF(regexp_extract(regexp_replace(viewedCount, '^\\s+|\\s+$', '', 'g'),
                   '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS BIGINT)) c from '{odd_dir}/related_videos.parquet' group by id)
        select distinct t.tag, t.id, v.c from '{odd_dir}/tags.parquet' t join v on t.id = v.id
        where t.tag is not null and v.c is not null and t.id in (select id from '{odd_dir}/talks.parquet')""").fetchall():
        truth[tag].append(v)
    for tag, values in truth.items():
        values = sorted(values)
        k = len(values)
        r = q[tag]
        assert r.counted == k
        for est, p in [(r.p50, 0.5), (r.p90, 0.9)]:
            target = math.ceil(p * k)
            ranks = [i + 1 for i, x in enumerate(values) if x == est]
            assert any(abs(rank - target) <= max(0.01 * k, 0) + 1e-9 for rank in ranks)

    est = {r.day: r.est_emails for r in accounts.approx_distinct_login_emails_daily(spark, sf01).collect()}
    exact = {r.day: r.emails for r in accounts.login_outcomes_daily(spark, sf01).collect() if r.emails}
    for day, e in exact.items():
        assert abs(est[day] - e) <= 0.05 * e


def test_watch_next_lists_equal_catalogue_documents(spark, odd_dir):
    from lectern.plans import catalog
    from conftest import canon
    docs = {r["_id"]: canon(r.related_videos) for r in catalog.build_catalog(spark, odd_dir).collect()
            if r["_id"] is not None}
    answered = [r for r in lookups.watch_next(spark, odd_dir).collect() if r.talk_id is not None]
    assert answered
    for r in answered:
        assert canon(r.related_videos) == docs[r.talk_id]


def test_single_request_forms_match_the_catalogue(spark, odd_dir):
    from lectern.plans import catalog
    from conftest import canon
    docs = {r["_id"]: r for r in catalog.build_catalog(spark, odd_dir).collect() if r["_id"] is not None}
    got = [tuple(canon(v) for v in r) for r in lookups.watch_next_for_talk(spark, odd_dir).orderBy("position").collect()]
    fields = ["related_id", "title_rel", "speakers_rel", "url_rel", "description_rel", "duration_rel",
              "url_img_rel", "tags_rel"]
    expected = [tuple([i + 1] + [canon(getattr(e, f)) for f in fields]) for i, e in enumerate(docs["7"].related_videos or [])]
    assert got == expected
    page = lookups.talk_page_for_tag(spark, odd_dir).orderBy("position").collect()
    for r in page:
        d = docs[r["_id"]]
        assert (r.title, r.speakers, r.url, r.viewedCount, r.tags) == (d.title, d.speakers, d.url, d.viewedCount, d.tags)
    assert [r.position for r in page] == list(range(1, len(page) + 1))
