"""Column helpers: lenient count parsing, durations, years and request-body rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lectern.functions import parsing
from lectern.operators import requests as rq_ops


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_count_is_lenient(spark):
    values = ["12", " 12 ", "-5", "+7", "12.7", "1e3", "1,234", "n/a", "", "9" * 20, None, "—", "3."]
    assert _one(spark, values, parsing.parse_count) == [12, 12, -5, 7, 12, None, None, None, None, None, None,
                                                       None, None]


def test_count_outcomes(spark):
    values = ["12", "12.7", "9" * 20, "n/a", None, ""]
    assert _one(spark, values, parsing.count_parse_outcome) == [
        "integer", "truncated", "out_of_range", "unparsable", "null", "unparsable"]


def test_duration_and_year(spark):
    assert _one(spark, ["600", " 75 ", "4:05", "12:30", "1:2", "abc", None], parsing.parse_duration_seconds) == [
        600, 75, 245, 750, None, None, None]
    assert _one(spark, ["2019-05-01T10:00:00Z", "2019-05-01", " 2020-01-01 10:00:00+00:00", "unknown", "19-01",
                        None], parsing.publish_year) == [2019, 2019, 2020, None, None, None]


# Bodies below are made up for the test: each exercises one validation rule.
BODIES = [
    (1, "get_talks_by_tag", '{"tag": "x"}', None),
    (2, "get_talks_by_tag", '{"tag": ""}', "missing_tag"),
    (3, "get_talks_by_tag", '{"tag": 0}', "missing_tag"),
    (4, "get_talks_by_tag", '{"tag": "0"}', None),
    (5, "get_talks_by_tag", '{"tag": {"a": 1}}', "invalid_tag"),
    (6, "get_talks_by_tag", '{"tag": "x", "page": -1}', "invalid_page"),
    (7, "get_talks_by_tag", '{"tag": "x", "page": 1.5}', "invalid_page"),
    (8, "get_talks_by_tag", '{"tag": "x", "doc_per_page": "ten"}', "invalid_doc_per_page"),
    (9, "get_talks_by_tag", '{"tag": "x", "page": 0, "doc_per_page": null}', None),
    (10, "get_talks_by_tag", "{bad", "malformed_json"),
    (11, "get_talks_by_tag", "[]", "malformed_json"),
    (12, "get_talks_by_tag", None, "missing_tag"),
    (13, "get_watch_next_by_idx", '{"id": 123}', None),
    (14, "get_watch_next_by_idx", '{"id": false}', "missing_id"),
    (15, "get_watch_next_by_idx", '{"id": [1]}', "invalid_id"),
    (16, "login", '{"password": "p"}', "missing_email"),
    (17, "login", '{"email": "a@b", "password": ""}', "missing_password"),
    (18, "add_note", '{"id": "n", "video": "7"}', "missing_nota"),
    (19, "get_all_tags", "null", "malformed_json"),
    (20, "get_all_tags", "", None),
    (21, "get_talks_by_tag", '{"tag": "x", "page": 2.0}', None),
    (22, "get_talks_by_tag", '{"tag": "x"} junk', "malformed_json"),
    (23, "get_talks_by_tag", '{"tag": "x"}}', "malformed_json"),
    (24, "get_talks_by_tag", '{"tag": "x"}{"tag": "y"}', "malformed_json"),
    (25, "get_talks_by_tag", '{"tag": "x"},"y"] ', "malformed_json"),
    (26, "get_talks_by_tag", '{"tag": "x", "tag": ""}', "missing_tag"),
    (27, "get_talks_by_tag", ' {"tag": "", "tag": "x"}\n', None),
    (28, "get_talks_by_tag", '{"tag": "x", "page": 99999999999999999999}', None),
]


def test_validation_rules(spark):
    df = spark.createDataFrame([(i, e, b) for i, e, b, _ in BODIES], "request_id bigint, endpoint string, body string")
    got = {r.request_id: r.error for r in rq_ops.validate(df).collect()}
    assert got == {i: err for i, _, _, err in BODIES}


def test_scalars_become_text_and_paging_defaults(spark):
    df = spark.createDataFrame([(1, "get_watch_next_by_idx", '{"id": 123}')], "request_id bigint, endpoint string, body string")
    assert rq_ops.validate(df, "get_watch_next_by_idx").first()["id"] == "123"
    df = spark.createDataFrame([(1, "get_talks_by_tag", '{"tag": "t", "page": 0}'),
                                (2, "get_talks_by_tag", '{"tag": "t", "page": 3, "doc_per_page": 4}')],
                               "request_id bigint, endpoint string, body string")
    got = {r.request_id: (r.page, r.doc_per_page) for r in rq_ops.validate(df, "get_talks_by_tag").collect()}
    assert got == {1: (1, 10), 2: (3, 4)}


@pytest.mark.parametrize("text,expected", [(" Tech ", "tech"), ("ÉCOLE", "école")])
def test_fold_text(spark, text, expected):
    assert _one(spark, [text], parsing.fold_text) == [expected]
