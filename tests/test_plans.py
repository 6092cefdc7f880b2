"""Physical plans: no Python row evaluation, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from lectern.operators.catalog import nested_recommendations
from lectern.plans import accounts, catalog, lookups, requests, tags
from lectern.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [catalog.build_catalog, tags.tag_view_ranking, lookups.talks_by_tag,
                                 lookups.watch_next, accounts.check_logins, requests.request_outcomes])
def test_no_python_or_cartesian_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(catalog.talk_view_counts(spark, sf001))
    assert "ReadSchema: struct<id:string,viewedCount:string>" in plan
    plan = _plan(lookups.watch_next_for_talk(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in plan


def test_recommendations_move_before_they_are_grouped(spark, sf001):
    related = Sources(spark, sf001).related_videos
    plan = _plan(nested_recommendations(catalog.enriched_talks(spark, sf001), related))
    # Plans are printed from their end: both steps of the last grouping stand before the exchange that feeds it.
    assert plan.index("partial_collect_list(") < plan.index("Exchange hashpartitioning(id")
