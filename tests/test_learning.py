"""Learning jobs judged on held-out talks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import write_sources
from lectern.operators import tags as tg
from lectern.plans import learning
from lectern.plans.catalog import resolved_recommendations
from lectern.sources.tables import Sources


def test_tag_suggestions_do_no_worse_than_popularity_on_held_out_talks(spark, sf01):
    src = Sources(spark, sf01)
    texts = learning.talk_texts(src)
    postings = tg.tag_members(src.table("tags", ["id", "tag"]), src.table("talks", ["id"])).where(
        F.col("tag").isNotNull())
    held = learning.held_out()
    train = postings.where(~held)
    test_ids = postings.where(held).select("id").distinct()
    fitted = learning.fit_tag_suggester(texts.where(~held), train)
    suggested = learning.suggest_tags(fitted, texts.join(test_ids, "id", "left_semi"))
    n = test_ids.count()
    hits = suggested.join(postings, ["id", "tag"], "left_semi").select("id").distinct().count() / n
    common = [r.tag for r in train.groupBy("tag").count().orderBy(F.desc("count"), "tag").limit(3).collect()]
    baseline = postings.where(held & F.col("tag").isin(common)).select("id").distinct().count() / n
    assert hits >= baseline - 0.05


@pytest.mark.parametrize("decides, limit", [(True, 0.5), (False, 1.05)])
def test_view_counts_are_learned_where_tags_decide_them(spark, tmp_path, decides, limit):
    # Made-up talks: a third carry one tag, which multiplies the count by a thousand or means nothing.
    rnd = random.Random(5)
    ids = [str(i) for i in range(900)]
    tagged = {i for i in ids if rnd.random() < 0.33}
    views = {i: (1_000_000 if i in tagged else 1_000) if decides else int(math.exp(rnd.gauss(10, 2))) for i in ids}
    folder = write_sources(spark, str(tmp_path), {
        "talks": [(i, f"s{i}") for i in ids], "details": [(i, None, None, None, str(rnd.randrange(300, 2_000)), None, None, "2020-01-01") for i in ids],
        "tags": [(i, None, None, t) for i in ids for t in rnd.sample([f"t{n}" for n in range(40)], 3) + ["hit"] * (i in tagged)],
        "related_videos": [(i, None, "1", "s1", None, None, str(views[i])) for i in ids]})
    predicted = {r.id: r.predicted_views for r in learning.predict_view_counts(spark, folder).collect()}
    assert predicted.keys() == {i for i in ids if i[-1] in "05"} and all(0 <= p < math.inf for p in predicted.values())
    known = [math.log1p(v) for i, v in views.items() if i not in predicted]
    mean = sum(known) / len(known)

    def error(guess) -> float:
        return math.sqrt(sum((guess(i) - math.log1p(views[i])) ** 2 for i in predicted) / len(predicted))

    assert error(lambda i: math.log1p(predicted[i])) <= limit * error(lambda i: mean)


def test_learned_watch_next_suggests_unseen_talks(spark, sf001):
    rows = learning.learned_watch_next(spark, sf001).collect()
    assert rows
    known = {(r.id, r.target_id) for r in resolved_recommendations(spark, sf001).collect()}
    assert not {(r.id, r.candidate) for r in rows} & known
    seen = set()
    for r in rows:
        assert r.id != r.candidate and 1 <= r.rank <= 5
        assert (r.id, r.rank) not in seen
        seen.add((r.id, r.rank))
