"""Tag-set similarity against brute force on the odd-rows tables."""

from __future__ import annotations

import collections
import itertools
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from lectern.operators.similarity import candidate_sets, near_duplicate_pairs, rare_tags, smallest_ids, with_set_ids
from lectern.plans import similarity, tags


def _sets(folder):
    rows = duckdb.connect().execute(f"""
        select distinct t.id, t.tag from '{folder}/tags.parquet' t
        where t.tag is not null and t.id in (select id from '{folder}/talks.parquet' where id is not null)""").fetchall()
    sets = collections.defaultdict(set)
    for i, tag in rows:
        sets[i].add(tag)
    return sets


def test_near_duplicates_recall_and_precision(spark, odd_dir):
    sets = {k: v for k, v in _sets(odd_dir).items() if len(v) >= 3}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            truth[(a, b)] = j
    got = {(r.id_a, r.id_b): r.est_jaccard for r in similarity.near_duplicate_talks_by_tags(spark, odd_dir).collect()}
    must = {p for p, j in truth.items() if j >= 0.9}
    assert must <= set(got)
    for pair, est in got.items():
        a, b = pair
        assert a < b
        true = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert true >= 0.6 and abs(est - true) <= 0.1


def test_no_near_duplicate_is_missed(spark):
    # Made-up tags; a few random hashes of these sets are likely to differ.
    rows = [(f"{p}{side}", sorted(f"{p}-{i}" for i in range(n)), n) for p in (9287, 19027) for side, n in (("a", 10), ("b", 9))]
    found = near_duplicate_pairs(spark.createDataFrame(rows, "id string, tset array<string>, n int")).collect()
    assert sorted(map(tuple, found)) == [("19027a", "19027b", 0.9), ("9287a", "9287b", 0.9)]


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_near_duplicates_equal_brute_force_for_small_and_large_sets(spark, threshold):
    # Made-up sets of 1 to 16 tags: random ones, and copies with a few tags left out, added or swapped.
    rnd, tags = random.Random(3), [f"t{i:02}" for i in range(24)]
    sets = [set(rnd.sample(tags, rnd.randint(1, 16))) for _ in range(60)]
    sets += [(s - set(rnd.sample(sorted(s), min(len(s) - 1, rnd.randint(0, 2))))) | set(rnd.sample(tags, rnd.randint(0, 2))) for s in sets]
    rows = [(f"{i:03}", sorted(s), len(s)) for i, s in enumerate(sets)]
    found = near_duplicate_pairs(spark.createDataFrame(rows, "id string, tset array<string>, n int"), threshold).collect()
    pairs = [(a[0], b[0], len(set(a[1]) & set(b[1])) / len(set(a[1]) | set(b[1]))) for a, b in itertools.combinations(rows, 2)]
    assert sorted(map(tuple, found)) == [p for p in pairs if p[2] >= threshold]


def test_few_large_sets_share_several_rare_tags(spark):
    # Made-up sets of ten out of forty tags: many share one of their rarest tags, few share three.
    rnd = random.Random(4)
    sets = [(sorted(rnd.sample([f"t{i:02}" for i in range(40)], 10)),) for _ in range(400)]
    distinct = spark.createDataFrame(sets, "tset array<string>")

    def compared(width: int) -> int:
        meeting = rare_tags(distinct, 0.75, width).groupBy("key").count()
        return meeting.selectExpr("sum(count * (count - 1) / 2) AS pairs").first().pairs

    assert compared(3) < compared(1) / 4


def test_cooccurrence_jaccard_bounds(spark, sf001):
    for r in tags.tag_cooccurrence(spark, sf001).collect():
        assert r.tag_a < r.tag_b and 0 < r.jaccard <= 1 and r.shared >= 1


@pytest.mark.parametrize("hot", [{"hot_min_sets": 5, "max_hot_tags": 6}, {"hot_min_sets": 1, "max_hot_tags": 3}])
def test_top_similar_exact_when_hot_tags_are_pruned(spark, odd_dir, hot):
    from conftest import duck, rows_of_duck, rows_of_spark
    from lectern.operators.similarity import top_similar
    from lectern.plans.similarity import SIMILAR_TALKS_BY_TAGS_SQL, _sets
    got = rows_of_spark(top_similar(_sets(spark, odd_dir), 5, **hot))
    assert got == rows_of_duck(duck(odd_dir), SIMILAR_TALKS_BY_TAGS_SQL)


def test_candidates_grow_with_the_sets_not_with_their_pairs(spark):
    # Made-up sets: any two of 40 tags, so that every tag is common and 78 or more sets share one with each set.
    pairs = list(itertools.combinations([f"t{i:02}" for i in range(40)], 2))
    sets = spark.createDataFrame([(f"{i:03}", list(p), 2) for i, p in enumerate(pairs)], "id string, tset array<string>, n int")
    distinct = with_set_ids(smallest_ids(sets, 3)).withColumn("bmin", F.get("ids", 0))
    found = collections.Counter(r.a for r in candidate_sets(distinct, k=2, hot_min_sets=10).select("a").collect())
    # A set has three subsets, and each gives four sets at most.
    assert len(found) == len(pairs) and max(found.values()) <= 12
