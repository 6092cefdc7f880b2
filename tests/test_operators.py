"""Skew-safe joins and distributed numbering, checked against plain computations."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from conftest import rows_of_spark
from lectern.operators.joins import lookup_join
from lectern.operators.ordering import first_per_key, number_rows


def _facts(spark):
    # One key holds most rows, as the most recommended talk does; some keys are null.
    rows = [(i, "hot" if i % 3 else f"k{i % 17}") for i in range(3000)] + [(10_000 + i, None) for i in range(50)]
    return spark.createDataFrame(rows, "n bigint, k string").repartition(7)


def test_lookup_join_equals_plain_join(spark):
    facts = _facts(spark)
    lookup = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k2", "two")], "k string, v string")
    for how in ["left", "inner", "left_semi", "left_anti"]:
        salted = lookup_join(facts, lookup, ["k"], how, min_rows=100)
        plain = facts.join(lookup, ["k"], how)
        assert rows_of_spark(salted.select(*plain.columns)) == rows_of_spark(plain), how


def test_lookup_join_with_several_rows_per_hot_key(spark):
    facts = _facts(spark)
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 3)], "k string, p int")
    salted = lookup_join(facts, lookup, ["k"], "inner", min_rows=100)
    assert rows_of_spark(salted) == rows_of_spark(facts.join(lookup, ["k"]))


def test_lookup_join_spreads_rows_without_a_key(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        facts = spark.createDataFrame([(i, None if i % 10 else "a") for i in range(2000)], "n int, k string")
        lookup = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
        joined = lookup_join(facts, lookup, ["k"], "left", min_rows=300)
        tasks = collections.Counter(r[0] for r in joined.where("k is null").select(F.spark_partition_id()).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks.total() == 1800 and max(tasks.values()) < 600


def test_number_rows_spreads_a_hot_group(spark):
    rows = [("hot" if i % 4 else f"g{i % 5}", f"{i:05d}") for i in range(4000)] + [(None, "z1"), (None, "z2")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = number_rows(df, order=["v"], group=["g"], name="pos", size_name="n", partitions=13).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.pos, r.v, r.n))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1)), g
        assert [v for _, v, _ in items] == sorted(v for _, v, _ in items), g
        assert {n for _, _, n in items} == {len(items)}, g


def test_number_rows_descending_without_groups(spark):
    df = spark.createDataFrame([(i % 50, str(i)) for i in range(500)], "score int, id string")
    got = number_rows(df, order=[F.col("score").desc(), F.col("id").asc()], partitions=9).collect()
    expected = sorted(((r.score, r.id) for r in got), key=lambda x: (-x[0], x[1]))
    assert [(r.score, r.id) for r in sorted(got, key=lambda r: r.position)] == expected


def test_first_per_key_keeps_null_keys(spark):
    df = spark.createDataFrame([("1", "b"), ("1", "a"), ("1", None), (None, "x"), (None, "y")], "id string, v string")
    got = sorted(first_per_key(df, ["id"], [F.col("v").asc_nulls_last()], keep_null_keys=True).collect(),
                 key=lambda r: (r.id or "", r.v))
    assert [(r.id, r.v) for r in got] == [(None, "x"), (None, "y"), ("1", "a")]
