"""Reusable operators: dedupe, row index, counter deltas, quality checks, lookups."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metroflow.operators.counters import counter_deltas
from metroflow.operators.dedupe import first_per_key
from metroflow.operators.indexing import with_row_index
from metroflow.operators.lookups import checked_broadcast
from metroflow.operators.quality import Check, run_checks


def test_first_per_key_prefers_smallest_row_with_nulls_last(spark):
    rows = [("k", None, 1), ("k", 5, 9), ("k", 5, 2), ("j", None, None)]
    df = spark.createDataFrame(rows, "key string, a long, b long")
    got = {r.key: (r.a, r.b) for r in first_per_key(df, ["key"], ["a", "b"]).collect()}
    assert got == {"k": (5, 2), "j": (None, None)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=30), st.integers(1, 5))
def test_first_per_key_ignores_order_and_partitioning(spark, rows, parts):
    schema = "key long, v long"
    a = first_per_key(spark.createDataFrame(rows, schema), ["key"], ["v"]).collect()
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    b = first_per_key(spark.createDataFrame(shuffled, schema).repartition(parts), ["key"], ["v"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(0, 1000).repartition(7).withColumnRenamed("id", "x")
    idx = [r[0] for r in with_row_index(df, "i").select("i").collect()]
    assert sorted(idx) == list(range(1000))


def test_row_index_survives_other_file_splits(spark, scratch_dir):
    path = f"{scratch_dir}/rows"
    spark.range(0, 5000).repartition(6).write.parquet(path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    indexed = with_row_index(spark.read.parquet(path), "i")
    try:
        spark.conf.set(setting, "4096")
        rows = indexed.collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.i for r in rows) == sorted(r.id for r in rows) == list(range(5000))


def test_counter_deltas_reset_and_first_reading(spark):
    rows = [("d", 1, 100), ("d", 2, 150), ("d", 3, 5), ("d", 4, 25), ("e", 1, 7)]
    df = spark.createDataFrame(rows, "dev string, t long, c long")
    got = {(r.dev, r.t): r.delta for r in counter_deltas(df, ["dev"], "t", {"delta": "c"}).collect()}
    assert got == {("d", 1): None, ("d", 2): 50, ("d", 3): None, ("d", 4): 20, ("e", 1): None}


def test_quality_checks_count_planted_violations(spark):
    child = spark.createDataFrame([(1, 1), (2, None), (2, 999), (None, 7)], "id long, code long")
    parent = spark.createDataFrame([(1,), (7,)], "code long")
    checks = [
        Check("child", "id", "unique"),
        Check("child", "id", "not_null"),
        Check("child", "code", "relationships", "error", parent=("parent", "code")),
        Check("child", "code", "accepted_values", values=(1, 6)),
    ]
    got = {(r.check_name): (r.violations, r.status) for r in run_checks({"child": child, "parent": parent}, checks).collect()}
    assert got == {
        "unique": (1, "warn"),
        "not_null": (1, "warn"),
        "relationships": (1, "error"),
        "accepted_values": (2, "warn"),
    }


def test_checked_broadcast_respects_the_bound(spark):
    from plans import plan_text

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(10).join(checked_broadcast(spark.range(10), 100), "id")
        big = spark.range(1000).join(checked_broadcast(spark.range(1000), 100), "id")
        assert "BroadcastHashJoin" in plan_text(small)
        assert "BroadcastHashJoin" not in plan_text(big)
        assert big.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_counter_deltas_split_by_day_equal_the_plain_window(spark):
    import datetime as dt

    rows = []
    for dev in ("a", "b"):
        total = 0
        for h in range(0, 24 * 5, 5):
            total = 0 if (dev == "a" and h == 50) else total + h % 7 + 1
            rows.append((dev, dt.datetime(2021, 1, 1) + dt.timedelta(hours=h), total))
    df = spark.createDataFrame(rows, "dev string, t timestamp_ntz, c long")
    plain = counter_deltas(df, ["dev"], "t", {"d": "c"}).select("dev", "t", "d").collect()
    split = counter_deltas(df, ["dev"], "t", {"d": "c"}, split_by=F.to_date("t")).select("dev", "t", "d").collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))
    assert sum(1 for r in split if r.d is None) == 3
