"""Shards: gapless slots, stable growth, and every row in place, odd rows included."""

from __future__ import annotations

from collections import Counter

import pytest
from metroflow.llm.sharding import USUAL_JUMPS, jump_shard, write_shards
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, shard string, slot string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i}", "clash", None) for i in range(3000)]
    odd = [(None, "no id", None, None), (None, None, None, None), (7, "text 7", None, None), (8, "", None, None), (9, "long " * 200_000, None, None)]
    hot = [(5, "same", None, None)] * 1500  # one row repeated until it is a third of the table
    return spark.createDataFrame(rows + odd + hot, SCHEMA).repartition(6)


def test_every_row_has_a_slot_of_its_own(docs):
    got = write_shards(docs, 8).collect()
    assert Counter(tuple(r.doc) for r in got) == Counter(tuple(r) for r in docs.collect())
    slots: dict[int, list[int]] = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert len({r.shard for r in got if r.doc.doc_id == 5}) == 1


def test_a_new_shard_only_takes_rows_into_itself(spark):
    counts = [1, 2, 3, 8, 9, USUAL_JUMPS + 1, USUAL_JUMPS + 2, 300]
    keys = spark.range(6000).select(*[jump_shard(F.col("id"), n).alias(f"n{n}") for n in counts])
    rows = keys.collect()
    for n, larger in zip(counts, counts[1:]):
        assert all(r[f"n{larger}"] == r[f"n{n}"] or r[f"n{larger}"] >= n for r in rows)
    for n in (2, 3, 8, 9):
        sizes = Counter(r[f"n{n}"] for r in rows)
        assert len(sizes) == n and max(sizes.values()) < 1.2 * 6000 / n
    assert len({r.n300 for r in rows}) == 300


def test_keys_that_jump_very_often_still_arrive(spark, monkeypatch):
    keys = spark.range(2000)
    whole = [r[0] for r in keys.select(jump_shard(F.col("id"), 50)).collect()]
    monkeypatch.setattr("metroflow.llm.sharding.USUAL_JUMPS", 2)
    assert [r[0] for r in keys.select(jump_shard(F.col("id"), 50)).collect()] == whole


def test_no_rows(spark):
    assert write_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
