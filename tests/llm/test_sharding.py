"""Few keys move, weights hold, and slots have no gaps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.llm import sharding


def test_a_new_shard_only_takes(spark):
    df = spark.range(20_000).select(
        sharding.rendezvous_shard(F.col("id"), [1.0] * 5).alias("old"),
        sharding.rendezvous_shard(F.col("id"), [1.0] * 5 + [2.0]).alias("new"),
    )
    moved = df.where("old != new")
    assert {r.new for r in moved.select("new").distinct().collect()} == {5}
    assert abs(moved.count() - 20_000 * 2 / 7) < 500
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [1.0, 0.0])


@pytest.mark.parametrize("runs, copies", [(1024, 65_536), (3, 7)])
def test_slots_have_no_gaps(spark, monkeypatch, runs, copies):
    monkeypatch.setattr(sharding, "RUNS", runs)
    monkeypatch.setattr(sharding, "COPIES", copies)
    rows = [(i % 3, "same", 1) for i in range(300)] + [(None, None, i) for i in range(40)] + [(1, None, None)] * 9 + [(i, str(i), i) for i in range(200)]
    df = spark.createDataFrame(rows, "key int, text string, _size int").withColumn("shard", sharding.rendezvous_shard(F.col("key"), [1.0] * 4))
    out = sharding.number_within(df).collect()
    assert sorted(map(repr, ((r.key, r.text, r._size) for r in out))) == sorted(map(repr, rows))
    by_shard = {}
    for r in out:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.number_within(df.where("key > 999")).count() == 0
