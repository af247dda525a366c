"""The listed-value counters on a stream of parquet files."""

from __future__ import annotations
from quarry.streaming.counters import stream_counts


def test_stream_counts_match_batch_counts(spark, small_dir, tmp_path):
    events = spark.read.parquet(f"{small_dir}/events.parquet")
    folder = str(tmp_path / "incoming")
    events.repartition(3).write.parquet(folder)
    stream = spark.readStream.schema(events.schema).parquet(folder)
    counts = stream_counts(stream, "event_type", ["purchase", "error", "refund"], "event_type", "event_count")
    query = counts.writeStream.outputMode("complete").format("memory").queryName("event_counts").start()
    try:
        query.processAllAvailable()
        got = {r.event_type: r.event_count for r in spark.sql("SELECT * FROM event_counts").collect()}
    finally:
        query.stop()
    want = {t: events.where(events.event_type == t).count() for t in ["purchase", "error", "refund"]}
    assert got == want
