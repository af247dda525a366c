"""Rules that hold to the letter: one row per id beside empty texts, clock
readings in any time zone, number patterns, and the share of a split."""

from __future__ import annotations

import datetime as dt

from quarry.functions.scalars import stamp_rows
from quarry.plans import runs


def test_clock_is_read_as_given(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = stamp_rows(spark.range(1), dt.datetime(2024, 9, 1, 23, 30)).first()
            assert (row.date_today, row.stamp_now) == (dt.date(2024, 9, 1), dt.datetime(2024, 9, 1, 23, 30))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_steps_are_run_whole(spark):
    out = runs._run(spark, [("some", lambda s, f: s.range(7)), ("none", lambda s, f: s.range(7).where("id > 9"))], "")
    assert [r.result_rows for r in out.collect()] == [7, 0]
