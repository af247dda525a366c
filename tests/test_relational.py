"""Relational operators on small hand-made rows, and the tutorial and registry
jobs against DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as R
from quarry.plans import registry, tutorial
from tests.oracle import assert_same

EMPLOYEES = [
    ("Berget", 96, 5200.0, "Apple"),
    ("Bianka", 34, 7100.5, "Microsoft"),
    ("Cally", 97, 7100.5, "Microsoft"),
    ("Dov", 95, 3000.0, "Apple"),
    (None, 41, 1000.0, "Acme"),
    ("Eun", 99, 900.0, None),
]
SCHEMA = "name string, age int, salary double, company string"


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame(EMPLOYEES, SCHEMA)


def test_senior_filter_orders_by_salary(spark, staff):
    out = R.sql_over_views(
        spark, "SELECT name FROM employee WHERE Age > 95 ORDER BY salary DESC", {"employee": staff}
    )
    assert [r.name for r in out.collect()] == ["Cally", "Berget", "Eun"]


def test_top_per_group_breaks_ties_and_keeps_null_groups(staff):
    out = {r.company: (r.name, r.salary) for r in R.top_per_group(staff, "company", "salary", ["name"]).collect()}
    assert out["Apple"] == ("Berget", 5200.0)
    assert out["Acme"] == (None, 1000.0)
    assert out[None] == ("Eun", 900.0)
    assert out["Microsoft"][1] == 7100.5 and out["Microsoft"][0] in {"Bianka", "Cally"}


def test_top_per_group_all_null_values_gives_a_row_name(spark):
    df = spark.createDataFrame([("x", None, "a"), ("x", None, "b")], "k string, v double, n string")
    row = R.top_per_group(df, "k", "v", ["n"]).collect()[0]
    assert row.v is None and row.n in {"a", "b"}


def test_lookup_semi_and_anti_split_the_table(spark, staff):
    lookup = R.lookup_values(spark, tutorial.LOOKUP_NAMES, "name")
    inside = R.broadcast_semi(staff, lookup, "name", broadcast=True)
    outside = R.broadcast_anti(staff, lookup, "name", broadcast=True)
    assert sorted(r.name for r in inside.collect()) == ["Berget", "Bianka", "Cally"]
    assert sorted((r.name or "") for r in outside.collect()) == ["", "Dov", "Eun"]
    assert inside.count() + outside.count() == staff.count()


def test_not_in_keeps_nulls(staff):
    kept = R.filter_not_in(staff, "name", tutorial.LOOKUP_NAMES)
    assert sorted((r.name or "") for r in kept.collect()) == ["", "Dov", "Eun"]


def test_equals_second_entry(staff):
    assert [r.name for r in R.filter_equals(staff, "name", tutorial.LOOKUP_NAMES[1]).collect()] == ["Bianka"]


def test_counters_cover_absent_values(staff):
    out = {r.company: r.employee_count for r in
           R.count_matches(staff, "company", ["Apple", "Microsoft", "Nope"], "company", "employee_count").collect()}
    assert out == {"Apple": 2, "Microsoft": 2, "Nope": 0}


def test_counters_take_one_scan(staff):
    plan = R.count_matches(staff, "company", ["Apple", "Microsoft"], "c", "n")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1


def test_concat_reduce_orders_and_handles_empty(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "v string")
    assert R.concat_reduce(df, "v").collect()[0].joined == "a,b"
    empty = spark.createDataFrame([(None,)], "v string")
    assert R.concat_reduce(empty, "v").collect()[0].joined is None


def test_number_rows_is_a_gapless_global_order(spark):
    rows = [(i % 7 * 1.0 if i % 5 else None,) for i in range(200)]
    df = spark.createDataFrame(rows, "salary double").repartition(5)
    out = R.number_rows(df, [F.col("salary").desc_nulls_last()]).collect()
    pos = sorted(r.pos for r in out)
    assert pos == list(range(1, 201))
    by_pos = [r.salary for r in sorted(out, key=lambda r: r.pos)]
    non_null = [s for s in by_pos if s is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(s is None for s in by_pos[len(non_null):])


def test_sort_without_keys_is_identity(staff):
    assert R.sort_rows(staff) is staff


def test_top_k_plans_take_ordered(staff):
    plan = R.top_k(staff, "salary", 2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_pair_others_counts(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    assert R.pair_others(df, "id").count() == 6


def test_filter_and_hash_matches_murmur3(spark):
    df = spark.createDataFrame([("x", " 4", "s"), (None, "08", "t"), ("y", "6.0", "u"), ("z", "3", "v")],
                               "name string, semester string, sup string")
    out = {r.sup: r.hashed_name for r in R.filter_and_hash(df, "semester", 3, "name", ["sup"]).collect()}
    assert set(out) == {"s", "t"}
    assert out["t"] == 42
    assert out["s"] == murmur3_32(b"x", 42)


def murmur3_32(data: bytes, seed: int) -> int:
    """Reference MurmurHash3 x86 32-bit, returned as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    # Spark hashes each trailing byte as its own (signed) block.
    for b in data[n:]:
        k = (b if b < 128 else b - 256) & 0xFFFFFFFF
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_course_pairs_match_duckdb(spark, small_dir):
    assert_same(registry.course_pairs(spark, small_dir), small_dir, registry.COURSE_PAIRS_SQL)


def test_enrollment_stamp_uses_the_pinned_clock(spark, small_dir):
    import datetime as dt

    clock = dt.datetime(2024, 9, 1, 8, 30, 15)
    out = registry.enrollment_stamp(spark, small_dir, as_of=clock)
    rows = out.select("load_date", "load_ts").distinct().collect()
    assert [(r.load_date, r.load_ts) for r in rows] == [(clock.date(), clock)]
    assert out.count() == spark.read.parquet(f"{small_dir}/enrollments.parquet").count()


def test_employees_sorted_positions(spark, odd_dir):
    out = tutorial.employees_sorted(spark, odd_dir)
    n = spark.read.parquet(f"{odd_dir}/employees.parquet").count()
    rows = sorted(out.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, n + 1))
    sal = [r.salary for r in rows]
    present = [s for s in sal if s is not None]
    assert present == sorted(present, reverse=True) and all(s is None for s in sal[len(present):])


def test_first_rows_sample_is_bounded(spark, small_dir):
    assert registry.first_rows_sample(spark, small_dir, n=1000).count() == 1000
    assert registry.first_rows_sample(spark, small_dir, n=10**7).count() == 5000


def test_student_schema_bind_quarantines_bad_semesters(spark, odd_dir, tmp_path):
    path = str(tmp_path / "q")
    out = registry.student_schema_bind(spark, odd_dir, quarantine_path=path)
    bad = spark.read.parquet(path)
    raw = spark.read.parquet(f"{odd_dir}/students.parquet")
    assert out.count() == raw.count()
    assert out.schema["semester"].dataType.simpleString() == "int"
    texts = {r.raw_semester for r in bad.collect()}
    assert "" in texts and "6.0" in texts and " 4" not in texts and "08" not in texts
    nulls_kept = raw.where(F.col("semester").isNull()).count()
    assert out.where(F.col("semester").isNull()).count() == nulls_kept + bad.count()


def test_counters_ride_on_a_write(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("ab",), ("a",), (None,), ("",)], "v string")
    observed, counters = R.observe_matches(df, "v", ["a", "x"])
    observed.write.parquet(str(tmp_path / "out"))
    assert counters.get == {"a": 2, "x": 0} and spark.read.parquet(str(tmp_path / "out")).count() == 5
    observed, counters = R.observe_matches(df, "v", ["a", "b"], predicate="contains")
    assert observed.count() == 5 and counters.get == {"a": 3, "b": 1}


@pytest.mark.parametrize("limit", ["-1", "10485760"])
def test_shuffled_anti_join_reads_rows_once(spark, limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        df = spark.range(40).select(F.when(F.col("id") % 4 > 0, F.col("id") % 10).alias("k"), F.lit("x").alias("__key"), F.col("id"))
        lookup = spark.createDataFrame([(1,), (2,), (None,), (1,)], "n long")
        found = R.broadcast_anti(df.drop("__key"), lookup, "k", lookup_col="n")
        assert found.columns == ["k", "id"]
        assert sorted(r.id for r in found.collect()) == [i for i in range(40) if i % 4 == 0 or i % 10 not in (1, 2)]
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Range (0, 40") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
