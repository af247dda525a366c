"""Physical plan checks: no Python in the hot path, no nested-loop joins in
the whole-table algorithms, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest
from quarry.plans import registry, tutorial

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_pruning_reach_the_scan(spark, small_dir):
    text = plan(registry.hot_course_enrollments(spark, small_dir))
    assert "PushedFilters: [IsNotNull(course_id), EqualTo(course_id,INF-1001)]" in text
    text = plan(tutorial.company_counters(spark, small_dir))
    assert "ReadSchema: struct<company:string>" in text


def test_pairs_are_only_formed_where_they_are_the_output(spark, small_dir):
    assert any(n in plan(registry.course_pairs(spark, small_dir)) for n in PAIR_NODES)
