"""Whole runs: the tutorial in order, and the main job sequence with timings."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.plans import exports, genes, registry, svm, tutorial

Job = Callable[[SparkSession, str], DataFrame]

# The tutorial's demonstrations, in the order they are presented.
TUTORIAL_STEPS: list[tuple[str, Job]] = [
    ("number_phrases", tutorial.number_phrases),
    ("number_phrase_concat", tutorial.number_phrase_concat),
    ("tuple_constants", tutorial.tuple_constants),
    ("senior_salary_top10", tutorial.senior_salary_top10),
    ("top_salaries", tutorial.top_salaries),
    ("company_top_earners", tutorial.company_top_earners),
    ("listed_names_in", tutorial.listed_names_in),
    ("listed_names_not_in", tutorial.listed_names_not_in),
    ("listed_name_equals", tutorial.listed_name_equals),
    ("company_counters", tutorial.company_counters),
    ("date_null_demo", registry.date_null_demo),
    ("student_greetings", registry.student_greetings),
    ("tree_accuracy", svm.tree_accuracy),
]


def _run(spark: SparkSession, steps: list[tuple[str, Job]], folder: str) -> DataFrame:
    out = []
    for i, (name, job) in enumerate(steps, start=1):
        t0 = time.perf_counter()
        # Everything is computed and written nowhere; a mere count would let
        # Spark leave out columns, sorts and aggregates.
        seen = Observation()
        job(spark, folder).observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
        out.append((i, name, int(seen.get.get("rows", 0)), int((time.perf_counter() - t0) * 1000)))
    return spark.createDataFrame(out, "step int, job string, result_rows bigint, elapsed_ms bigint")


def tutorial_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every tutorial demonstration in order over the folder's tables;
    one row per step with its result size and elapsed milliseconds."""
    return _run(spark, TUTORIAL_STEPS, folder)


def main_entry(spark: SparkSession, folder: str) -> DataFrame:
    """The main sequence: the tutorial, then the gene substring job and the
    dependency discovery over the exported files, each timed."""
    steps: list[tuple[str, Job]] = [
        ("tutorial", lambda s, f: tutorial_run(s, f)),
        ("gene_lcs", genes.gene_lcs),
        ("ind_discovery", exports.ind_discovery),
    ]
    return _run(spark, steps, folder)
