"""A folder of files as a set of tables, one table per file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.csv import read_csv_raw


def is_hidden(name: str) -> bool:
    """Names starting with ``_`` or ``.`` are bookkeeping files, not tables."""
    return name.startswith("_") or name.startswith(".")


def table_name(file_name: str) -> str:
    """The table a file holds: its name up to the last dot."""
    stem, dot, _ = file_name.rpartition(".")
    return stem if dot else file_name


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(file_name, full_path)`` of the visible files directly in ``path``.

    Uses the Hadoop file system of the session, so the folder may live on any
    storage the cluster can read. Not recursive; a missing folder is empty.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if not status.isFile():
            continue
        name = status.getPath().getName()
        if not is_hidden(name):
            out.append((name, status.getPath().toString()))
    return sorted(out)


def read_table_directory(
    spark: SparkSession,
    path: str,
    reader: Callable[[SparkSession, str], DataFrame] = read_csv_raw,
) -> dict[str, DataFrame]:
    """Each visible file directly in ``path`` as its own table, keyed by stem.

    Files are read separately because they have different schemas. Two files
    with the same stem are rejected.
    """
    tables: dict[str, DataFrame] = {}
    for name, full in list_files(spark, path):
        stem = table_name(name)
        if stem in tables:
            raise ValueError(f"two files hold table {stem!r}")
        tables[stem] = reader(spark, full)
    return tables
