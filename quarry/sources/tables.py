"""Generic table sources: generated ranges and files in any Spark format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def generate_rows(spark: SparkSession, start: int, end: int, name: str = "id") -> DataFrame:
    """Consecutive integers ``start <= i < end`` as one ``bigint`` column.

    Generated in parallel by ``spark.range``; ``end <= start`` gives no rows.
    """
    return spark.range(start, max(start, end)).withColumnRenamed("id", name)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table stored as files (parquet, orc, json, text, csv, ...)."""
    return spark.read.format(fmt).options(**options).load(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType, names: list[str] | None = None) -> DataFrame:
    """Read text with one JSON object per line into the columns of ``schema``.

    Fields are found by name; a missing or null one is NULL, and others are
    ignored. No pass over the data is spent on guessing types. Text that is no
    such object, or a value of another type, fails the query rather than
    passing as NULL. Numbers may be NaN or infinite, as the words ``NaN``,
    ``Infinity`` and ``-Infinity``. ``names`` renames the columns in order.
    """
    table = spark.read.schema(schema).json(path, mode="FAILFAST")
    return table.toDF(*names) if names else table


def read_text_lines(spark: SparkSession, path: str, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Read every visible file of a folder as plain text, one row per line.

    ``file_col`` is the name of the file that the line is from. Lines end at a
    line feed, a carriage return or both; nothing else is changed, and an empty
    line is an empty text. Files whose names begin with ``_`` or ``.`` are
    skipped.
    """
    # The metadata has the name as in a URL, where a plus stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(path).select(name.alias(file_col), F.col("value").alias(line_col))


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
