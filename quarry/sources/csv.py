"""CSV file readers, thin wrappers over Spark's CSV source with fixed dialects.

These read real files. For CSV that already sits in a table as one row per
line (file name, line number, text), see :mod:`quarry.sources.lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """Comma CSV with a header line; column types inferred from the values.

    Inference costs one extra pass over the files; pass an explicit schema
    with :func:`read_csv_raw` plus casts when the types are known.
    """
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True, **options)


def read_csv_positional(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = ",", **options
) -> DataFrame:
    """Headerless quoted CSV, every column text, named by position.

    Empty fields (quoted or not) are NULL, short rows are padded with NULLs
    and extra fields are dropped, as Spark's permissive parser does.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return spark.read.csv(path, sep=sep, quote='"', header=False, schema=schema, **options)


def read_csv_raw(spark: SparkSession, path: str, sep: str = ";", **options) -> DataFrame:
    """Quoted CSV with a header line, every column text, no inference pass.

    Duplicate or blank header names are made unique by Spark (``seats2``,
    ``_c3``); dotted names survive, so quote column names when using them.
    """
    return spark.read.csv(path, sep=sep, quote='"', header=True, inferSchema=False, **options)
