"""Relational databases through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Read one database table, in parallel over a numeric column's range.

    With ``column``, bounds and ``num_partitions`` Spark issues one query per
    stride of the range, so each partition is read by its own task; the
    bounds only shape the strides, rows outside them are still read. Driver
    class, user and password go through ``options``.
    """
    if column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and num_partitions")
        return spark.read.jdbc(
            url,
            table,
            column=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=options,
        )
    return spark.read.jdbc(url, table, properties=options)
