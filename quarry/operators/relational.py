"""Relational operators: filters, lookup joins, per-group winners, counters,
global sorts and top-k, all as DataFrame plans that Catalyst optimises.

Conventions shared by every operator here:

* a NULL grouping key is a group of its own;
* NULL values rank below every value;
* lookups given as Python lists are tiny by construction and are broadcast;
  lookups given as DataFrames are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import parse_int32
from quarry.session import materialize

# ---------------------------------------------------------------- filters


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose text holds ``needle`` as a case-sensitive substring."""
    return df.where(F.col(col).contains(needle))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose value equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is one of ``values``; NULL never matches."""
    return df.where(F.col(col).isin(list(values)))


def filter_not_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is not one of ``values``, rows with NULL included.

    Plain ``NOT IN`` drops NULLs because it is unknown for them; a NULL is not
    in the list, so it is kept here. Together with :func:`filter_in` this
    splits the table exactly.
    """
    return df.where(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def sql_over_views(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view under its key and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def filter_and_hash(
    df: DataFrame,
    num_col: str,
    above: int,
    hash_col: str,
    keep: Sequence[str],
    out_col: str = "hashed_name",
) -> DataFrame:
    """Rows whose text column parses as an integer above ``above``, with
    ``hash_col`` replaced by its 32-bit Murmur3 hash (seed 42, NULL -> 42).

    Unparseable numbers drop the row instead of failing the job.
    """
    return df.where(parse_int32(F.col(num_col)) > above).select(
        F.hash(F.col(hash_col)).alias(out_col), *keep
    )


# ---------------------------------------------------------------- lookups


def _lookup_frame(spark: SparkSession, values: Sequence, name: str, dtype: T.DataType) -> DataFrame:
    schema = T.StructType([T.StructField(name, dtype, True)])
    return spark.createDataFrame([(v,) for v in values], schema)


def lookup_values(
    spark: SparkSession, values: Sequence, name: str, dtype: T.DataType | None = None
) -> DataFrame:
    """A one-column lookup table from a short Python list."""
    return _lookup_frame(spark, list(values), name, dtype or T.StringType())


def broadcast_semi(df: DataFrame, lookup: DataFrame, on: str, lookup_col: str | None = None,
                   broadcast: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``lookup`` (each row once).

    ``broadcast=True`` ships the lookup to every task (use it only for a
    lookup of known small size); otherwise Spark broadcasts it when its
    measured size is below the session's threshold and shuffles otherwise.
    """
    right = lookup.select(F.col(lookup_col or on).alias("__key")).distinct()
    if broadcast:
        right = F.broadcast(right)
    return df.join(right, F.col(on) == F.col("__key"), "left_semi")


def broadcast_anti(df: DataFrame, lookup: DataFrame, on: str, lookup_col: str | None = None,
                   broadcast: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``on`` value does not occur in ``lookup``; rows with
    a NULL value are kept, since NULL equals nothing."""
    right = lookup.select(F.col(lookup_col or on).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    if broadcast:
        return df.join(F.broadcast(right), F.col(on) == F.col("__key"), "left_anti")
    # Rows with a NULL key match nothing, wherever they are: a second key, which
    # differs among them alone, keeps them from meeting in one task.
    spread = F.when(F.col(on).isNull(), F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))).otherwise(F.lit(0))
    salted = df.withColumn("__salt", spread)
    right = right.withColumn("__none", F.lit(0).cast("long"))
    found = salted.join(right, (F.col(on) == F.col("__key")) & (F.col("__salt") == F.col("__none")), "left_anti")
    return found.drop("__salt")


def pair_others(df: DataFrame, id_col: str, left: str = "left_id", right: str = "right_id") -> DataFrame:
    """Every ordered pair of rows whose ids differ.

    The output has n(n-1) rows for n rows with distinct ids, so this is only
    meant for small tables; Spark plans it as a nested-loop join.
    """
    a = df.select(F.col(id_col).alias(left))
    b = df.select(F.col(id_col).alias(right))
    return a.join(b, F.col(left) != F.col(right), "inner")


# ---------------------------------------------------------------- aggregation


def concat_reduce(df: DataFrame, col: str, sep: str = ",", by: Sequence[str] = (), out: str = "joined") -> DataFrame:
    """Join the non-NULL values of ``col`` with ``sep`` in ascending order.

    One row per group of ``by`` (one row overall without it). A group without
    values gives NULL. Equal values are counted before they meet, so only the
    distinct ones are collected and sorted; the joined text of a group is one
    value, which is what the operation means.
    """
    counted = df.groupBy(*by, F.col(col).alias("__value")).agg(F.count(F.lit(1)).cast("int").alias("__n"))
    held = F.when(F.col("__value").isNotNull(), F.struct("__value", "__n"))
    runs = F.transform(
        F.array_sort(F.collect_list(held)),
        lambda run: F.array_join(F.array_repeat(run["__value"], run["__n"]), sep),
    )
    return counted.groupBy(*by).agg(F.when(F.count("__value") > 0, F.array_join(runs, sep)).alias(out))


def top_per_group(
    df: DataFrame,
    key: str,
    value: str,
    carry: Sequence[str],
) -> DataFrame:
    """Arg-max per group: one row per ``key`` with the largest ``value`` and
    the ``carry`` columns of a row holding it.

    NULL values rank below every number; a group whose values are all NULL
    returns NULL and the columns of one of its rows. Among tied rows the one
    with the largest ``carry`` values wins, so the answer is deterministic.
    Implemented as a ``max`` over a struct, which aggregates partially before
    the shuffle, so a hot group costs no more than any other.
    """
    packed = F.struct(
        F.col(value).isNotNull().alias("__has"),
        F.col(value).alias("__v"),
        *[F.col(c).alias(f"__c{i}") for i, c in enumerate(carry)],
    )
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(
        key,
        *[F.col(f"__best.__c{i}").alias(c) for i, c in enumerate(carry)],
        F.col("__best.__v").alias(value),
    )


def longest_per_group(df: DataFrame, key: str, col: str, length_col: str | None = None) -> DataFrame:
    """The longest non-NULL string of ``col`` per group, with its length in
    code points. Ties go to the largest string; an all-NULL group gives NULL."""
    packed = F.when(F.col(col).isNotNull(), F.struct(F.length(F.col(col)).alias("n"), F.col(col).alias("s")))
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(
        key,
        F.col("__best.s").alias(col),
        F.col("__best.n").cast("int").alias(length_col or f"{col}_length"),
    )


def _counters(col: str, values: Sequence[str], predicate: str) -> list[Column]:
    """For each listed value, the number of rows that equal or contain it."""
    c = F.col(col)
    hits = ((c == F.lit(v)) if predicate == "equals" else c.contains(F.lit(v)) for v in values)
    return [F.count_if(F.coalesce(hit, F.lit(False))) for hit in hits]


def observe_matches(
    df: DataFrame, col: str, values: Sequence[str], predicate: str = "equals"
) -> tuple[DataFrame, Observation]:
    """Let the counters of :func:`count_matches` ride on another action.

    Returns ``df`` unchanged but observed, and the observation. Once an action
    (a write, say) has read all of the returned table, ``observation.get`` has
    a count for each listed value; the table is not read a second time. Values
    must differ.
    """
    observation = Observation()
    return df.observe(observation, *(n.alias(v) for n, v in zip(_counters(col, values, predicate), values))), observation


def count_matches(
    df: DataFrame,
    col: str,
    values: Sequence[str],
    key_name: str,
    count_name: str,
    predicate: str = "equals",
) -> DataFrame:
    """One counter per listed value, filled in a single scan of ``df``.

    ``predicate`` is ``equals`` (exact, case-sensitive) or ``contains``
    (substring). Every listed value gets a row, 0 when absent; NULLs count
    nowhere. The scan ends in one global aggregate of ``len(values)`` sums,
    which is then unpivoted into rows.
    """
    aggs = [n.alias(f"__n{i}") for i, n in enumerate(_counters(col, values, predicate))]
    totals = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(v).alias(key_name), F.col(f"__n{i}").alias(count_name))
                     for i, v in enumerate(values)])
    return totals.select(F.inline(rows)).select(key_name, F.col(count_name).cast("bigint"))


# ---------------------------------------------------------------- ordering


def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Global sort by ``keys``; without keys the input is returned as is."""
    return df.orderBy(*keys) if keys else df


def top_k(df: DataFrame, col: str, k: int, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """The ``k`` rows with the highest ``col`` (NULLs last).

    Planned as ``TakeOrderedAndProject``: every task keeps its own top k and
    only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(F.col(col).desc_nulls_last(), *tie_break).limit(k)


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """At most ``n`` rows; arbitrary ones unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def number_rows(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Globally sort ``df`` and number the rows 1..n in that order.

    A window over the whole table would put every row in one task. Instead
    the rows are range-partitioned and sorted, each task numbers its own
    rows, and a table with one row per partition supplies the offset of each
    partition. A hash of the row is appended to the sort key so that a value
    shared by many rows is spread over several partitions.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ordered = df.withColumn("__spread", spread).orderBy(*order, F.col("__spread"))
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id())
    tagged = materialize(tagged)
    part = F.shiftright(F.col("__mid"), 33)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna({"__off": 0})
    local = F.col("__mid") - F.shiftleft(F.col("__part"), 33)
    numbered = tagged.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return numbered.select(
        (F.col("__off") + local + 1).cast("bigint").alias(pos_col), *df.columns
    )
