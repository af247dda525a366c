"""Row-wise operators built from Spark's own expressions (no Python UDFs)."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional sign followed by ASCII digits: the shape of a 32-bit integer text.
# ``\z`` is the very end; ``$`` would also match before a final line break.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with optional fraction and exponent (no NaN or infinity).
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{DECIMAL}\z"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_int32(col: Column) -> Column:
    """The integer value of a text, or NULL.

    After stripping white space the text must be an optional sign and ASCII
    digits whose value fits in 32 bits; anything else (``6.0``, ``n/a``, the
    empty string, ``99999999999``) gives NULL instead of an error.
    """
    s = strip_blanks(col)
    return F.when(s.rlike(INT_PATTERN), s.try_cast(T.IntegerType()))


def bind_schema(df: DataFrame, schema: T.StructType | Sequence[tuple[str, str]]) -> DataFrame:
    """Rename and type the columns of ``df`` by position.

    Column i of the input becomes field i of ``schema``. Values that do not
    convert become NULL (``try_cast``) rather than failing the job.
    """
    fields = (
        [(f.name, f.dataType) for f in schema.fields]
        if isinstance(schema, T.StructType)
        else list(schema)
    )
    if len(fields) != len(df.columns):
        raise ValueError(
            f"schema has {len(fields)} fields but the table has {len(df.columns)} columns"
        )
    cols = []
    for src, (name, dtype) in zip(df.columns, fields):
        c = F.col(f"`{src}`")
        cols.append(c.try_cast(dtype).alias(name))
    return df.select(*cols)


def stringify(df: DataFrame, cols: Iterable[str], suffix: str = "") -> DataFrame:
    """Render the listed columns as text (Spark's canonical rendering).

    Integers print in decimal, doubles as the shortest text that reads back as
    the same value with at least one fraction digit (``5200.0``), switching to
    scientific form from 10^7 (``1.0E7``). NULL stays NULL.
    """
    return df.withColumns({f"{c}{suffix}": F.col(c).cast("string") for c in cols})


def append_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Widen every row with literal columns (text, numbers, booleans)."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def format_records(df: DataFrame, template: str, cols: Sequence[str], name: str = "text") -> DataFrame:
    """Build text from a ``printf``-style template and row fields.

    A NULL field is written as ``null``, as string concatenation in the JVM
    does, instead of turning the whole text NULL.
    """
    return df.withColumn(name, F.format_string(template, *[F.col(c) for c in cols]))


def stamp_rows(
    df: DataFrame,
    as_of: _dt.datetime | None = None,
    date_col: str = "date_today",
    ts_col: str = "stamp_now",
) -> DataFrame:
    """Add the current calendar date and the current wall-clock timestamp.

    ``as_of`` pins the clock (a naive datetime read as wall-clock time), which
    makes the result reproducible; without it the query's start time is used.
    The timestamp column has no time zone (``timestamp_ntz``).
    """
    if as_of is None:
        ts = F.localtimestamp()
    else:
        # As text, so that no time zone comes into it.
        ts = F.lit(as_of.isoformat(sep=" ")).cast(T.TimestampNTZType())
    return df.withColumns({date_col: F.to_date(ts), ts_col: ts})


def shift_date(col: Column, days: int) -> Column:
    """The calendar date of ``col`` (a date or a zone-less timestamp) plus ``days``."""
    return F.date_add(F.to_date(col), days)


def fill_nulls(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in the listed columns whose type matches ``value``.

    A text fill touches only text columns; listed date or timestamp columns
    keep their NULLs, exactly as ``DataFrame.na.fill`` defines it.
    """
    return df.na.fill(value, subset=list(cols))


def null_flags(
    df: DataFrame,
    cols: Sequence[str],
    add_null: Mapping[str, T.DataType | str] | None = None,
    suffix: str = "_is_null",
) -> DataFrame:
    """Add typed all-NULL columns, and one boolean per listed column that is
    true exactly when its value is NULL (an empty string is not NULL)."""
    out = df
    if add_null:
        out = out.withColumns({n: F.lit(None).cast(t) for n, t in add_null.items()})
    return out.withColumns({f"{c}{suffix}": F.col(c).isNull() for c in cols})
