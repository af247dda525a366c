"""Column-level functions: text parsing, formatting, dates and NULL handling."""

from quarry.functions.scalars import (
    append_constants,
    bind_schema,
    fill_nulls,
    format_records,
    null_flags,
    parse_int32,
    shift_date,
    stamp_rows,
    stringify,
    strip_blanks,
)

__all__ = [
    "append_constants",
    "bind_schema",
    "fill_nulls",
    "format_records",
    "null_flags",
    "parse_int32",
    "shift_date",
    "stamp_rows",
    "stringify",
    "strip_blanks",
]
