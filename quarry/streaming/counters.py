"""Running counters over a stream of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarry.operators.relational import count_matches


def stream_counts(stream: DataFrame, col: str, values: Sequence[str], key_name: str, count_name: str) -> DataFrame:
    """The listed-value counters of a streaming DataFrame, kept up to date as
    files arrive. Write it with ``outputMode('complete')``."""
    return count_matches(stream, col, values, key_name, count_name)
