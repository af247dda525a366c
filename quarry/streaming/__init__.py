"""Jobs on tables that keep growing, as streaming DataFrames.

:mod:`quarry.streaming.distinct_counts` counts different rows of a feed that
repeats itself and comes late. :mod:`quarry.streaming.counters` keeps the
listed-value counters of :func:`quarry.operators.relational.count_matches`.
"""
