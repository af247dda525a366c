"""quarry: table profiling and analysis jobs written as PySpark DataFrame plans.

The library discovers inclusion dependencies (candidate foreign keys) across
sets of tables, finds for every record the longest substring it shares with a
different record, trains and evaluates decision-tree classifiers on labelled
sparse vectors, and offers the relational building blocks those jobs use:
readers for CSV text, folders of files, LIBSVM lines and databases, filters,
lookup joins, per-group winners, counters, top-k and date and NULL handling.

Every operator is a plain function from DataFrames (and column names) to a
DataFrame. Operators never create a session, never print and never collect
table data to the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
