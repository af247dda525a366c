"""Named jobs over the registry, tutorial, export, gene, document, LIBSVM and
order-processing tables. Each job takes a session and the folder holding the
tables as ``<name>.parquet`` and returns a DataFrame."""
