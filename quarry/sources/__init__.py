"""Table sources: generated ranges, files, folders of files, lines, LIBSVM, JDBC."""

from quarry.sources.csv import read_csv_inferred, read_csv_positional, read_csv_raw
from quarry.sources.directory import list_files, read_table_directory
from quarry.sources.jdbc import read_jdbc
from quarry.sources.tables import generate_rows, read_json_lines, read_named, read_table, read_text_lines

__all__ = [
    "generate_rows",
    "list_files",
    "read_csv_inferred",
    "read_csv_positional",
    "read_csv_raw",
    "read_jdbc",
    "read_json_lines",
    "read_named",
    "read_table",
    "read_table_directory",
    "read_text_lines",
]
