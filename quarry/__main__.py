"""Command-line entry point: ``python -m quarry --path DIR [options]``.

Builds a session from the options, runs the tutorial, the gene substring job
and the dependency discovery over the tables in ``--path`` and prints the
elapsed time of each.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quarry.plans.runs import main_entry


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("--path", required=True, help="folder holding the tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master; by default local[<cores>]")
    parser.add_argument("--cores", type=int, default=4, help="cores for a local master")
    parser.add_argument("--partitions", type=int, default=None, help="shuffle partitions (default 2 x cores)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("quarry").master(args.master or f"local[{args.cores}]")
    builder = builder.config("spark.sql.shuffle.partitions", str(args.partitions or 2 * args.cores))
    builder = builder.config("spark.sql.adaptive.enabled", "true").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    for row in main_entry(spark, args.path).collect():
        print(f"{row['job']}: {row['result_rows']} rows in {row['elapsed_ms']} ms")
    spark.stop()


if __name__ == "__main__":
    main()
