"""Command line: run one job over a folder of tables and write its result.

    python -m batchworks JOB --tables DIR --out DIR [--format csv|parquet] [--gap-minutes N]

The result replaces whatever ``--out`` held (headed CSV by default). The
session comes from ``spark-submit`` or, when run directly, a local one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from batchworks import jobs
from batchworks.sources.files import write_csv, write_table


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="batchworks")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("--tables", required=True, help="folder holding the inputs as <table>.parquet, .csv, .jsonl or .txt")
    parser.add_argument("--out", required=True, help="output folder, replaced")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--gap-minutes", type=int, help="inactivity that ends a session (user_sessions)")
    args = parser.parse_args(argv)
    job, settings = available_jobs()[args.job], {}
    if args.gap_minutes is not None:
        if "gap_minutes" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --gap-minutes")
        settings["gap_minutes"] = args.gap_minutes
    spark = SparkSession.builder.appName(f"batchworks-{args.job}").getOrCreate()
    result = job(spark, args.tables, **settings)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        write_table(result, args.out)


if __name__ == "__main__":
    main()
