"""Run one job from the command line.

    python -m tejado JOB TABLE_DIR OUTPUT_DIR [--format parquet|csv|json] [--show N]

JOB is a job name such as city_summary or listings_final_job (``--list``
prints them all); TABLE_DIR holds the stored tables as ``<name>.parquet``. The
job's result is written to OUTPUT_DIR. Spark settings come from spark-submit
or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tejado.plans import (
    cards, catalog, crawls, exports, fetches, gaps, market, pages, pricing, properties, records, refresh, sales, snapshot,
)
from tejado.streaming import jobs as streams

MODULES = (cards, catalog, crawls, exports, fetches, gaps, market, pages, pricing, properties, records, refresh, sales, snapshot, streams)


def jobs() -> dict:
    """Every public job taking (spark, table_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "table_dir"] and inspect.signature(fn).return_annotation == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tejado", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("table_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            summary = ((fn.__doc__ or '').strip().splitlines() or [''])[0]
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in available or not args.table_dir or not args.output_dir:
        parser.error("give a job from --list, a table folder and an output folder")
    spark = SparkSession.builder.appName(f"tejado {args.job}").getOrCreate()
    result = available[args.job](spark, args.table_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output_dir)
    if args.show:
        spark.read.format(args.format).option("header", True).load(args.output_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
