"""Run one job by name: ``python -m retailflow JOB RAW_FOLDER`` (or through
``spark-submit``). The session takes its settings from the submitting
environment; the job's result is computed in full and its row count printed.

``--store FOLDER`` keeps the tables of the nightly run in that folder, so that the
next run goes on from them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from retailflow.plans import approx, customers, facts, incremental, loading, nightly, profiling, quality, reports, streams
from retailflow.plans.context import JobContext

MODULES = (facts, incremental, customers, nightly, loading, profiling, quality, reports, approx, streams)


def jobs() -> dict:
    """Every job function ``(spark, raw_folder) -> DataFrame`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters) == ["spark", "raw_folder"]:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="retailflow", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("raw_folder", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    parser.add_argument("--store", help="folder of the kept tables (nightly_warehouse_refresh only)")
    args = parser.parse_args()
    if args.store and args.job != "nightly_warehouse_refresh":
        parser.error("--store goes with nightly_warehouse_refresh")
    spark = SparkSession.builder.appName(f"retailflow-{args.job}").getOrCreate()
    if args.store:
        result = nightly.run_open_nights(JobContext.open(spark, args.raw_folder, args.job, args.store))
    else:
        result = available[args.job](spark, args.raw_folder)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
