"""Run one job from the command line.

    python -m hirescope <job> <tables_dir> [--show N] [--output PATH]
    spark-submit --py-files hirescope.zip -m hirescope ...

The session comes from ``SparkSession.builder.getOrCreate()``, so the master,
memory and ``spark.checkpoint.dir`` are whatever the launcher configured (the
web UI stays off unless ``--ui`` is given: batch jobs need no server). With
``--output`` the result is written as Parquet (replacing the folder);
otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hirescope.plans import jobs
from hirescope.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="hirescope", description="Run one posting analytics job.")
    parser.add_argument("job", choices=sorted(registry), metavar="job", help="job name, e.g. top_categories")
    parser.add_argument("tables_dir", help="folder holding postings.parquet, posting_updates.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"hirescope-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
