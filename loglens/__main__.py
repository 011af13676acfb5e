"""Run one job from the command line.

    python -m loglens top_hosts /data/weblogs                 # prints the result
    python -m loglens top_hosts /data/weblogs --out /reports/top_hosts

``root`` is the folder holding the input tables as ``<table>.parquet``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from loglens.plans import (cluster_jobs, file_scans, log_reports, publish_jobs, report_jobs,
                           sketch_jobs, stream_jobs, text_reports)

MODULES = [log_reports, text_reports, cluster_jobs, file_scans, sketch_jobs, stream_jobs,
           publish_jobs, report_jobs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__) or name.startswith("_"):
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if required == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"loglens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if result.isStreaming:
        raise SystemExit(f"{args.job} returns a stream; use it from Python")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
