"""Run one job over a folder of landed tables from the command line.

    python -m profileflow JOB TABLES_DIR [--out PATH] [--show N] [--root PATH] [--topic PATH] [--namespace NAME]
    spark-submit --py-files profileflow.zip profileflow/__main__.py JOB TABLES_DIR ...

With ``--out`` the result is written as Parquet to PATH; otherwise ``--show``
rows are printed. The session comes from the usual Spark configuration, and
``spark.checkpoint.dir`` must name shared storage for jobs that write. With
``--root``, the streaming producer and consumer keep what they write under PATH
and go on from there the next time.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from profileflow import jobs

# Jobs whose name in this module differs from the job name.
_ALIASES = {"read_topic": "read_topic_job", "ensure_table": "ensure_table_job"}

# Functions of that module that read inputs for jobs and are none themselves.
_READERS = {"landed_topic", "landed_topic_stream"}

# Options that only some jobs take.
_LOCATIONS = {
    "root": "folder in which the job keeps its table, topic and checkpoint from run to run",
    "topic": "folder of a published topic to consume instead of the landed messages",
    "namespace": "catalog namespace of the kept table",
}


def available_jobs() -> dict:
    """Job name to function, for every public job; those take ``(spark, tables_dir)``, and some take locations."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in _READERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and set(params[2:]) <= set(_LOCATIONS):
            out[name] = fn
    for alias, target in _ALIASES.items():
        out[alias] = out.pop(target)
    return out


def main(argv: list[str] | None = None) -> int:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="profileflow", description="Run a profileflow job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    for name, meaning in _LOCATIONS.items():
        parser.add_argument(f"--{name}", help=meaning)
    args = parser.parse_args(argv)
    job = table[args.job]
    locations = {name: getattr(args, name) for name in _LOCATIONS if getattr(args, name)}
    if unknown := set(locations) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = SparkSession.builder.appName(f"profileflow-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **locations)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
