"""Command-line runner: ``python -m bistro JOB DATA_DIR [--out PATH] [--format parquet|csv] [--show N]``.

Runs one job of ``bistro.jobs`` over the folder holding the landed tables. With ``--out`` the result
is written (replacing the target); otherwise the first rows are printed. ``python -m bistro --list``
names every job. A SparkSession already configured by ``spark-submit`` is reused; otherwise a local
session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bistro import jobs


def available() -> dict[str, str]:
    """Job names with the first line of their description."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_"):
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            out[name] = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
    return out


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs the job and prints or writes its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="python -m bistro", description="Run a bistro job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    names = available()
    if args.list:
        for name, doc in sorted(names.items()):
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in names or not args.data_dir:
        parser.error("give a job name from --list and a data folder")

    from pyspark.sql import SparkSession

    from bistro.session import local_session
    from bistro.sources.files import write_csv, write_parquet

    spark = SparkSession.getActiveSession() or local_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        (write_csv if args.format == "csv" else write_parquet)(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
