"""Run one job from the command line.

    python -m sentiflow JOB DATA_DIR [--rows N] [--write PATH] [--master local[8]]

JOB is the name of a job function in ``sentiflow.plans`` (for example ``report_daily_sentiment``
or ``tune_sentiment_model``).  The result is shown, or written as parquet to a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from sentiflow.session import build_session

_MODULES = ("corpus_jobs", "feed_jobs", "model_jobs", "report_jobs", "stream_jobs")


def find_job(name: str):
    for module_name in _MODULES:
        module = importlib.import_module(f"sentiflow.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sentiflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--write", help="write the result as parquet to this new folder instead of showing it")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"no job named {args.job!r}")
    spark = build_session(args.master)
    try:
        result = job(spark, args.data_dir)
        if args.write:
            result.write.mode("errorifexists").parquet(args.write)
        else:
            result.show(args.rows, truncate=80)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
