"""Run one job from the command line.

    python -m coinlake JOB DATA_DIR [--output PATH] [--rows N]
    python -m coinlake JOB DATA_DIR --store PATH [--as-of TIME | --date DAY | --every INTERVAL]

``DATA_DIR`` holds the raw tables as ``<name>.parquet``. With ``--store`` the job
works on the tables that earlier runs left there: ``--as-of`` refreshes a mart from
its last hours on, ``--date`` names the day to ingest, and ``--every`` keeps a stream
running. With ``--output`` the result is written there as Parquet; otherwise the first
rows are printed. On a cluster, ship the package (``--py-files``) and submit this file
with ``spark-submit``; the session's own settings (master, checkpoint folder, sizing)
apply.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from coinlake.plans import queries, stored


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="coinlake", description="Run a coinlake job.")
    parser.add_argument("job", choices=sorted({*available, *stored.JOBS}))
    parser.add_argument("data_dir")
    parser.add_argument("--store", help="folder of the tables that stay between runs")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="refresh a stored mart as of this UTC time")
    parser.add_argument("--date", help="snapshot date to ingest (yyyy-MM-dd)")
    parser.add_argument("--every", help="keep a stream running and look for input at this interval")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    options = {k: v for k in ("as_of", "date", "every") if (v := getattr(args, k)) is not None}
    job = stored.JOBS.get(args.job) if args.store else available.get(args.job)
    if job is None:
        parser.error(f"{args.job} works {'without' if args.store else 'only with'} --store")
    if args.store:
        options["store"] = args.store
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    spark = SparkSession.builder.appName(f"coinlake-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
