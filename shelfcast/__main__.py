"""Run one job from the command line.

    spark-submit --py-files shelfcast.zip shelfcast/__main__.py daily_sales /data/tables \\
        --output /data/out/daily_sales

Without ``--output`` the first rows are printed. The session is the one
``spark-submit`` (or ``pyspark``) configures; settings such as
``spark.checkpoint.dir`` come from there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelfcast.plans import (
    cleaning,
    demand,
    evaluation,
    features,
    forecasting,
    ingest,
    marts,
    promotion,
    quality,
    retrain,
    streaming_jobs,
)

MODULES = (cleaning, demand, evaluation, features, forecasting, ingest, marts, promotion,
           quality, retrain, streaming_jobs)


def available_jobs() -> dict:
    """Public job functions of the plans modules, by name; other parameters keep their defaults."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="shelfcast", description="Run a shelfcast job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder with one Parquet dataset per input table")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfcast-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
