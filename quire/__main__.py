"""Run one job from the command line.

    python -m quire MODULE:JOB TABLES_DIR [--out PATH] [--format parquet|json|csv] [--show N]

MODULE is the full name of the module that holds the job, as in
``quire.plans.lakehouse:refresh_lakehouse_layers``.  Without ``--out`` the first
rows are printed.  Writes and checkpoints go under ``spark.checkpoint.dir`` (set
it to shared storage on a cluster).
"""

from __future__ import annotations

import argparse
from importlib import import_module

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="quire", description="Run one job on Spark.")
    parser.add_argument("job", help="MODULE:JOB, e.g. quire.plans.lakehouse:refresh_lakehouse_layers")
    parser.add_argument("tables_dir", help="folder with one Parquet table per input")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    module, _, name = args.job.partition(":")
    job = getattr(import_module(module), name)
    result = job(SparkSession.builder.appName(f"quire-{name}").getOrCreate(), args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.format(args.format).save(args.out))
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
