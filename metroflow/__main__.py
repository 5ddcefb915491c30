"""Run one job from the command line.

    python -m metroflow JOB DATA_DIR [--show N] [--output PATH]

Without ``--output`` the first N result rows are printed; with it the result
is written as Parquet to PATH (which must not exist yet). Spark settings come
from ``spark-submit`` / ``spark-defaults.conf``; ``spark.checkpoint.dir`` must
name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from metroflow.jobs import JOBS
from metroflow.sources.storage import claim_for_replace


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="metroflow", description="Run a metroflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"metroflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        claim_for_replace(spark, args.output)
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
