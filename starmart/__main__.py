"""Command-line run of the whole warehouse job.

    python -m starmart --input RAW_DIR --output OUT_DIR [--no-validate] [--year 2024]

Builds and publishes the star tables, runs the quality checks (unless
``--no-validate``) and the year's insights, then prints the run summary.
``--charts`` is accepted for compatibility; charts are left to BI tools that
read the published insight tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmart.plans.job import WarehouseRun


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="folder holding the raw tables")
    p.add_argument("--output", required=True, help="folder for the star tables, checks and insights")
    p.add_argument("--no-validate", action="store_true", help="skip the quality checks")
    p.add_argument("--charts", action="store_true", help="accepted; no charts are drawn")
    p.add_argument("--year", type=int, default=2024)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("starmart").getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{args.output}/_checkpoints"))
    run = WarehouseRun(spark, args.input, args.output, year=args.year, validate=not args.no_validate).run()
    for r in run.summary().collect():
        print(f"{r.metric}\t{r.label if r.label is not None else ''}\t{r.value}")


if __name__ == "__main__":
    main()
