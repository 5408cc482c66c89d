"""Run one job and write its result.

    python -m weir readings.sensor_hourly_levels /data/tables /data/out/hourly
    spark-submit weir/__main__.py lines.sensor_line_parse /data/tables /data/out/readings

The job is ``<module>.<function>`` from :mod:`weir.plans`; the result is written to the
output folder (Parquet by default), which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weir", description="Run one job of weir.plans and write its result.")
    parser.add_argument("job", help="module.function, e.g. readings.sensor_hourly_levels")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    args = parser.parse_args(argv)
    module, name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"weir.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"weir {args.job}").getOrCreate()
    job(spark, args.tables).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
