"""Run one job from the command line, for example with spark-submit:

    spark-submit -m torque revenue_by_service /data/shop/raw --output /data/out/rbs

Without ``--output`` the first rows are printed. ``--param name=value`` passes
job parameters: numbers, true, false and lists in Python's notation, anything
else as text.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from torque import jobs


def parameter(text: str) -> tuple[str, object]:
    """Name and typed value of ``name=value``."""
    name, _, value = text.partition("=")
    try:
        return name, {"true": True, "false": False}.get(value.lower(), None) or ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, False if value.lower() == "false" else value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="torque", description="Run one workshop analytics job.")
    parser.add_argument("job", help="job name, as in torque.jobs")
    parser.add_argument("source_dir", help="folder holding the raw exports")
    parser.add_argument("--output", help="write the result here (Parquet) instead of printing it")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    params = dict(map(parameter, args.param))
    spark = SparkSession.builder.appName(f"torque-{args.job}").getOrCreate()
    result = job(spark, args.source_dir, **params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
