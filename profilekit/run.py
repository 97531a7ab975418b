"""Run one named job and store its result.

    spark-submit --py-files profilekit.zip profilekit/run.py reports.dashboard_report_refresh /data/tables /data/out/report
    python -m profilekit.run streams.profile_erasure /data/tables /data/out/erased --master "local[8]"

The job is ``<module>.<function>`` of ``profilekit.plans``; it reads the tables
under ``tables_dir`` and its rows are written as Parquet to ``output``, which
must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profilekit.session import build_session


def resolve(name: str):
    """The job function ``profilekit.plans.<module>.<function>`` named ``module.function``."""
    module, _, function = name.partition(".")
    if not module or not function:
        raise ValueError(f"job must be <module>.<function>, not {name!r}")
    job = getattr(importlib.import_module(f"profilekit.plans.{module}"), function, None)
    if not callable(job):
        raise ValueError(f"no job {function!r} in profilekit.plans.{module}")
    return job


def run(spark: SparkSession, name: str, tables_dir: str, output: str, fmt: str = "parquet") -> DataFrame:
    """Run job ``name`` over ``tables_dir`` and write its rows to a new ``output``."""
    result = resolve(name)(spark, tables_dir)
    result.write.format(fmt).mode("errorifexists").save(output)
    return spark.read.format(fmt).load(output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="profilekit.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> of profilekit.plans, e.g. reports.users_by_nationality")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.job, args.tables_dir, args.output, args.format)


if __name__ == "__main__":
    main()
