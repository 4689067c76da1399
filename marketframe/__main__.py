"""Run one job from the command line and write its result.

    python -m marketframe plans.market.sector_trends /data/tables /data/out/sector_trends

The job is named by its module path under ``marketframe`` and function name;
it receives the session and the tables folder, and its result is written as
parquet to the output path, which must not exist yet.  Add ``--csv`` to write
CSV with a header instead.
"""

from __future__ import annotations

import argparse
import importlib

from marketframe.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marketframe")
    parser.add_argument("job", help="module path and function, e.g. plans.market.sector_trends")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of parquet")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    if not module_name.startswith("plans."):
        parser.error("jobs live in marketframe.plans: plans.<module>.<function>")
    job = getattr(importlib.import_module(f"marketframe.{module_name}"), func_name)
    spark = build_session(app_name=f"marketframe-{func_name}")
    result = job(spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.csv:
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
