"""Command line: run one query or job over a tables folder, for example with spark-submit.

    spark-submit --py-files tunestar.zip -m tunestar plans.jobs.lake_star_build --tables /data/tables
    python -m tunestar plans.reports.daily_active_listeners --tables /data/tables --output /out/dal

The query is named by its module path below ``tunestar`` and function name.  Without ``--output``
the first rows are printed; with it the result is written as Parquet (or CSV with ``--format csv``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tunestar.sinks.csv import sink_csv


def resolve(name: str):
    """The query function ``tunestar.<module path>.<function>`` for a dotted name."""
    module_name, _, func_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a query as <module path>.<function>, got {name!r}")
    module = importlib.import_module(f"tunestar.{module_name}")
    return getattr(module, func_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunestar", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module path and function, such as plans.star.songplays_lake")
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tunestar {args.query}").getOrCreate()
    result = resolve(args.query)(spark, args.tables)
    if args.output is None:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        sink_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
