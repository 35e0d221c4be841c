"""Run a named query over a folder of tables.

    python -m gustline list
    python -m gustline run NAME --tables DIR [--out PATH] [--show N]

The Spark session comes from the environment (``spark-submit`` settings or
a local default).  Queries that write intermediate tables need
``spark.checkpoint.dir`` to name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gustline.plans.registry import named_queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gustline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    queries = named_queries()
    if args.command == "list":
        for name, query in sorted(queries.items()):
            doc = (query.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'list'")
    spark = SparkSession.builder.appName(f"gustline-{args.name}").getOrCreate()
    result = queries[args.name](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
