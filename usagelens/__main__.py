"""Run one named query over a folder of tables and write its result as parquet.

    python -m usagelens app_usage_daily /data/tables /data/out/app_usage_daily

With ``spark-submit``, ship the package with ``--py-files usagelens.zip`` and submit a
one-line script that calls ``usagelens.__main__.main()``. ``--list`` prints the query names.
The session comes from ``SparkSession.builder``, so submitted settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import queries


def available() -> dict:
    """Every query of ``usagelens.plans.queries``: public functions of (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == queries.__name__ \
                and params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="usagelens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to (parquet)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode for the output: errorifexists, overwrite, ...")
    args = parser.parse_args(argv)
    found = available()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.query and args.tables and args.out):
        parser.error("query, tables and out are required")
    if args.query not in found:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = SparkSession.builder.appName(f"usagelens-{args.query}").getOrCreate()
    found[args.query](spark, args.tables).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
