"""Run a named report or job over a lake folder from the command line.

    python -m postlake tag_leaderboard /data/lake --out /data/out/leaderboard
    spark-submit --py-files postlake.zip postlake/__main__.py refresh_silver /data/lake
    python -m postlake --list

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (or JSON Lines with ``--format json``), replacing that folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from postlake.plans import jobs, reports


def named_queries() -> dict:
    """Every public function of (spark, root) in the report and job modules, by name."""
    found = {}
    for module in (reports, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    queries = named_queries()
    parser = argparse.ArgumentParser(prog="postlake", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="report or job name")
    parser.add_argument("root", nargs="?", help="lake folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(queries.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in queries or not args.root:
        parser.error(f"give a query name ({len(queries)} known, see --list) and a lake folder")
    spark = SparkSession.builder.appName(f"postlake-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.root)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
