"""Run one query over a folder of input tables and write its result.

    spark-submit --master yarn tunestack/__main__.py fact_songplays /data/inputs /data/out/songplays
    python -m tunestack daily_activity /data/inputs /tmp/daily --format csv

Query names are the functions of :mod:`tunestack.queries`; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tunestack import queries
from tunestack.session import build_session


def available() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    found = available()
    parser = argparse.ArgumentParser(prog="tunestack", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("inputs", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in found or not args.inputs or not args.output:
        parser.error("give a known query name, an input folder and an output path")
    spark = build_session(app_name=f"tunestack-{args.query}")
    result = found[args.query](spark, args.inputs)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
