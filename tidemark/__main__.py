"""Run one ready-made query over a folder of landed tables and write its result.

    python -m tidemark QUERY TABLES OUTPUT [--master local[8]] [--format parquet]

QUERY is a function of ``tidemark.runs`` (``python -m tidemark --list``
names them), TABLES the folder of landed ``<table>.parquet`` files and
OUTPUT a new folder for the result.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import runs
from .session import build_session


def query_names() -> list[str]:
    """Every ready-made run: public functions of ``tidemark.runs`` taking (spark, base)."""
    return sorted(name for name, f in inspect.getmembers(runs, inspect.isfunction)
                  if f.__module__ == runs.__name__ and not name.startswith("_")
                  and list(inspect.signature(f).parameters) == ["spark", "base"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    names = query_names()
    if args.list:
        print("\n".join(names))
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("QUERY, TABLES and OUTPUT are required")
    if args.query not in names:
        parser.error(f"unknown query {args.query!r}; --list names them")
    spark = build_session(master=args.master, app_name=f"tidemark-{args.query}")
    result = getattr(runs, args.query)(spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
