"""Command line: run the model or one named query over an input folder.

    python -m berthwise run INPUTS [--store DIR]          run every stage, store every table
    python -m berthwise query NAME INPUTS [--store DIR] [--show N] [--out DIR]
    python -m berthwise list                              list the query names
"""

from __future__ import annotations

import argparse
import inspect
import sys

from berthwise.plans import queries


def query_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="berthwise")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run every stage from raw inputs to the stored report")
    run.add_argument("inputs")
    run.add_argument("--store", help="folder for the stored tables (default: under spark.checkpoint.dir)")
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name", choices=query_names())
    q.add_argument("inputs")
    q.add_argument("--store")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0

    from berthwise.session import get_session

    extra = {"berthwise.store.dir": args.store} if args.store else {}
    spark = get_session(**extra)
    if args.command == "run":
        report = queries.positions_to_report(spark, args.inputs)
        print(f"report rows: {report.count()}")
        return 0
    df = getattr(queries, args.name)(spark, args.inputs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
