"""Command line: ``python -m reviewkit QUERY DATA_DIR [--out PATH] [--show N]``,
or ``python -m reviewkit --list`` for the names and purposes of all queries.

Runs a named query (see ``reviewkit.plans.queries`` and
``reviewkit.plans.streams``) over a folder of input tables and either
writes the result as Parquet to ``--out`` or prints the first rows.
"""

from __future__ import annotations

import argparse

from reviewkit.plans import queries, streams
from reviewkit.session import build_session


def available() -> dict:
    """Every named query: name to function of (spark, data_dir)."""
    found = {}
    for module in (queries, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and name[0].islower() and name.isidentifier() and name != "available"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        import sys
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name, fn in available().items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    parser = argparse.ArgumentParser(prog="reviewkit")
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    fn = getattr(queries, args.query, None) or getattr(streams, args.query, None)
    if fn is None or args.query.startswith("_"):
        parser.error(f"unknown query {args.query}")
    spark = build_session(args.master)
    df = fn(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
