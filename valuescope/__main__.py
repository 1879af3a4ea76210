"""Command line: ``python -m valuescope <command> --tables DIR [options]``.

Commands:
  build    write the wide table (CSV), the line-item table and rejected symbols under --out;
           with --documents and --prices, the wide table and rejected symbols from two download folders
  screen   print the common stocks passing the selected screens (all nine by default)
  refresh  append wide rows of downloaded symbols without a result to --store
"""

from __future__ import annotations

import argparse
import datetime as dt

from valuescope import jobs
from valuescope.operators.screens import SCREENS
from valuescope.plans import build, refresh
from valuescope.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="valuescope")
    parser.add_argument("command", choices=["build", "screen", "refresh"])
    parser.add_argument("--tables", help="folder with the raw Parquet tables")
    parser.add_argument("--documents", help="folder with one document per symbol, for build")
    parser.add_argument("--prices", help="folder with one price file per symbol, for build")
    parser.add_argument("--out", help="output folder for build")
    parser.add_argument("--store", help="results store for refresh")
    parser.add_argument("--as-of", default="2026-12-31", help="snapshot date, yyyy-MM-dd")
    parser.add_argument("--filters", nargs="*", choices=sorted(SCREENS), help="screens to combine")
    parser.add_argument("--any", action="store_true", help="pass any selected screen instead of all")
    parser.add_argument("--positive-only", action="store_true", help="also require PE, PB and PEG above 0")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    from_folders = args.command == "build" and args.documents and args.prices
    if not args.tables and not from_folders:
        parser.error("pass --tables, or --documents and --prices to build")
    as_of = dt.date.fromisoformat(args.as_of)
    spark = build_session(args.master)
    tables = jobs.Tables(spark, args.tables)
    if args.command == "build":
        if not args.out:
            parser.error("build needs --out")
        paths = build.build_from_folders(spark, args.documents, args.prices, args.out) if from_folders else \
            build.build_all(tables.rows, tables.eod_prices, tables.listings, args.out, as_of)
        for name, path in paths.items():
            print(f"{name}: {path}")
    elif args.command == "screen":
        job = jobs.screen_any if args.any else jobs.screen_all
        passing = job(spark, args.tables, as_of, args.filters, args.positive_only).orderBy("symbol").cache()
        passing.show(passing.count(), False)
    else:
        if not args.store:
            parser.error("refresh needs --store")
        out = refresh.incremental_refresh(spark, tables.rows, tables.eod_prices, tables.file_listing, args.store)
        print(f"appended {out.count()} rows")


if __name__ == "__main__":
    main()
