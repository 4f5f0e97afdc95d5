"""Command line: load, append, compact or export a catalog, or print its reports.

    python -m shelfscope load    --input DUMP_DIR --catalog ROOT
    python -m shelfscope append  --input DUMP_DIR --catalog ROOT
    python -m shelfscope compact --catalog ROOT
    python -m shelfscope export  --catalog ROOT --output NEW_DIR
    python -m shelfscope report  --catalog ROOT [--asin ASIN]

On a cluster, submit ``shelfscope/__main__.py`` with the package on
``--py-files`` and the same arguments.

``--input`` takes dump text files (a file, a folder or a glob); ``--lines``
takes a Parquet line table (file_name, line_no, line) instead. ``report``
prints the catalog-wide reports, preceded by the four product reports when
``--asin`` is given.
"""

from __future__ import annotations

import argparse
import sys

from shelfscope.plans import reports as R
from shelfscope.plans.printed import text_table
from shelfscope.session import build_session
from shelfscope.sources import catalog as C
from shelfscope.sources import maintenance as U
from shelfscope.sources.dump import read_dump_lines, read_dump_text
from shelfscope.sources.export import export_dump


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shelfscope")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("load", "append", "replace"):
        s = sub.add_parser(name, help=f"{name} a dump batch")
        src = s.add_mutually_exclusive_group(required=True)
        src.add_argument("--input", help="dump text files: a file, folder or glob")
        src.add_argument("--lines", help="a Parquet table of dump lines")
        s.add_argument("--catalog", required=True, help="catalog root folder")
        s.add_argument("--on-invalid", choices=("drop", "raise"), default="drop")
    c = sub.add_parser("compact", help="rewrite a catalog in few files, arranged by product")
    c.add_argument("--catalog", required=True)
    c.add_argument("--file-mb", type=int, default=256, help="size of a file")
    e = sub.add_parser("export", help="write a catalog as dump text")
    e.add_argument("--catalog", required=True)
    e.add_argument("--output", required=True, help="a new folder")
    e.add_argument("--files", type=int, help="number of dump files (default: 16, more for a large catalog)")
    r = sub.add_parser("report", help="print the reports of a catalog")
    r.add_argument("--catalog", required=True)
    r.add_argument("--asin", help="product for the four product reports")
    r.add_argument("--rows", type=int, help="rows to print per report (default: all)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "report":
        tables = C.read_catalog(spark, args.catalog)
        reports = R.product_report(tables, args.asin, tables.near(asin=[(args.asin, args.asin)])) \
            if args.asin else R.catalog_report(tables)
        for name, df in reports.items():
            print(f"== {name}")
            for row in text_table(df.limit(args.rows) if args.rows else df).orderBy("line_no").collect():
                print(row.line)
        return 0
    if args.command == "compact":
        U.compact_catalog(spark, args.catalog, args.file_mb << 20).show(truncate=False)
        return 0
    if args.command == "export":
        export_dump(C.read_catalog(spark, args.catalog), args.output, args.files)
        return 0
    dump = read_dump_text(spark, args.input) if args.input else read_dump_lines(spark, args.lines)
    job = {"load": C.load_catalog, "append": C.append_catalog,
           "replace": C.replace_catalog}[args.command]
    job(spark, dump, args.catalog, on_invalid=args.on_invalid).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
