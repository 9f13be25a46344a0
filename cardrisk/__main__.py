"""Command line: run a job or a named query with spark-submit or ``python -m cardrisk``.

    python -m cardrisk full-refresh --csv /landing/creditcard.csv --target /warehouse/cardrisk
    python -m cardrisk land --source /incoming/creditcard.csv --landing /landing
    python -m cardrisk check-file --csv /landing/creditcard.csv
    python -m cardrisk load --csv /landing/creditcard.csv --target /warehouse/cardrisk
    python -m cardrisk append-feed --feed /incoming/feed --target /warehouse/cardrisk
    python -m cardrisk gated-build --raw /warehouse/cardrisk/raw_transactions --target /warehouse/cardrisk
    python -m cardrisk query daily_summary --tables /data/tables --out /reports/daily
    python -m cardrisk list
"""

from __future__ import annotations

import argparse
import inspect

from cardrisk.plans import jobs
from cardrisk.plans import queries as batch_queries
from cardrisk.session import build_session
from cardrisk.streaming import queries as stream_queries


def named_queries() -> dict:
    """Every named query function ``(spark, folder)`` of the package."""
    out = {}
    for module in (batch_queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in ("table", "frozen_statistics"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardrisk", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (omit under spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    fr = sub.add_parser("full-refresh", help="load a CSV into the raw table, then run the gated build")
    fr.add_argument("--csv", required=True)
    fr.add_argument("--target", required=True)
    gb = sub.add_parser("gated-build", help="build every layer from a stored raw table, gated by the data tests")
    gb.add_argument("--raw", required=True)
    gb.add_argument("--target", required=True)
    land = sub.add_parser("land", help="copy a file or folder into the landing zone and profile it")
    land.add_argument("--source", required=True)
    land.add_argument("--landing", required=True)
    check = sub.add_parser("check-file", help="run the four checks on a raw transaction file")
    check.add_argument("--csv", required=True)
    load = sub.add_parser("load", help="replace the raw table with a CSV's rows")
    load.add_argument("--csv", required=True)
    load.add_argument("--target", required=True)
    append = sub.add_parser("append-feed", help="append feed batches to the raw table and rebuild every layer")
    append.add_argument("--feed", required=True)
    append.add_argument("--target", required=True)
    q = sub.add_parser("query", help="run a named query over a folder of tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", help="write the result as Parquet here; print it otherwise")
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(named_queries()))
        return
    spark = build_session(args.master)
    if args.command == "full-refresh":
        jobs.full_refresh(spark, args.csv, args.target).show(30, truncate=False)
    elif args.command == "land":
        jobs.land_and_profile(spark, args.source, args.landing).show(truncate=False)
    elif args.command == "check-file":
        jobs.raw_file_checks(spark, args.csv).show(truncate=False)
    elif args.command == "load":
        jobs.load_raw_table(spark, args.csv, args.target).show(truncate=False)
    elif args.command == "append-feed":
        jobs.append_feed_and_refresh(spark, spark.read.parquet(args.feed), args.target).daily.show(50, truncate=False)
    elif args.command == "gated-build":
        jobs.gated_build(spark.read.parquet(args.raw), args.target).show(30, truncate=False)
    else:
        queries = named_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; see 'list'")
        df = queries[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
