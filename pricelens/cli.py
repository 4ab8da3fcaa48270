"""Command line: run a named query over a folder of tables, or one of the writing jobs.

    python -m pricelens query rank_categories --tables /data/tables --show 20
    python -m pricelens query clean_listings --tables /data/tables --out /data/out/clean
    python -m pricelens daily-refresh --tables /data/tables --day 2026-11-23 --loaded-at "2026-11-23 12:00:00" \\
        --staged /data/staged --raw /data/raw --clean /data/clean
    python -m pricelens load-raw --staged /data/staged --raw /data/raw --loaded-at "2026-11-23 09:00:00"
    python -m pricelens transform-load --raw /data/raw --clean /data/clean \\
        --run-date 2026-10-23 --loaded-at "2026-10-23 09:00:00" --quarantine /data/quarantine
    python -m pricelens replay --raw /data/raw --clean /data/clean \\
        --start 2026-10-01 --end 2026-10-31 --replayed-at "2026-11-01 00:00:00"

Query results are shown, or written as Parquet with ``--out``; the writing
jobs print the counts they report.
"""

import argparse
import inspect
import json

from pricelens.plans import history_jobs, load, raw_jobs
from pricelens.sources.staged import read_staged_lines
from pricelens.sources.tables import read_table


def query_names():
    """Names of the queries that read a folder of tables."""
    names = []
    for mod in (history_jobs, raw_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                names.append(name)
    return sorted(names)


def _query(name):
    return getattr(history_jobs, name, None) or getattr(raw_jobs, name)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pricelens", description="Marketplace listing-price analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query over a folder of tables")
    q.add_argument("name", choices=query_names())
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", help="write the result here as Parquet instead of showing it")
    q.add_argument("--show", type=int, default=20, help="rows to show")
    d = sub.add_parser("daily-refresh", help="flatten a day's search pages, stage and load them, insert new keys")
    d.add_argument("--tables", required=True, help="folder holding search_pages and categories")
    d.add_argument("--day", required=True, help="runs whose first page was fetched on this day")
    d.add_argument("--loaded-at", required=True)
    d.add_argument("--staged", required=True)
    d.add_argument("--raw", required=True)
    d.add_argument("--clean", required=True)
    d.add_argument("--quarantine")
    w = sub.add_parser("load-raw", help="append staged snapshot files to the raw table")
    files = w.add_mutually_exclusive_group(required=True)
    files.add_argument("--staged", help="folder of JSON Lines files, one run_id=... folder per run")
    files.add_argument("--array", help="file or folder of snapshot files, one JSON array of records per run")
    w.add_argument("--raw", required=True)
    w.add_argument("--loaded-at", required=True)
    w.add_argument("--not-loaded", help="table for the lines that are not loaded")
    t = sub.add_parser("transform-load", help="clean one load date and insert new keys")
    t.add_argument("--raw", required=True)
    t.add_argument("--clean", required=True)
    t.add_argument("--run-date", required=True)
    t.add_argument("--loaded-at", required=True)
    t.add_argument("--quarantine")
    r = sub.add_parser("replay", help="rebuild a range of snapshot dates from all raw rows")
    r.add_argument("--raw", required=True)
    r.add_argument("--clean", required=True)
    r.add_argument("--start", required=True)
    r.add_argument("--end", required=True)
    r.add_argument("--replayed-at", required=True)
    return p


def main(argv=None, spark=None) -> dict:
    """Runs one command; returns what it printed as a small dict (for callers and tests)."""
    args = parser().parse_args(argv)
    if spark is None:
        from pricelens.session import build_session

        spark = build_session()
    if args.command == "query":
        df = _query(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
            return {"written": args.out}
        df.show(args.show, truncate=False)
        return {"shown": args.name}
    if args.command == "daily-refresh":
        pages = read_table(spark, args.tables, "search_pages")
        result = load.daily_refresh(
            spark, pages, read_table(spark, args.tables, "categories"), load.first_fetch_runs(pages, args.day),
            args.loaded_at, args.staged, args.raw, args.clean, args.quarantine,
        )
    elif args.command == "load-raw":
        if args.staged:
            lines = read_staged_lines(spark, args.staged)
            result = load.load_raw(spark, lines, args.raw, args.loaded_at, args.not_loaded)
        else:
            result = load.load_snapshot_files(spark, args.array, args.raw, args.loaded_at, args.not_loaded)
    elif args.command == "transform-load":
        result = load.transform_load(spark, args.raw, args.clean, args.run_date, args.loaded_at, args.quarantine)
    else:
        result = load.replay_snapshots(spark, args.raw, args.clean, args.start, args.end, args.replayed_at)
    print(json.dumps(result.counts, default=str))
    return result.counts
