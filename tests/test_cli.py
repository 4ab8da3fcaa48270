"""The command line runs queries and writing jobs on a session it is given."""

import json
import os

from pricelens import cli


def test_query_written_as_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "ranked")
    assert cli.main(["query", "rank_categories", "--tables", f"{data_root}/sf0.001", "--out", out], spark=spark) == {
        "written": out
    }
    assert spark.read.parquet(out).columns == ["category", "avg_price", "price_rank"]


def test_transform_load_prints_counts(spark, data_root, scratch):
    clean = os.path.join(scratch, "clean")
    counts = cli.main(
        ["transform-load", "--raw", f"{data_root}/sf0.001/raw_listings.parquet", "--clean", clean,
         "--run-date", "2026-10-23", "--loaded-at", "2026-11-23 09:00:00"],
        spark=spark,
    )
    assert counts["read"] == counts["rejected"] + counts["duplicates"] + counts["offered"]
    assert counts["inserted"] == counts["offered"]


def test_daily_refresh_loads_the_days_runs(spark, data_root, scratch):
    paths = {n: os.path.join(scratch, n) for n in ("staged", "raw", "clean")}
    counts = cli.main(
        ["daily-refresh", "--tables", f"{data_root}/sf0.001", "--day", "2026-11-23", "--loaded-at", "2026-11-23 12:00:00"]
        + [a for n, p in paths.items() for a in (f"--{n}", p)],
        spark=spark,
    )
    assert counts["staged_lines"] == counts["raw_loaded"] == spark.read.parquet(paths["raw"]).count() > 0
    assert counts["inserted"] == spark.read.parquet(paths["clean"]).count() > 0
