"""Sketch-based queries within their stated error bounds, and the shape of the physical plans."""

import datetime
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pricelens.operators import analytics, cleaning
from pricelens.plans import history_jobs
from pricelens.sources.tables import read_table


def _history(data_root, folder):
    return pq.read_table(f"{data_root}/{folder}/listing_history.parquet").to_pylist()


def _rank_ok(values, v, p, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= p * n + tol * n and at_most >= p * n - tol * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    rows = _history(data_root, folder)
    prices = defaultdict(list)
    for r in rows:
        if r["price"] is not None:
            prices[r["category"]].append(r["price"])
    got = history_jobs.approx_price_quantiles(spark, f"{data_root}/{folder}").collect()
    assert {r.category for r in got} == set(prices)
    for r in got:
        assert _rank_ok(prices[r.category], r.value, r.p), r


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_daily_median_within_rank_error(spark, data_root, folder):
    rows = _history(data_root, folder)
    prices, counts = defaultdict(list), defaultdict(int)
    for r in rows:
        key = (r["category"], r["snapshot_date"])
        counts[key] += 1
        if r["price"] is not None:
            prices[key].append(r["price"])
    got = history_jobs.approx_daily_median_price(spark, f"{data_root}/{folder}").collect()
    assert {(r.category, r.snapshot_date) for r in got} == set(prices)
    for r in got:
        key = (r.category, r.snapshot_date)
        assert r.listings == counts[key]
        assert _rank_ok(prices[key], r.median_price, 0.5), r


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_items_within_error(spark, data_root, folder):
    rows = _history(data_root, folder)
    exact = defaultdict(set)
    for r in rows:
        for key in [(r["category"], r["snapshot_date"]), (r["category"], None)]:
            exact.setdefault(key, set())
            if r["item_id"] is not None:
                exact[key].add(r["item_id"])
    got = history_jobs.approx_distinct_items(spark, f"{data_root}/{folder}").collect()
    assert {(r.category, r.snapshot_date) for r in got} == set(exact)
    within2 = 0
    for r in got:
        n = len(exact[(r.category, r.snapshot_date)])
        assert abs(r.distinct_items - n) <= 0.05 * n, r
        within2 += abs(r.distinct_items - n) <= 0.02 * n
    assert within2 >= 0.95 * len(got)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, data_root):
    base = f"{data_root}/sf0.001"
    history = read_table(spark, base, "listing_history")
    scan = _plan(analytics.scan_listings(history, ["Toys"], "2026-10-01", "2026-10-15"))
    assert "PushedFilters: [IsNotNull(category), IsNotNull(snapshot_date), In(category" in scan or "PushedFilters" in scan
    assert "snapshot_date" in scan.split("PushedFilters")[1].split("]")[0]
    top = _plan(analytics.top_n_per_category(history))
    assert "WindowGroupLimit" in top
    clean = _plan(cleaning.clean_listings(read_table(spark, base, "raw_listings")))
    assert "ReadSchema: struct<id:bigint,raw_json:string>" in clean
    # The dedup combines each key on the map side before the shuffle.
    assert "partial_min_by" in clean
    for text in (scan, top, clean):
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_tiles_when_one_price_holds_most_rows(spark):
    import random

    from pricelens.operators.analytics import price_quartiles

    rnd = random.Random(7)
    rows = [
        (f"i{rnd.randint(0, 900)}", datetime.date(2026, 1, 1) + datetime.timedelta(days=d % 300), "t", cat, price)
        for d, (cat, price) in enumerate(
            (rnd.choice(["a", "a", "a", None]), rnd.choice([None, 1.0, 2.0, 2.0, 2.0, 2.0, 2.0, 3.5])) for _ in range(3000)
        )
    ]
    rows = list({(r[0], r[1]): r for r in rows}.values()) + [("x", datetime.date(2026, 1, 1), "t", "tiny", 1.0)]
    df = spark.createDataFrame(rows, "item_id string, snapshot_date date, listing_title string, category string, price double")
    want = {}
    for cat in {r[3] for r in rows}:
        group = sorted((r for r in rows if r[3] == cat), key=lambda r: (r[4] is None, r[4] or 0, r[0], r[1]))
        sizes = [len(group) // 4 + (k < len(group) % 4) for k in range(4)]
        tiles = [k + 1 for k in range(4) for _ in range(sizes[k])]
        want |= {(r[0], r[1]): t for r, t in zip(group, tiles)}
    got = price_quartiles(df).collect()
    assert len(got) == len(rows) and {(r.item_id, r.snapshot_date): r.price_quartile for r in got} == want
