"""Competitors, premiums, lifetimes and rebuild previews against plain Python, on real and on made-up rows."""

import datetime
import itertools
import math
import re
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from pricelens.operators import comparables, cube, lifetimes, moves, premiums
from pricelens.schemas import LISTING_HISTORY
from pricelens.sources.tables import read_table

DAY = datetime.date(2026, 10, 1)


def listings(spark, rows):
    """Clean rows made up from the fields given; all others are null."""
    whole = [{"id": n, "snapshot_date": DAY, **row} for n, row in enumerate(rows, 1)]
    for row in whole:
        row["price"] = None if row.get("price") is None else Decimal(str(row["price"]))
        row["shipping_cost"] = None if row.get("shipping_cost") is None else Decimal(str(row["shipping_cost"]))
    return spark.createDataFrame([tuple(r.get(c) for c in LISTING_HISTORY.names) for r in whole], LISTING_HISTORY)


def premiums_by_hand(rows):
    groups = defaultdict(list)
    for r in rows:
        if r.price is not None and r.price > 0:
            marks = [1.0, r.condition == "New", r.shipping_cost is not None and r.shipping_cost == 0, r.seller_location == "US"]
            groups[r.category].append((marks, math.log(r.price)))
    out = {}
    for category, members in groups.items():
        x, y = np.array([m for m, _ in members], float), np.array([p for _, p in members])
        fit, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        out[category] = (len(members), *(np.expm1(fit[1:]) if rank == 4 else [None] * 3))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_premiums_are_the_least_squares_fit(spark, data_root, folder):
    history = read_table(spark, f"{data_root}/{folder}", "listing_history")
    want = premiums_by_hand(history.collect())
    got = {r[0]: tuple(r)[1:] for r in premiums.attribute_price_premiums(history).collect()}
    assert got.keys() == want.keys()
    for category, values in want.items():
        assert got[category] == (values if None in values else pytest.approx(values, rel=1e-7))


def test_premiums_of_undetermined_categories_are_null(spark):
    def rows(category, marks, factor=1):
        return [
            {"category": category, "price": round(factor * (10 + 3 * n), 2), "condition": "New" if new else None,
             "shipping_cost": 0 if free else 5, "seller_location": "US" if us else "DE"}
            for n, (new, free, us) in enumerate(marks)
        ]

    every = list(itertools.product([0, 1], repeat=3))
    four = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1)]
    cases = rows("all", every) + rows("dearer", every, 100) + rows(None, four) + rows("alike", [(a, b, b) for a, b, _ in every])
    cases += rows("new only", [(1, b, c) for _, b, c in every]) + [{"category": "free", "price": 0}]
    df = listings(spark, cases)
    got = {r[0]: tuple(r)[1:] for r in premiums.attribute_price_premiums(df).collect()}
    assert got.keys() == {"all", "dearer", None, "alike", "new only"}
    assert got["alike"] == got["new only"] == (8, None, None, None)
    assert got["dearer"] == pytest.approx(got["all"]) and got[None] == pytest.approx(premiums_by_hand(df.collect())[None])


def test_comparable_prices_with_shared_titles_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    words = ["red", "blue", "Lamp", "LAMP", "old", "new", "ΣΑΣ", "x1", "été"]
    rows = [
        {"item_id": f"i{n % 260}", "category": [None, "a", "b"][rng.integers(3)], "price": [None, 1, 2, 2.5, 9.99][rng.integers(5)],
         "listing_title": " -".join(rng.choice(words, rng.integers(0, 6)))}
        for n in range(300)
    ]
    rows += [{"item_id": "no title", "price": 5}, {"item_id": "marks", "price": 5, "listing_title": "--!"}]
    rows += [{"item_id": "long", "category": "a", "price": 5, "listing_title": " ".join(f"w{k}" for k in range(400))}]
    rows += [{"item_id": "yesterday", "category": "a", "price": 5, "listing_title": "red", "snapshot_date": DAY - datetime.timedelta(1)}]
    items = {}
    for r in rows[:-1]:
        items.setdefault(r["item_id"], r)
    sets = {i: {w.lower() for w in re.findall(r"[^\W_]+", r.get("listing_title") or "")} for i, r in items.items()}
    want = {}
    for i, r in items.items():
        near = [
            o.get("price") for j, o in items.items()
            if i != j and r.get("category") == o.get("category") and sets[i] & sets[j]
            and 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j])
        ]
        near, price = [p for p in near if p is not None], r.get("price")
        cheaper = None if price is None else sum(p < price for p in near)
        want[i] = (len(near), cheaper, statistics.median(near) if near else None)
    got = comparables.comparable_listing_prices(listings(spark, rows).repartition(5)).collect()
    assert {r.item_id: (r.comparables, r.cheaper, r.median_price) for r in got} == want


def rows_shuffled(plan):
    """Rows written to shuffles anywhere in an executed plan."""
    own = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(rows_shuffled(children.apply(k)) for k in range(children.size()))


def test_only_similar_sets_leave_the_comparison(spark, monkeypatch):
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(40)]
    sets = {n: set(rng.choice(words, 6, replace=False).tolist()) for n in range(900)}
    df = spark.createDataFrame([(n, "a", sorted(s)) for n, s in sets.items()], "set_id long, group string, words array<string>")
    monkeypatch.setattr(comparables, "SETS_PER_BLOCK", 50)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        similar = comparables.similar_sets(df)
        got = [tuple(r) for r in similar.collect()]
        shuffled = rows_shuffled(similar._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in sets for b in sets if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}
    assert 0 < shuffled < 60 * len(sets)


def test_survival_reaches_zero_and_counts_items_still_listed(spark):
    # Item: days on which it is seen. The last day of the table is day 5.
    seen = {"a": [0, 2], "b": [0, 2], "c": [1, 5], "d": [0], "e": [0, 4]}
    rows = [
        {"item_id": i, "snapshot_date": DAY + datetime.timedelta(d), "category": "k" if d < 2 else "moved", "price_bucket": None}
        for i, days in seen.items() for d in days
    ]
    rows += [{"item_id": "z", "category": "all gone", "price_bucket": "Low"}]
    got = sorted((r.category, r.price_bucket, r.days, r.at_risk, r.gone, r.survival) for r in lifetimes.listing_survival(listings(spark, rows)).collect())
    assert got == [
        ("all gone", "Low", 0, 1, 1, 0.0),
        ("k", None, 0, 5, 1, 0.8),
        ("k", None, 2, 4, 2, 0.4),
        ("k", None, 4, 2, 1, 0.2),
    ]


def test_price_shift_effects_add_up(spark, data_root):
    got = moves.price_shift_drivers(read_table(spark, f"{data_root}/sf0.01", "listing_history")).collect()
    assert got
    for r in got:
        if r.stayed_items:
            assert r.total_change == pytest.approx(r.repricing_effect + r.new_effect + r.gone_effect, abs=1e-9)


def cube_by_hand(rows):
    groups = defaultdict(list)
    for r in rows:
        for chosen in itertools.product([False, True], repeat=5):
            groups[tuple((c, r[c]) for c, used in zip(cube.FILTERS, chosen, strict=True) if used)].append(r)

    def mean(members):
        prices = [r.price for r in members if r.price is not None]
        return float(sum(prices)) / len(prices) if prices else None

    def leading(members, column, measure):
        parts = defaultdict(list)
        for r in members:
            parts[r[column]].append(r)
        sizes = {value: measure(part) for value, part in parts.items() if measure(part) is not None}
        return sorted((v for v in sizes if math.isclose(sizes[v], max(sizes.values()), rel_tol=1e-13)), key=lambda v: (v is None, v or ""))

    out = {}
    for chosen, members in groups.items():
        latest = max(r.snapshot_date for r in members)
        others = tuple(pair for pair in chosen if pair[0] != "snapshot_date")
        before = latest - datetime.timedelta(1)
        same = groups.get(others, [])
        now, earlier = mean([r for r in members if r.snapshot_date == latest]), mean([r for r in same if r.snapshot_date == before])
        prices = [r.price for r in members if r.price is not None]
        locations = leading(members, "seller_location", len)
        n = len(members)
        out[",".join(c for c, _ in chosen), *(dict(chosen).get(c) for c in cube.FILTERS)] = (
            n,
            len({r.item_id for r in members}),
            mean(members),
            max(prices) - min(prices) if prices else None,
            sum(r.shipping_cost is None or r.shipping_cost == 0 for r in members) / n,
            sum(r.condition == "New" for r in members) / n,
            sum(r.price_bucket == "High" for r in members) / n,
            (now - earlier) / earlier if now is not None and earlier else None,
            leading(members, "category", mean),
            locations,
            sum(r.seller_location in locations for r in members) / n,
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cube_holds_every_measure_under_every_filter(spark, data_root, folder):
    history = read_table(spark, f"{data_root}/{folder}", "listing_history")
    odd = listings(spark, [
        {"item_id": "p", "category": None, "price": None, "seller_location": None},
        {"item_id": "q", "category": None, "price": 0, "seller_location": None, "snapshot_date": DAY + datetime.timedelta(1)},
        {"item_id": "r", "category": "only here", "price": 0, "condition": "New", "snapshot_date": DAY + datetime.timedelta(2)},
    ])
    rows = history.unionByName(odd)
    want = cube_by_hand(rows.collect())
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube.measure_cube(rows).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][1] == pytest.approx(values[1], rel=0.05)
        for mine, right in zip(got[key], values, strict=True):
            if isinstance(right, float):
                assert mine == pytest.approx(right, rel=1e-9, abs=1e-12), key
            elif right is not values[1]:
                assert mine == right, key
