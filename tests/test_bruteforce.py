"""Queries without reference SQL, checked against plain-Python versions over the real tables."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pricelens.plans import history_jobs

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _rows(path):
    return pq.read_table(path).to_pylist()


def _text(v):
    """A JSON value as the extractor keeps it: strings as they are, other values as JSON text."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _extract(pages, categories, cap=2000):
    cats = {c["category_id"]: c for c in categories}
    first = {}
    for p in pages:
        key = (p["run_id"], p["category_id"], p["page_offset"])
        rank = (p["fetched_at"], p["body"] is None, p["status"], p["body"] or "")
        if key not in first or rank < first[key][0]:
            first[key] = (rank, p)
    first = {k: v[1] for k, v in first.items()}
    feeds = defaultdict(list)
    for (run, cat, _), p in first.items():
        feeds[(run, cat)].append(p)
    per_run = defaultdict(list)
    for (run, cat), ps in feeds.items():
        if cat not in cats:
            continue
        items = []
        for p in sorted(ps, key=lambda x: x["page_offset"]):
            try:
                body = json.loads(p["body"], parse_float=str, parse_int=str) if p["body"] is not None else None
            except ValueError:
                body = None
            summaries = body.get("itemSummaries") if isinstance(body, dict) else None
            if p["status"] != 200 or not isinstance(summaries, list) or not summaries:
                break
            items.extend((p, it) for it in summaries)
        per_run[run].append((cats[cat]["category_order"], cats[cat]["category"], items[:cap]))
    out = set()
    for run, feeds_of_run in per_run.items():
        n = 0
        for _, label, items in sorted(feeds_of_run):
            for p, it in items:
                n += 1
                it = it if isinstance(it, dict) else {}
                price = it.get("price") if isinstance(it.get("price"), dict) else {}
                opts = it.get("shippingOptions")
                if isinstance(opts, list) and opts:
                    cost = (opts[0] or {}).get("shippingCost") or {}
                    shipping = _text(cost.get("value")) if isinstance(cost, dict) else None
                else:
                    shipping = "0"
                loc = it.get("itemLocation") if isinstance(it.get("itemLocation"), dict) else {}
                ts = p["fetched_at"]
                out.add(
                    (
                        run,
                        n,
                        _text(it.get("itemId")),
                        _text(it.get("title")),
                        label,
                        _text(price.get("value")),
                        _text(price.get("currency")),
                        shipping,
                        _text(it.get("condition")),
                        _text(loc.get("country")),
                        _text(it.get("itemCreationDate")),
                        ts.strftime("%Y-%m-%d"),
                        ts.strftime("%Y-%m-%dT%H:%M:%S.%f"),
                    )
                )
    return out


def _payload(raw_json):
    text = raw_json
    if raw_json.lstrip().startswith('"'):
        try:
            inner = json.loads(raw_json)
            text = inner if isinstance(inner, str) else None
        except ValueError:
            text = None
    return text


def _canonical(text):
    if text is None:
        return None

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=no_dupes, parse_float=lambda s: float(s))
    except ValueError:
        return None
    return json.dumps(value, sort_keys=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_seller_country_price_gap_matches_python(spark, data_root, folder):
    from decimal import ROUND_HALF_UP, Decimal

    from pricelens.plans import history_jobs

    rows = _rows(f"{data_root}/{folder}/listing_history.parquet")
    groups, cats = defaultdict(list), defaultdict(list)
    counts = defaultdict(int)
    for r in rows:
        key = (r["category"], r["snapshot_date"])
        counts[key + (r["seller_location"],)] += 1
        if r["price"] is not None:
            groups[key + (r["seller_location"],)].append(r["price"])
            cats[key].append(r["price"])

    def mean(xs):
        return sum(xs) / Decimal(len(xs)) if xs else None

    def r2(x):
        return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    want = set()
    for key, n in counts.items():
        m, c = mean(groups.get(key, [])), mean(cats.get(key[:2], []))
        gap = None if m is None or c is None else m - c
        want.add(key + (n, r2(m), r2(c), r2(gap)))
    got = {tuple(r) for r in history_jobs.seller_country_price_gap(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_ending_mix_matches_python(spark, data_root, folder):
    from pricelens.plans import history_jobs

    rows = [r for r in _rows(f"{data_root}/{folder}/listing_history.parquet") if r["price"] is not None]
    counts = defaultdict(int)
    per_cat = defaultdict(int)
    for r in rows:
        cents = f"{abs(r['price']):.2f}"[-2:]
        ending = {"99": ".99", "95": ".95", "00": ".00"}.get(cents, "other")
        counts[(r["category"], ending)] += 1
        per_cat[r["category"]] += 1
    want = {(c, e, n, n / per_cat[c]) for (c, e), n in counts.items()}
    got = {tuple(r) for r in history_jobs.price_ending_mix(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_stickiness_matches_python(spark, data_root, folder):
    from pricelens.plans import history_jobs

    by_item = defaultdict(list)
    for r in _rows(f"{data_root}/{folder}/listing_history.parquet"):
        by_item[r["item_id"]].append(r)
    agg = defaultdict(lambda: [0, 0, 0, 0])
    for item, rs in by_item.items():
        if item is None or len(rs) < 2:
            continue
        rs.sort(key=lambda r: r["snapshot_date"])
        obs = sum(1 for a, b in zip(rs, rs[1:]) if a["price"] is not None and b["price"] is not None)
        chg = sum(1 for a, b in zip(rs, rs[1:]) if a["price"] is not None and b["price"] is not None and a["price"] != b["price"])
        a = agg[rs[-1]["category"]]
        a[0] += 1
        a[1] += chg == 0
        a[2] += obs
        a[3] += chg
    want = {(c, n, z / n, o, ch, (ch / o) if o else None) for c, (n, z, o, ch) in agg.items()}
    got = {tuple(r) for r in history_jobs.price_stickiness(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_price_suggestions_beat_the_category_median(spark, data_root, folder):
    import statistics

    from pricelens.plans import history_jobs

    rows = _rows(f"{data_root}/{folder}/listing_history.parquet")
    latest = max(r["snapshot_date"] for r in rows)
    train = [r for r in rows if r["snapshot_date"] < latest and r["price"] is not None]
    by_cat = defaultdict(list)
    for r in train:
        by_cat[r["category"]].append(float(r["price"]))
    overall = statistics.median(float(r["price"]) for r in train)
    medians = {c: statistics.median(v) for c, v in by_cat.items()}
    out = history_jobs.price_suggestion_model(spark, f"{data_root}/{folder}")
    got = out.collect()
    again = out.collect()
    assert sorted(got) == sorted(again)
    on_d = [r for r in rows if r["snapshot_date"] == latest]
    assert len(got) == len(on_d)
    assert all(g.suggested_price is not None and g.suggested_price >= 0 for g in got)
    suggested = defaultdict(list)
    for g in got:
        suggested[g.item_id].append(g.suggested_price)
    model_err, base_err = [], []
    for r in on_d:
        if r["price"] is not None and r["price"] > 0:
            p = float(r["price"])
            model_err.append(abs(suggested[r["item_id"]][0] - p) / p)
            base_err.append(abs(medians.get(r["category"], overall) - p) / p)
    assert statistics.median(model_err) <= statistics.median(base_err)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_relist_price_changes_match_python(spark, data_root, folder):
    import datetime
    from decimal import ROUND_HALF_UP, Decimal

    from pricelens.plans import history_jobs

    by_item = defaultdict(dict)
    for r in sorted(_rows(f"{data_root}/{folder}/listing_history.parquet"), key=lambda r: r["id"]):
        by_item[r["item_id"]].setdefault(r["snapshot_date"], r)
    want = set()
    for item, days in by_item.items():
        dates = sorted(days)
        runs, start = [], dates[0]
        for a, b in zip(dates, dates[1:]):
            if (b - a).days > 1:
                runs.append((start, a))
                start = b
        runs.append((start, dates[-1]))
        for (s1, e1), (s2, e2) in zip(runs, runs[1:]):
            before, after = days[e1]["price"], days[s2]["price"]
            change = None if before is None or after is None else after - before
            pct = None
            if change is not None and before != 0:
                pct = (change * 100 / before).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            want.add((item, days[s2]["category"], e1, s2, (s2 - e1).days - 1, before, after, change, pct))
    got = {tuple(r) for r in history_jobs.relist_price_changes(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_category_share_trend_matches_python(spark, data_root, folder):
    rows = _rows(f"{data_root}/{folder}/listing_history.parquet")
    days = Counter(r["snapshot_date"] for r in rows)
    pairs = Counter((r["snapshot_date"], r["category"]) for r in rows)
    got = [tuple(r) for r in history_jobs.category_share_trend(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(pairs)
    assert set(got) == {(day, category, n, n / days[day]) for (day, category), n in pairs.items()}
