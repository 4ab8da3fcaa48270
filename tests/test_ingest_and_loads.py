"""Paging rules, staged files, raw loads and the clean-table loads on small made-up tables."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from pricelens.operators import loading
from pricelens.schemas import CATEGORIES, STAGED_LINES

T0 = datetime.datetime(2026, 11, 23, 8, 0, 0)


def _item(i, price="10.00", shipping=None):
    item = {"itemId": f"it{i}", "title": f"Title {i}", "price": {"value": price, "currency": "USD"}}
    if shipping is not None:
        item["shippingOptions"] = shipping
    return item


def _page(run, cat, offset, items, status=200, minutes=0):
    body = None if items is None else json.dumps({"limit": 2, "offset": offset, "itemSummaries": items})
    return (run, cat, offset, status, T0 + datetime.timedelta(minutes=minutes), body)


def _cats(spark):
    return spark.createDataFrame([("c1", "Toys", 1), ("c2", "Sports", 2)], CATEGORIES)


def test_raw_rows_ids_and_skipped_lines(spark):
    lines = spark.createDataFrame(
        [
            ("r1", 1, '{"item_id": "A", "x": null}'),
            ("r1", 2, "["),
            ("r1", 3, "   "),
            ("r1", 4, '{"item_id": "B"'),
            ("r1", 1, '{"item_id": "A", "x": null}'),
            ("r2", 1, '{"price": 1}'),
        ],
        STAGED_LINES,
    )
    rows, skipped = loading.raw_rows(lines, F.lit(100), "2026-11-23 09:00:00")
    got = sorted((r.id, r.item_id) for r in rows.collect())
    assert got == [(101, "A"), (105, None)]
    assert sorted((r.line_no, r.problem) for r in skipped.collect()) == [
        (2, "not_a_json_object"),
        (3, "blank_line"),
        (4, "not_a_json_object"),
    ]


def _raw_row(rid, item, day, load_day, price="10.00", category="Toys"):
    rec = {
        "item_id": item,
        "listing_title": "t",
        "category": category,
        "price": price,
        "currency": "USD",
        "shipping_cost": "0",
        "condition": "New",
        "seller_location": "US",
        "item_creation_date": None,
        "snapshot_date": day,
        "scraped_at": f"{day}T08:00:00",
    }
    ld = datetime.date.fromisoformat(load_day)
    return (rid, item, json.dumps(rec), datetime.datetime.combine(ld, datetime.time(9)), ld)


def _history_row(rid, item, day):
    d = datetime.date.fromisoformat(day)
    from decimal import Decimal

    return (rid, item, "t", "Toys", Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), "New", "US", None, d, "Low",
            datetime.datetime.combine(d, datetime.time(10)))
