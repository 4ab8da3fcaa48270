"""Micro-batch sinks replayed after a failure: a second run of the same batch adds nothing."""

import datetime
import json
import os

import pytest
from pricelens.schemas import  STAGED_LINES
from pricelens.streaming import raw_append


def _raw(rid, item, day, price="10.00", load_day="2026-10-02"):
    rec = {"item_id": item, "listing_title": "t", "category": "Toys", "price": price, "currency": "USD",
           "shipping_cost": "0", "condition": "New", "seller_location": "US", "item_creation_date": None,
           "snapshot_date": day, "scraped_at": f"{day}T08:00:00"}
    ld = datetime.date.fromisoformat(load_day)
    return (rid, item, json.dumps(rec), datetime.datetime.combine(ld, datetime.time(9)), ld)


class _Stopped(Exception):
    """Stands for a job that ends midway."""


def test_lines_of_earlier_batches_are_not_new(spark, scratch):
    seen = os.path.join(scratch, "seen")
    b0 = spark.createDataFrame([("007", 1, "a"), ("007", 1, "a"), ("r2", 1, "b")], STAGED_LINES)
    b1 = spark.createDataFrame([("007", 1, "a"), ("007", 2, "c"), ("r3", 1, "d")], STAGED_LINES)
    for _ in range(2):
        assert sorted(r.line for r in raw_append.new_lines(b0, 0, seen).collect()) == ["a", "b"]
    for _ in range(2):
        assert sorted(r.line for r in raw_append.new_lines(b1, 1, seen).collect()) == ["c", "d"]


def _page(run, offset, items, status=200, minute=0):
    body = json.dumps({"limit": 1, "itemSummaries": [{"itemId": i} for i in items]})
    return (run, "c1", offset, status, datetime.datetime(2026, 11, 23, 8, minute), body)
