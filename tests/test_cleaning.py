"""Cleaning rules on small hand-made raw rows, including malformed ones.

All listing values here are made up for the tests.
"""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pricelens.functions.labels import normalize_condition, price_bucket
from pricelens.functions.money import parse_money
from pricelens.operators import cleaning
from pricelens.schemas import RAW_LISTINGS


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_money_parsing(spark):
    cases = {
        "19.99": Decimal("19.99"),
        "19.999": Decimal("20.00"),
        "1e2": Decimal("100.00"),
        "0": Decimal("0.00"),
        "-5": Decimal("-5.00"),
        " 7.00 ": Decimal("7.00"),
        "2.675": Decimal("2.68"),
        "149.995": Decimal("150.00"),
        "-0.005": Decimal("-0.01"),
        None: None,
        "": None,
        "N/A": None,
        "1,000": None,
        "1_000": None,
        "NaN": None,
        "inf": None,
        "1e30": None,
        "Make Offer": None,
    }
    got = _one_col(spark, list(cases), parse_money)
    assert got == list(cases.values())


def test_price_bucket_after_rounding(spark):
    got = _one_col(spark, ["19.99", "19.999", "99.99", "100", None], lambda c: price_bucket(parse_money(c)))
    assert got == ["Low", "Mid", "Mid", "High", None]


def test_condition_rules(spark):
    cases = {
        None: "Unknown",
        "": "Unknown",
        "NEW": "New",
        "Renewed": "New",
        "Used - Like New": "New",
        "Certified - Refurbished": "Refurbished",
        "used": "Used",
        "Unused": "Used",
        "Open box": "Open box",
        " ": " ",
    }
    assert _one_col(spark, list(cases), normalize_condition) == list(cases.values())


def _raw(spark, rows):
    """Raw rows from ``(id, payload, load_date)``; a payload dict is JSON-encoded, a string kept as is."""
    out = []
    for rid, payload, load in rows:
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        item = payload.get("item_id") if isinstance(payload, dict) else None
        day = datetime.date.fromisoformat(load)
        out.append((rid, item, text, datetime.datetime.combine(day, datetime.time(9)), day))
    return spark.createDataFrame(out, RAW_LISTINGS)


def _rec(item, day, price, category="Toys", shipping="0", condition="New", created=None, currency="USD"):
    return {
        "item_id": item,
        "listing_title": f"Listing {item}",
        "category": category,
        "price": price,
        "currency": currency,
        "shipping_cost": shipping,
        "condition": condition,
        "seller_location": "US",
        "item_creation_date": created,
        "snapshot_date": day,
        "scraped_at": f"{day}T08:00:00.000000",
    }


GOLDEN = [
    (1, _rec("A", "2024-03-01", "100.00", "Electronics", "0", "New", "2024-02-01T10:00:00.000Z"), "2024-03-01"),
    (2, _rec("B", "2024-03-01", "19.99", "Electronics", "4.50", "Certified - Refurbished"), "2024-03-01"),
    (3, _rec("C", "2024-03-01", "20.00", "Toys", None, "Used - Like New", "2024-02-01Tjunk"), "2024-03-01"),
    (4, _rec("A", "2024-03-01", "55.00", "Toys", "0", "Used"), "2024-03-01"),
    (5, _rec(None, "2024-03-01", "9.00"), "2024-03-01"),
    (6, _rec("D", "2024-03-01", "N/A"), "2024-03-01"),
    (7, _rec("B", "2024-03-01", None, "Electronics"), "2024-03-01"),
    (8, _rec("A", "2024-03-02", "90.00", "Electronics", "0.00"), "2024-03-02"),
    (9, _rec("E", "2024-03-02", "0", "Toys", "abc", None, "2024"), "2024-03-02"),
    (10, _rec("", "2024-03-02", "5.00"), "2024-03-02"),
    (11, _rec("A", "2024-03-04", "99.99", "Electronics", "5.00", "Open box", ""), "2024-03-04"),
    (12, _rec("C", "2024-03-04", "25.00", "Toys", "0", "Used", "2024-02-30"), "2024-03-04"),
]


def test_golden_rows(spark):
    raw = _raw(spark, GOLDEN)
    clean = {r["id"]: r for r in cleaning.clean_listings(raw).collect()}
    assert sorted(clean) == [1, 2, 3, 8, 9, 11, 12]
    assert clean[1]["price_bucket"] == "High" and clean[1]["item_creation_date"] == datetime.date(2024, 2, 1)
    assert clean[2]["total_price"] == Decimal("24.49") and clean[2]["condition"] == "Refurbished"
    assert clean[3]["condition"] == "New" and clean[3]["shipping_cost"] == Decimal("0.00")
    assert clean[3]["item_creation_date"] is None
    assert clean[9]["condition"] == "Unknown" and clean[9]["shipping_cost"] == Decimal("0.00")
    assert clean[11]["total_price"] == Decimal("104.99") and clean[11]["price_bucket"] == "Mid"


def test_rejection_reasons_in_order(spark):
    rows = [
        (1, "{not json", "2024-03-01"),
        (2, json.dumps(json.dumps(_rec("X", "2024-03-01", "5.00"))), "2024-03-01"),
        (3, _rec(None, "2024-03-01", "bad"), "2024-03-01"),
        (4, _rec("Y", "2024-13-01", "bad"), "2024-03-01"),
        (5, _rec("Z", "2024-13-01", "1.00"), "2024-03-01"),
        (6, "[1, 2]", "2024-03-01"),
    ]
    got = {r["id"]: r["reason"] for r in cleaning.validate(_raw(spark, rows)).collect()}
    assert got == {
        1: "bad_payload",
        2: None,
        3: "missing_item_id",
        4: "bad_price",
        5: "bad_snapshot_date",
        6: "bad_payload",
    }


def test_lowest_id_wins_across_categories_and_order(spark):
    rows = [
        (30, _rec("K", "2024-03-01", "3.00", "Toys"), "2024-03-03"),
        (10, _rec("K", "2024-03-01", "1.00", "Sports"), "2024-03-01"),
        (20, _rec("K", "2024-03-01", "2.00", "Fashion"), "2024-03-02"),
        (5, _rec("K", "2024-03-01", "bad", "Fashion"), "2024-03-01"),
    ]
    raw = _raw(spark, rows).repartition(3)
    out = cleaning.clean_listings(raw).collect()
    assert [(r["id"], r["category"], r["price"]) for r in out] == [(10, "Sports", Decimal("1.00"))]


def test_json_number_price_and_spaced_item_id(spark):
    rec = _rec(" Q", "2024-03-01", "0")
    text = json.dumps(rec).replace('"price": "0"', '"price": 12.5')
    out = cleaning.clean_listings(_raw(spark, [(1, text, "2024-03-01")])).collect()
    assert out[0]["item_id"] == " Q" and out[0]["price"] == Decimal("12.50")


@pytest.mark.parametrize("parts", [1, 4])
def test_result_does_not_depend_on_partitioning(spark, parts):
    raw = _raw(spark, GOLDEN).repartition(parts)
    ids = sorted(r["id"] for r in cleaning.clean_listings(raw).collect())
    assert ids == [1, 2, 3, 8, 9, 11, 12]
