"""Every clean-table operator accepts an empty table; single-row measures still return one row."""

import inspect

import pytest

from pricelens.operators import analytics, comparables, cube, distribution, history, lifetimes, measures, model, moves, premiums
from pricelens.schemas import LISTING_HISTORY

SINGLE_ROW = {"free_shipping_rate", "new_condition_rate", "high_bucket_rate", "price_spread", "market_overview",
              "price_growth", "top_location_share"}


def _operators():
    for mod in (analytics, measures, history, distribution, model, comparables, cube, lifetimes, moves, premiums):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:1] == ["df"]:
                yield name, fn


@pytest.mark.parametrize("name,fn", list(_operators()), ids=lambda v: v if isinstance(v, str) else "")
def test_empty_table(spark, name, fn):
    empty = spark.createDataFrame([], LISTING_HISTORY)
    rows = fn(empty).collect()
    assert len(rows) == (1 if name in SINGLE_ROW else 0)
