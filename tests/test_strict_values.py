"""Values at the edge of what the cleaning rules accept, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F
from pricelens.functions.money import pct_change
from pricelens.functions.payload import is_json_object
from pricelens.operators.analytics import shipping_price_correlation
from pricelens.operators.model import price_suggestion_model


@pytest.mark.parametrize(
    ("text", "whole"),
    [
        ('{"a":1}', True),
        (' {"a":{"b":[1,2]}} \n', True),
        ('{"a":1}{"b":2}', False),
        ('{"a":1}}', False),
        ('{"a":1} junk}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1},"end"]', False),
        ('{"a":1}],["end"', False),
        ('"{"', False),
        ("{'a':1}", False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_only_one_complete_object_counts(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()
    assert row[0] is whole


def test_percentages_that_do_not_fit_are_null(spark):
    df = spark.sql("select cast(2000000000000000 as decimal(18,2)) a, cast(0.01 as decimal(18,2)) b")
    assert df.select(pct_change(F.col("a"), F.col("b"))).first()[0] is None


def test_constant_shipping_has_no_correlation(spark):
    df = spark.range(3000).selectExpr(
        "cast(id % 60 as string) category", "cast(4.99 as decimal(18,2)) shipping_cost", "cast(id as decimal(18,2)) price"
    )
    assert shipping_price_correlation(df.repartition(7)).where("correlation is not null").count() == 0


def test_suggestions_do_not_depend_on_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "id", "concat('i', id % 9000) item_id", "date_add(date'2026-09-01', cast(id % 9 as int)) snapshot_date", "'a' category",
        "'New' condition", "cast((id * 7919) % 100003 / 100 as decimal(18,2)) price",
    )
    found = [sorted(map(tuple, price_suggestion_model(df.repartition(n)).distinct().collect())) for n in (1, 6)]
    assert found[0] == found[1]
