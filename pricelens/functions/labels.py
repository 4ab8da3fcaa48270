"""Labels derived from listing fields: condition, price bucket, shipping type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition rules in the order they are tried: the first case-insensitive
# substring hit gives the label.
CONDITION_RULES = [("new", "New"), ("refurb", "Refurbished"), ("used", "Used")]
UNKNOWN_CONDITION = "Unknown"

# Price bucket bounds: under LOW is Low, under HIGH is Mid, else High.
BUCKET_LOW = 20
BUCKET_HIGH = 100

FREE_SHIPPING = "Free Shipping"
PAID_SHIPPING = "Paid Shipping"


def normalize_condition(condition: Column, rules=CONDITION_RULES) -> Column:
    """Null or empty gives ``Unknown``; else the first rule whose needle occurs; else unchanged."""
    lowered = F.lower(condition)
    out = F.when(F.coalesce(condition, F.lit("")) == "", F.lit(UNKNOWN_CONDITION))
    for needle, label in rules:
        out = out.when(lowered.contains(needle), F.lit(label))
    return out.otherwise(condition)


def price_bucket(price: Column, low=BUCKET_LOW, high=BUCKET_HIGH) -> Column:
    """``Low`` under ``low``, ``Mid`` under ``high``, else ``High``; null price stays null."""
    return (
        F.when(price < F.lit(low), F.lit("Low"))
        .when(price < F.lit(high), F.lit("Mid"))
        .when(price.isNotNull(), F.lit("High"))
    )


def shipping_type(shipping_cost: Column) -> Column:
    """``Free Shipping`` when the cost is exactly 0, else ``Paid Shipping`` (null included)."""
    return F.when(F.coalesce(shipping_cost == 0, F.lit(False)), F.lit(FREE_SHIPPING)).otherwise(F.lit(PAID_SHIPPING))


def ships_free(shipping_cost: Column) -> Column:
    """True when the cost is 0 or unknown: an unknown cost counts as free in the rates."""
    return F.coalesce(shipping_cost == 0, F.lit(True))
