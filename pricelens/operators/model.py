"""A competitive asking price for each listing of the latest day, learned from earlier days.

The model is a back-off over what the history shows, all computed with
grouped aggregates that combine on the map side:

1. the item's own most recent earlier price, when it was seen before;
2. else the median earlier price of listings with the same category and
   condition;
3. else the category's median, then the market's median.

Listings recur day after day, mostly at an unchanged price, so the item's own
last price is the strongest signal; the medians cover new listings. The
latest day's own prices are never read. Suggestions are never negative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _median(col: str):
    return F.percentile(F.col(col).cast("double"), 0.5)


def price_suggestion_model(df: DataFrame) -> DataFrame:
    """One suggested price per row of the latest snapshot day."""
    latest = df.select(F.max("snapshot_date")).scalar()
    train = df.where((F.col("snapshot_date") < latest) & F.col("price").isNotNull())
    target = df.where(F.col("snapshot_date") == latest).select("item_id", "snapshot_date", "category", "condition")

    own = train.groupBy("item_id").agg(F.max_by(F.col("price").cast("double"), F.struct("snapshot_date", -F.col("id"))).alias("own_last"))
    # Group keys travel as structs, so null categories and conditions match too.
    by_cat_cond = train.groupBy(F.struct("category", "condition").alias("_cc")).agg(
        _median("price").alias("cat_cond_median")
    )
    by_cat = train.groupBy(F.struct("category").alias("_c")).agg(_median("price").alias("cat_median"))
    overall = train.agg(_median("price").alias("all_median"))

    scored = (
        target.withColumn("_cc", F.struct("category", "condition"))
        .withColumn("_c", F.struct("category"))
        .join(own, "item_id", "left")
        .join(by_cat_cond, "_cc", "left")
        .join(by_cat, "_c", "left")
    )
    overall_value = overall.select("all_median").scalar()
    guess = F.coalesce(
        F.col("own_last"), F.col("cat_cond_median"), F.col("cat_median"), overall_value, F.lit(0.0)
    )
    return scored.select(
        "item_id", "snapshot_date", F.greatest(guess, F.lit(0.0)).cast("double").alias("suggested_price")
    )
