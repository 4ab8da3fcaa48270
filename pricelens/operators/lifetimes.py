"""How long listings stay on the market, and the versions they go through meanwhile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listing_survival(df: DataFrame) -> DataFrame:
    """Share of listings still on the market after each number of days, per category and price bucket.

    The product-limit estimate: an item counts as gone when its last day is
    before the table's latest one; items still listed only say that they lasted
    at least so long. An item belongs to the category and bucket of its first
    row. One row per group and number of days after which an item was gone.
    """
    first = F.struct("snapshot_date", "id")
    items = df.groupBy("item_id").agg(
        F.min("snapshot_date").alias("first"),
        F.max("snapshot_date").alias("last"),
        F.min_by(F.struct("category", "price_bucket"), first).alias("group"),
    )
    latest = df.select(F.max("snapshot_date")).scalar()
    ends = items.groupBy("group", F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("last") < latest).alias("gone")
    )
    by_days = Window.partitionBy("group").orderBy("days")
    longer = by_days.rowsBetween(0, Window.unboundedFollowing)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, 0)
    lasting = ends.withColumn("at_risk", F.sum("items").over(longer))
    return (
        lasting.withColumn("survival", F.product(1 - F.col("gone") / F.col("at_risk")).over(so_far))
        .where("gone > 0")
        .select("group.category", "group.price_bucket", "days", "at_risk", "gone", "survival")
    )
