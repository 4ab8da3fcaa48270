"""Dashboard measures and datasets over the clean listing table.

A measure sees exactly the rows passed in: filter the DataFrame first (for
example with ``analytics.scan_listings``) and pass grouping columns as ``by``.
Rates are fractions; a rate over no rows is null. Single-row measures are
global aggregates, so they return one row even for an empty input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.labels import ships_free
from pricelens.functions.money import exact_mean, mean_2dp, share
from pricelens.schemas import MONEY


def _rate(condition, by, df: DataFrame, name: str) -> DataFrame:
    agg = share(F.count_if(F.coalesce(condition, F.lit(False))), F.count("*")).alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def free_shipping_rate(df: DataFrame, by=()) -> DataFrame:
    """Share of rows whose shipping cost is 0 or unknown."""
    return _rate(ships_free(F.col("shipping_cost")), by, df, "free_shipping_rate")


def new_condition_rate(df: DataFrame, by=()) -> DataFrame:
    """Share of rows whose condition is exactly ``New``."""
    return _rate(F.col("condition") == "New", by, df, "new_condition_rate")


def high_bucket_rate(df: DataFrame, by=()) -> DataFrame:
    """Share of rows whose stored price bucket is exactly ``High``."""
    return _rate(F.col("price_bucket") == "High", by, df, "high_bucket_rate")


def price_spread(df: DataFrame, by=()) -> DataFrame:
    """Highest minus lowest non-null price, with no row threshold."""
    agg = (F.max("price") - F.min("price")).cast(MONEY).alias("price_spread")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def market_overview(df: DataFrame, by=()) -> DataFrame:
    """Total rows, distinct items and mean price."""
    aggs = [
        F.count("*").alias("total_listings"),
        F.countDistinct("item_id").alias("distinct_items"),
        mean_2dp(F.col("price")).alias("avg_price"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _growth(df: DataFrame, by) -> DataFrame:
    """Mean price on each group's latest day against the calendar day before."""
    daily = df.groupBy(*by, "snapshot_date").agg(exact_mean(F.col("price")).alias("mean"))
    latest = df.groupBy(*by).agg(F.max("snapshot_date").alias("as_of_date")) if by else df.agg(
        F.max("snapshot_date").alias("as_of_date")
    )
    cur = daily.alias("cur")
    prev = daily.alias("prev")
    out = latest.join(cur, on=_cond(latest, cur, by, latest["as_of_date"]), how="left").select(
        *[latest[c] for c in by], latest["as_of_date"], F.col("cur.mean").alias("current")
    )
    out = out.join(prev, on=_cond(out, prev, by, F.date_sub(out["as_of_date"], 1)), how="left").select(
        *[out[c] for c in by], out["as_of_date"], out["current"], F.col("prev.mean").alias("previous")
    )
    return out.select(
        *by,
        "as_of_date",
        F.col("current").cast("double").alias("current_avg"),
        F.col("previous").cast("double").alias("previous_avg"),
        F.try_divide(
            F.col("current").cast("double") - F.col("previous").cast("double"), F.col("previous").cast("double")
        ).alias("price_growth"),
    )


def _cond(left: DataFrame, right: DataFrame, by, date_col):
    cond = date_col == right["snapshot_date"]
    for c in by:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def price_growth(df: DataFrame, by=()) -> DataFrame:
    """Growth of the mean price on the latest day against the calendar day before, as a fraction."""
    if not by:
        latest = df.agg(F.max("snapshot_date")).scalar()
        df = df.where(F.col("snapshot_date") >= F.date_sub(latest, 1))
    return _growth(df, list(by))


def price_growth_by_category(df: DataFrame) -> DataFrame:
    """``price_growth`` per category, each on its own latest day."""
    return _growth(df, ["category"])


def top_category(df: DataFrame) -> DataFrame:
    """Every category whose unrounded mean price equals the highest."""
    means = df.groupBy("category").agg(exact_mean(F.col("price")).alias("mean")).where(F.col("mean").isNotNull())
    w = Window.orderBy(F.col("mean").desc())
    return (
        means.withColumn("r", F.rank().over(w))
        .where(F.col("r") == 1)
        .select("category", F.round("mean", 2).cast(MONEY).alias("avg_price"))
    )


def _location_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("seller_location").agg(F.count("*").alias("listings"))


def top_location(df: DataFrame) -> DataFrame:
    """Every seller country (null included) whose row count equals the largest."""
    counts = _location_counts(df)
    w = Window.orderBy(F.col("listings").desc())
    return counts.withColumn("r", F.rank().over(w)).where(F.col("r") == 1).select("seller_location", "listings")


def top_location_share(df: DataFrame) -> DataFrame:
    """Rows of all leading seller countries over all rows."""
    counts = _location_counts(df)
    w = Window.partitionBy()
    leaders = counts.withColumn("top", F.max("listings").over(w))
    summary = leaders.agg(
        F.sum(F.when(F.col("listings") == F.col("top"), F.col("listings"))).alias("lead"),
        F.sum("listings").alias("all"),
    )
    return summary.select(share(F.col("lead"), F.col("all")).alias("top_location_share"))


def _mix(df: DataFrame, label: str, within=()) -> DataFrame:
    counts = df.groupBy(*within, label).agg(F.count("*").alias("listings"))
    total = F.sum("listings").over(Window.partitionBy(*within)) if within else df.agg(F.count("*")).scalar()
    return counts.withColumn("share", share(F.col("listings"), total))


def condition_mix(df: DataFrame) -> DataFrame:
    """Rows and share per condition text."""
    return _mix(df, "condition")


def location_mix(df: DataFrame) -> DataFrame:
    """Rows and share per seller country."""
    return _mix(df, "seller_location")


def bucket_mix(df: DataFrame) -> DataFrame:
    """Rows and share per stored price bucket within each category."""
    return _mix(df, "price_bucket", within=("category",)).select("category", "price_bucket", "listings", "share")


def bucket_trend(df: DataFrame) -> DataFrame:
    """Rows and share per stored price bucket within each snapshot day."""
    return _mix(df, "price_bucket", within=("snapshot_date",)).select(
        "snapshot_date", "price_bucket", "listings", "share"
    )


def price_trend(df: DataFrame, by=()) -> DataFrame:
    """Rows and mean price per snapshot day."""
    return df.groupBy("snapshot_date", *by).agg(F.count("*").alias("rows"), mean_2dp(F.col("price")).alias("avg_price"))


def shipping_trend(df: DataFrame) -> DataFrame:
    """Per day: rows, mean known shipping cost and free-shipping share."""
    return df.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"),
        mean_2dp(F.col("shipping_cost")).alias("avg_shipping_cost"),
        share(F.count_if(ships_free(F.col("shipping_cost"))), F.count("*")).alias("free_shipping_rate"),
    )


def _headline_aggs():
    return [
        share(F.count_if(ships_free(F.col("shipping_cost"))), F.count("*")).alias("free_shipping_rate"),
        share(F.count_if(F.coalesce(F.col("condition") == "New", F.lit(False))), F.count("*")).alias(
            "new_condition_rate"
        ),
        share(F.count_if(F.coalesce(F.col("price_bucket") == "High", F.lit(False))), F.count("*")).alias(
            "high_bucket_rate"
        ),
    ]


def daily_market_summary(df: DataFrame) -> DataFrame:
    """Per snapshot day: rows, mean price, mean shipping, and free, New and High shares."""
    return df.groupBy("snapshot_date").agg(
        F.count("*").alias("listings"),
        mean_2dp(F.col("price")).alias("avg_price"),
        mean_2dp(F.col("shipping_cost")).alias("avg_shipping_cost"),
        *_headline_aggs(),
    )


def category_scorecard(df: DataFrame) -> DataFrame:
    """One row of headline figures per category, the dashboard's category page.

    The leading seller country is picked from per-(category, country) counts,
    most rows first, then the smallest text, with null after every text.
    """
    main = df.groupBy("category").agg(
        F.count("*").alias("listings"),
        F.countDistinct("item_id").alias("items"),
        mean_2dp(F.col("price")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *_headline_aggs(),
    )
    loc = df.groupBy("category", "seller_location").agg(F.count("*").alias("n"))
    order = F.struct((-F.col("n")).alias("neg"), F.col("seller_location").isNull().alias("isnull"), F.col("seller_location"))
    lead = loc.groupBy("category").agg(
        F.min_by(F.struct("seller_location", "n"), order).alias("lead")
    )
    out = main.join(lead, on=[main["category"].eqNullSafe(lead["category"])], how="left")
    return out.select(
        main["category"],
        "listings",
        "items",
        "avg_price",
        "min_price",
        "max_price",
        (F.col("max_price") - F.col("min_price")).cast(MONEY).alias("price_spread"),
        "free_shipping_rate",
        "new_condition_rate",
        "high_bucket_rate",
        F.col("lead.seller_location").alias("top_location"),
        share(F.col("lead.n"), F.col("listings")).alias("top_location_share"),
    )


def category_share_trend(df: DataFrame) -> DataFrame:
    """Per snapshot day and category: rows and their share of the day's rows, the market's mix over time."""
    return _mix(df, "category", within=("snapshot_date",)).select("snapshot_date", "category", "listings", "share")
