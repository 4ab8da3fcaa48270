"""Pricing questions over the clean listing table.

Each function takes the clean table (one row per item and snapshot day) and
returns a DataFrame. Every aggregate pools all snapshots unless it groups by
date, so an item counts once per day it was seen. Means are exact decimal means
rounded half away from zero; null categories and labels form their own groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.labels import shipping_type, ships_free
from pricelens.functions.money import exact_mean, mean_2dp, pct_change, share
from pricelens.operators.ranking import row_tiles, tile_spans
from pricelens.schemas import MONEY


def rank_categories(df: DataFrame) -> DataFrame:
    """Categories ranked by mean price; ties share a rank, a null mean ranks first."""
    means = df.groupBy("category").agg(exact_mean(F.col("price")).alias("mean"))
    w = Window.orderBy(F.col("mean").desc_nulls_first())
    return means.select(
        "category",
        F.round("mean", 2).cast(MONEY).alias("avg_price"),
        F.rank().over(w).cast("int").alias("price_rank"),
    )


def price_quartiles(df: DataFrame, tiles: int = 4) -> DataFrame:
    """Equal-count price tiles per category; ordered by price (nulls last), item_id, snapshot_date."""
    columns = ["item_id", "snapshot_date", "listing_title", "category", "price"]
    return row_tiles(df.select(*columns), ["category"], tiles).withColumnRenamed("tile", "price_quartile")


def quartile_price_ranges(df: DataFrame, tiles: int = 4) -> DataFrame:
    """Rows and price range of each tile of ``price_quartiles``, from the counts per price alone."""
    spans = tile_spans(df, ["category"], tiles)
    taken = spans.withColumn("price_quartile", F.explode(F.sequence("first_tile", "last_tile")))
    size = F.floor(F.col("n") / tiles) + F.when(F.col("price_quartile") <= F.col("n") % tiles, 1).otherwise(0)
    return taken.groupBy("category", "price_quartile").agg(
        F.max(size).alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def daily_category_avg(df: DataFrame) -> DataFrame:
    """Mean price per category and snapshot day, to 2 places."""
    return df.groupBy("category", "snapshot_date").agg(mean_2dp(F.col("price")).alias("avg_price"))


def with_day_change(daily: DataFrame, group: str) -> DataFrame:
    """Adds the previous observed day's ``avg_price`` in the group and the change against it in percent."""
    w = Window.partitionBy(group).orderBy("snapshot_date")
    before = daily.withColumn("previous_avg_price", F.lag("avg_price").over(w))
    return before.withColumn("pct_change", pct_change(F.col("avg_price"), F.col("previous_avg_price")))


def daily_price_change(df: DataFrame) -> DataFrame:
    """Each category-day mean against the category's previous observed day, on rounded means."""
    return with_day_change(daily_category_avg(df), "category").select(
        "category", "snapshot_date", "avg_price", "previous_avg_price", "pct_change"
    )


def top_n_per_category(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` dearest rows per category (null prices first), ties broken by item and day.

    ``row_number() <= n`` is planned as a partial and final group limit, so each
    map task keeps only ``n`` rows per category before the shuffle.
    """
    w = Window.partitionBy("category").orderBy(F.col("price").desc_nulls_first(), "item_id", "snapshot_date")
    return (
        df.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("item_id", "snapshot_date", "listing_title", "category", "price", F.col("position").cast("int"))
    )


def category_price_spread(df: DataFrame, min_rows: int = 100) -> DataFrame:
    """Cheapest, dearest and spread per category with more than ``min_rows`` rows, widest first."""
    return (
        df.groupBy("category")
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count("*").alias("total_listing"))
        .where(F.col("total_listing") > min_rows)
        .select(
            "category",
            "min_price",
            "max_price",
            (F.col("max_price") - F.col("min_price")).cast(MONEY).alias("price_spread"),
            "total_listing",
        )
        .orderBy(F.col("price_spread").desc_nulls_last())
    )


def shipping_comparison(df: DataFrame, by=()) -> DataFrame:
    """Mean price and rows of free-shipping against paid-shipping rows."""
    return (
        df.withColumn("shipping_type", shipping_type(F.col("shipping_cost")))
        .groupBy(*by, "shipping_type")
        .agg(mean_2dp(F.col("price")).alias("avg_price"), F.count("*").alias("total_listing"))
    )


def shipping_comparison_by_category(df: DataFrame) -> DataFrame:
    """``shipping_comparison`` within each category."""
    return shipping_comparison(df, by=("category",)).select("category", "shipping_type", "avg_price", "total_listing")


def scan_listings(df: DataFrame, categories=None, start=None, end=None) -> DataFrame:
    """The slice the dashboard reads: given categories (all when empty) within an inclusive date range."""
    out = df
    if categories:
        out = out.where(F.col("category").isin(list(categories)))
    if start is not None:
        out = out.where(F.col("snapshot_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("snapshot_date") <= F.lit(end).cast("date"))
    return out


def top_listings(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dearest rows overall, ties broken by item and day; planned as one top-k."""
    top = df.where(F.col("price").isNotNull()).orderBy(F.col("price").desc(), "item_id", "snapshot_date").limit(n)
    w = Window.orderBy(F.col("price").desc(), "item_id", "snapshot_date")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "item_id",
        "snapshot_date",
        "listing_title",
        "category",
        "price",
    )


def category_daily_kpis(df: DataFrame) -> DataFrame:
    """Per category and day: rows, mean, lowest and highest price, free-shipping share."""
    return df.groupBy("category", "snapshot_date").agg(
        F.count("*").alias("listings"),
        mean_2dp(F.col("price")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        share(F.count_if(ships_free(F.col("shipping_cost"))), F.count("*")).alias("free_shipping_rate"),
    )


def _price_by(df: DataFrame, label: str) -> DataFrame:
    per = df.groupBy("category", label).agg(F.count("*").alias("listings"), mean_2dp(F.col("price")).alias("avg_price"))
    w = Window.partitionBy("category")
    return per.withColumn("share", share(F.col("listings"), F.sum("listings").over(w)))


def condition_price_by_category(df: DataFrame) -> DataFrame:
    """Rows, mean price and share per condition within each category."""
    return _price_by(df, "condition").select("category", "condition", "listings", "avg_price", "share")


def location_price_by_category(df: DataFrame) -> DataFrame:
    """Rows, mean price and share per seller country within each category."""
    return _price_by(df, "seller_location").select("category", "seller_location", "listings", "avg_price", "share")


def shipping_price_correlation(df: DataFrame) -> DataFrame:
    """Population Pearson correlation of shipping cost and price per category.

    Only rows with both values count; the coefficient is null below two such
    rows or when either variable has no variance.
    """
    both = F.col("price").isNotNull() & F.col("shipping_cost").isNotNull()
    x = F.when(both, F.col("shipping_cost").cast("double"))
    y = F.when(both, F.col("price").cast("double"))
    per = df.groupBy("category").agg(
        F.count_if(both).alias("rows"),
        (F.min(x) < F.max(x)).alias("x_varies"),
        (F.min(y) < F.max(y)).alias("y_varies"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
    )
    ok = (F.col("rows") >= 2) & F.col("x_varies") & F.col("y_varies")
    r = F.try_divide(F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy")))
    return per.select("category", "rows", F.when(ok, r).alias("correlation"))


def listing_age_by_category(df: DataFrame) -> DataFrame:
    """Days from creation to snapshot per category: rows, dated rows, mean and largest age."""
    age = F.datediff("snapshot_date", "item_creation_date")
    return df.groupBy("category").agg(
        F.count("*").alias("listings"),
        F.count("item_creation_date").alias("dated"),
        F.avg(age.cast("double")).alias("avg_age_days"),
        F.max(age).cast("int").alias("max_age_days"),
    )


def seller_country_price_gap(df: DataFrame) -> DataFrame:
    """Per category, day and seller country: rows, mean price, the category-day mean, and the gap.

    ``price_gap`` is the country's unrounded mean minus the category-day's
    unrounded mean, rounded half away from zero to 2 places; it shows where
    sellers from one country price above or below their category that day.
    """
    per = df.groupBy("category", "snapshot_date", "seller_location").agg(
        F.count("*").alias("listings"), F.sum("price").alias("s"), F.count("price").alias("n")
    )
    w = Window.partitionBy("category", "snapshot_date")
    mean = F.try_divide(F.col("s"), F.col("n").cast("decimal(18,0)"))
    cat_mean = F.try_divide(F.sum("s").over(w), F.sum("n").over(w).cast("decimal(18,0)"))
    return per.select(
        "category",
        "snapshot_date",
        "seller_location",
        "listings",
        F.round(mean, 2).cast(MONEY).alias("avg_price"),
        F.round(cat_mean, 2).cast(MONEY).alias("category_avg_price"),
        F.round(mean - cat_mean, 2).cast(MONEY).alias("price_gap"),
    )


# Price endings looked for, in the order they are tested, as the cents digits.
PRICE_ENDINGS = [("99", ".99"), ("95", ".95"), ("00", ".00")]


def price_ending_mix(df: DataFrame, endings=PRICE_ENDINGS) -> DataFrame:
    """Per category, how many priced rows end in .99, .95 or .00 and how many in other cents.

    Charm prices (.99, .95) against round prices show how sellers in a
    category set prices; ``share`` is over the category's priced rows.
    """
    cents = F.format_string("%02d", (F.abs(F.col("price")) * 100 % 100).cast("int"))
    label = F.lit("other")
    for digits, name in reversed(endings):
        label = F.when(cents == digits, F.lit(name)).otherwise(label)
    counts = (
        df.where(F.col("price").isNotNull())
        .withColumn("ending", label)
        .groupBy("category", "ending")
        .agg(F.count("*").alias("listings"))
    )
    return counts.withColumn("share", share(F.col("listings"), F.sum("listings").over(Window.partitionBy("category"))))
