"""Price distributions: exact ranks and quantiles, outliers, and sketches for large histories.

Exact ranks go through ``ranking.price_levels`` and exact quantiles through
``percentile``: both count rows per distinct price first, so the sorted work
per group is bounded by its distinct prices. The approximate figures use Spark's mergeable sketches
(``percentile_approx`` and HLL sketches), which combine partially on the map side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.ranking import group_key, price_levels
from pricelens.schemas import MONEY

BAND_PROBS = [0.25, 0.5, 0.75]
SKETCH_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]
# Sketch accuracy: a rank error of about 1/ACCURACY of the group's rows.
SKETCH_ACCURACY = 10000
# log2 of the distinct-count sketch's register count: about 0.8% relative error.
DISTINCT_LG_K = 14


def exact_quantiles(probs):
    """Linear-interpolation quantiles of the non-null prices, as an array.

    Prices are whole cents, so quartiles have at most four places; rounding to
    them takes the floating-point error away.
    """
    values = F.percentile(F.col("price").cast("double"), [float(p) for p in probs])
    return F.transform(values, lambda v: F.round(v, 4))


def price_percentile_rank(df: DataFrame) -> DataFrame:
    """Per row, the share of its category-day's other prices that are strictly lower."""
    groups = ["category", "snapshot_date"]
    levels = price_levels(df, groups).select("_gk", "price", "below", "n")
    rows = df.withColumn("_gk", group_key(groups))
    joined = rows.join(levels, on=["_gk", "price"], how="left")
    rank = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("n") - 1))
    return joined.select(
        "item_id", "snapshot_date", "category", "price", F.when(F.col("price").isNotNull(), rank).alias("percent_rank")
    )


def competitive_price_bands(df: DataFrame) -> DataFrame:
    """Lower quartile, median and upper quartile of each category's prices on the latest day."""
    latest = df.select(F.max("snapshot_date")).scalar()
    day = df.where(F.col("snapshot_date") == latest)
    bands = day.groupBy("category").agg(
        F.first("snapshot_date").alias("as_of_date"), F.count("*").alias("listings"), exact_quantiles(BAND_PROBS).alias("q")
    )
    return bands.where(F.col("q").isNotNull()).select(
        "category",
        "as_of_date",
        "listings",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("p75"),
    )


def price_outliers(df: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows priced more than ``k`` interquartile ranges outside their category-day's quartiles."""
    groups = ["category", "snapshot_date"]
    rows = df.where(F.col("price").isNotNull()).withColumn("_gk", group_key(groups))
    q = rows.groupBy("_gk").agg(exact_quantiles([0.25, 0.75]).alias("q"))
    q = q.select("_gk", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    joined = rows.join(q, on="_gk", how="inner")
    iqr = F.col("q3") - F.col("q1")
    p = F.col("price").cast("double")
    side = F.when(p < F.col("q1") - F.lit(k) * iqr, F.lit("low")).when(p > F.col("q3") + F.lit(k) * iqr, F.lit("high"))
    return (
        joined.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("item_id", "snapshot_date", "category", "price", "q1", "q3", "side")
    )


def approx_price_quantiles(df: DataFrame, probs=SKETCH_PROBS, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate price deciles and quartiles per category over all days, one row per probability."""
    per = (
        df.where(F.col("price").isNotNull())
        .groupBy("category")
        .agg(F.percentile_approx("price", list(probs), accuracy).alias("values"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("values").alias("value"))
    return per.select("category", F.explode(pairs).alias("pv")).select(
        "category", F.col("pv.p").alias("p"), F.col("pv.value").cast(MONEY).alias("value")
    )


def approx_daily_median_price(df: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate median price per category and day, for groups with a price."""
    return (
        df.groupBy("category", "snapshot_date")
        .agg(
            F.count("*").alias("listings"),
            F.count("price").alias("priced"),
            F.percentile_approx("price", 0.5, accuracy).cast(MONEY).alias("median_price"),
        )
        .where(F.col("priced") > 0)
        .drop("priced")
    )


def approx_distinct_items(df: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct items per category and day, plus per category over all days (null date).

    Each category-day gets a DataSketches HLL sketch; the all-days figure is
    the union of that category's day sketches, so the history is read once.
    Small groups stay in the sketch's exact list mode, large ones carry a
    relative standard error of about ``1.04 / sqrt(2 ** lg_k)``.
    """
    days = df.groupBy("category", "snapshot_date").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("item_id", lg_k).alias("sketch")
    )
    totals = days.groupBy("category").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch")
    ).select("category", F.lit(None).cast("date").alias("snapshot_date"), "rows", "sketch")
    both = days.select("category", "snapshot_date", "rows", "sketch").unionByName(totals)
    return both.select(
        "category", "snapshot_date", F.col("rows").cast("long"), F.hll_sketch_estimate("sketch").alias("distinct_items")
    )
