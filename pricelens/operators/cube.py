"""All dashboard measures under every combination of filters, as one table.

The history is summed up once per combination of the five filter columns. The
cube and all measures that compare its rows with each other work on those sums.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelens.functions.labels import ships_free
from pricelens.functions.money import exact_quotient, share
from pricelens.schemas import MONEY

#: Columns that the dashboard filters by.
FILTERS = ["category", "snapshot_date", "condition", "seller_location", "price_bucket"]

#: Size of the sketches that count items, as a power of two: a standard error below 1 %.
SKETCH_BITS = 14


def _summed(df: DataFrame) -> DataFrame:
    """A row per choice of filters; ``open`` columns tell which filters aren't set."""
    cells = df.groupBy(*FILTERS).agg(
        F.count(F.lit(1)).alias("listings"),
        F.hll_sketch_agg("item_id", F.lit(SKETCH_BITS)).alias("items"),
        F.sum("price").alias("total"),
        F.count("price").alias("priced"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
        F.count_if(ships_free(F.col("shipping_cost"))).alias("free"),
    )
    sums = [F.sum(c).alias(c) for c in ("listings", "total", "priced", "free")]
    counted = [
        F.sum(F.when(F.col("condition") == "New", F.col("listings"))).alias("new"),
        F.sum(F.when(F.col("price_bucket") == "High", F.col("listings"))).alias("high"),
    ]
    return cells.cube(*FILTERS).agg(
        *[F.grouping(c).cast("boolean").alias(f"open_{c}") for c in FILTERS],
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items"),
        *sums,
        *counted,
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def _alike_but_for(column: str) -> WindowSpec:
    """Rows that differ in one filter only: those that set it to any value, and the one that leaves it open."""
    others = [c for c in FILTERS if c != column]
    return Window.partitionBy(*others, *[f"open_{c}" for c in others])


def measure_cube(df: DataFrame) -> DataFrame:
    """The dashboard's measures for every choice of filters that matches a row.

    ``filtered_by`` names the filters that are set; the others are null. The
    number of items is an estimate. Growth compares the filtered day, or else
    the latest matching one, with the calendar day before. The leading
    categories have the highest mean price, the leading locations most listings.
    """
    rows = _summed(df).withColumn("mean", exact_quotient(F.col("total"), F.col("priced")))

    per_day = _alike_but_for("snapshot_date")
    day_before = per_day.orderBy(F.unix_date("snapshot_date")).rangeBetween(-1, -1)
    now, before = F.col("mean").cast("double"), F.col("mean_before").cast("double")
    rows = (
        rows.withColumn("mean_before", F.max(F.when(~F.col("open_snapshot_date"), F.col("mean"))).over(day_before))
        .withColumn("growth", F.when(~F.col("open_snapshot_date"), F.try_divide(now - before, before)))
        .withColumn("latest_growth", F.max_by("growth", "snapshot_date").over(per_day))
    )
    for column, measure in (("category", F.col("mean")), ("seller_location", F.col("listings"))):
        alike, is_set = _alike_but_for(column), ~F.col(f"open_{column}")
        rows = rows.withColumn("leads", is_set & (measure == F.max(F.when(is_set, measure)).over(alike)))
        named = F.array_sort(F.collect_list(F.when(F.col("leads"), F.col(column))).over(alike))
        unnamed = F.coalesce(F.bool_or(F.col("leads") & F.col(column).isNull()).over(alike), F.lit(False))
        leaders = F.when(unnamed, F.array_append(named, F.lit(None).cast("string"))).otherwise(named)
        own = F.when(measure.isNotNull(), F.array(column)).otherwise(F.array().cast("array<string>"))
        rows = rows.withColumn(f"top_{column}", F.when(is_set, own).otherwise(leaders))
        rows = rows.withColumn(f"held_by_top_{column}", F.when(is_set, F.col("listings")).otherwise(F.sum(F.when(F.col("leads"), F.col("listings"))).over(alike)))

    filtered_by = F.concat_ws(",", *[F.when(~F.col(f"open_{c}"), F.lit(c)) for c in FILTERS])
    return rows.select(
        filtered_by.alias("filtered_by"),
        *FILTERS,
        "listings",
        "items",
        share(F.col("total"), F.col("priced")).alias("avg_price"),
        (F.col("highest") - F.col("lowest")).cast(MONEY).alias("price_spread"),
        share(F.col("free"), F.col("listings")).alias("free_shipping_rate"),
        share(F.coalesce("new", F.lit(0)), F.col("listings")).alias("new_condition_rate"),
        share(F.coalesce("high", F.lit(0)), F.col("listings")).alias("high_bucket_rate"),
        F.when(F.col("open_snapshot_date"), F.col("latest_growth")).otherwise(F.col("growth")).alias("price_growth"),
        F.col("top_category").alias("top_categories"),
        F.col("top_seller_location").alias("top_locations"),
        share(F.col("held_by_top_seller_location"), F.col("listings")).alias("top_location_share"),
    )
