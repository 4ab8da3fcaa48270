"""What moves a category's prices from day to day, and how its listings answer.

Both reports first sum the history up per category and day; everything after
that works on tables whose size depends on days and labels, not on listings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.money import exact_quotient, round_2dp
from pricelens.operators.analytics import with_day_change
from pricelens.operators.cleaning import dedup_first


def price_shift_drivers(df: DataFrame) -> DataFrame:
    """Each category-day's change in mean price, split into repriced, newly seen and vanished items.

    A day is compared with the category's previous day that has prices. Items
    on both days have stayed. ``repricing_effect`` is the change of their mean,
    ``new_effect`` what today's new items add to it, and ``gone_effect`` what
    the vanished ones had taken from or given to the previous mean; the three
    add up to ``total_change`` and are null when no item stayed.
    """
    rows = dedup_first(df.select("item_id", "snapshot_date", "id", "category", "price"))
    rows = rows.where(F.col("price").isNotNull()).select(F.struct("category").alias("group"), "item_id", "snapshot_date", "price")
    by_day = Window.partitionBy("group").orderBy("snapshot_date")
    days = rows.select("group", "snapshot_date").distinct()
    days = days.select(F.struct("group", "snapshot_date").alias("day"), F.lag("snapshot_date").over(by_day).alias("previous_date"))

    seen = Window.partitionBy("group", "item_id").orderBy("snapshot_date")
    stayed = F.col("last_date") == F.col("previous_date")
    sums = (
        rows.withColumn("last_date", F.lag("snapshot_date").over(seen))
        .withColumn("last_price", F.lag("price").over(seen))
        .withColumn("day", F.struct("group", "snapshot_date"))
        .join(days, "day")
        .groupBy("group", "snapshot_date", "previous_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("total"),
            F.count_if(stayed).alias("stayed_items"),
            F.sum(F.when(stayed, F.col("price"))).alias("stayed_now"),
            F.sum(F.when(stayed, F.col("last_price"))).alias("stayed_before"),
        )
    )
    sums = sums.withColumn("n_before", F.lag("n").over(by_day)).withColumn("total_before", F.lag("total").over(by_day))

    def mean(total, n):
        return F.try_divide(F.col(total).cast("double"), F.col(n))

    now, before = mean("total", "n"), mean("total_before", "n_before")
    kept_now, kept_before = mean("stayed_now", "stayed_items"), mean("stayed_before", "stayed_items")
    return sums.where(F.col("previous_date").isNotNull()).select(
        "group.category",
        "snapshot_date",
        "previous_date",
        "stayed_items",
        (F.col("n") - F.col("stayed_items")).alias("new_items"),
        (F.col("n_before") - F.col("stayed_items")).alias("gone_items"),
        (now - before).alias("total_change"),
        (kept_now - kept_before).alias("repricing_effect"),
        (now - kept_now).alias("new_effect"),
        (kept_before - before).alias("gone_effect"),
    )


def price_elasticity_by_bucket(df: DataFrame) -> DataFrame:
    """How many more or fewer listings each price bucket holds when its category's mean price moves.

    Every day of a category counts for every bucket that the category ever
    held, with no listings where it has no rows. ``elasticity`` is the slope of
    the change in listings, in percent, against the change in mean price, in
    percent; it is null unless two different price moves lie behind it.
    """
    counts = (
        df.select(F.struct("category").alias("group"), F.struct("price_bucket").alias("bucket"), "snapshot_date", "price")
        .groupBy("group", "bucket", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("price").alias("total"), F.count("price").alias("priced"))
    )
    mean = exact_quotient(F.sum("total"), F.sum("priced"))
    means = counts.groupBy("group", "snapshot_date").agg(round_2dp(mean).alias("avg_price"))
    grid = (
        with_day_change(means, "group")
        .select("group", "snapshot_date", "pct_change")
        .join(counts.select("group", "bucket").distinct(), "group")
        .join(counts.select("group", "bucket", "snapshot_date", "listings"), ["group", "bucket", "snapshot_date"], "left")
        .withColumn("listings", F.coalesce("listings", F.lit(0)))
    )
    before = F.lag("listings").over(Window.partitionBy("group", "bucket").orderBy("snapshot_date"))
    moves = grid.withColumn("before", before).withColumn("change", F.col("listings") - F.col("before"))
    move = F.col("pct_change").cast("double")
    x = F.when(F.col("before") > 0, move)
    y = F.when(move.isNotNull() & (F.col("before") > 0), 100 * F.col("change") / F.col("before"))
    return moves.groupBy("group", "bucket").agg(
        F.count_if(move > 0).alias("rises"),
        F.count_if(move < 0).alias("falls"),
        F.avg(F.when(move > 0, F.col("change"))).alias("avg_change_on_rise"),
        F.avg(F.when(move < 0, F.col("change"))).alias("avg_change_on_fall"),
        F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).alias("elasticity"),
    ).select("group.category", "bucket.price_bucket", "rises", "falls", "avg_change_on_rise", "avg_change_on_fall", "elasticity")
