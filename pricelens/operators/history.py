"""Item-level price histories over the clean table.

The clean table holds at most one row per item and day, so windows partitioned
by ``item_id`` are bounded by the number of days in the history, whatever the
table's size. Work that only needs one value per item uses a grouped aggregate
instead, which combines on the map side.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.money import pct_change, share
from pricelens.schemas import MONEY


# Orders of an item's rows: by day, a repeated key's rows by id, so results
# stay deterministic even on a table that breaks its unique key.
def _first():
    return F.struct(F.col("snapshot_date"), F.col("id"))


def _last():
    return F.struct(F.col("snapshot_date"), -F.col("id"))


def _changes(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("item_id").orderBy("snapshot_date", "id")
    return df.withColumn("previous_date", F.lag("snapshot_date").over(w)).withColumn(
        "previous_price", F.lag("price").over(w)
    )


def _is_change():
    return F.col("price").isNotNull() & F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))


def item_price_history(df: DataFrame) -> DataFrame:
    """Per item: first and last day, days seen, first and last price, range, changes, last category."""
    flagged = _changes(df).withColumn("changed", _is_change())
    return flagged.groupBy("item_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count("*").alias("days_seen"),
        F.min_by("price", _first()).alias("first_price"),
        F.max_by("price", _last()).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if("changed").alias("price_changes"),
        F.max_by("category", _last()).alias("last_category"),
    )


def item_price_changes(df: DataFrame) -> DataFrame:
    """Every change of an item's price between two consecutive observations, whatever the gap."""
    return (
        _changes(df)
        .where(_is_change())
        .select(
            "item_id",
            "snapshot_date",
            "category",
            "previous_date",
            "previous_price",
            "price",
            (F.col("price") - F.col("previous_price")).cast(MONEY).alias("change"),
            pct_change(F.col("price"), F.col("previous_price")).alias("pct_change"),
        )
    )


def new_and_gone_items(df: DataFrame) -> DataFrame:
    """Per category and day: rows, rows of items seen for the first time, and for the last time."""
    w = Window.partitionBy("item_id")
    flagged = df.withColumn("first", F.min("snapshot_date").over(w)).withColumn("last", F.max("snapshot_date").over(w))
    return flagged.groupBy("category", "snapshot_date").agg(
        F.count("*").alias("listings"),
        F.count_if(F.col("snapshot_date") == F.col("first")).alias("new_items"),
        F.count_if(F.col("snapshot_date") == F.col("last")).alias("last_items"),
    )


def item_presence_runs(df: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive calendar days on which each item was seen."""
    days = df.select("item_id", "snapshot_date").distinct()
    w = Window.partitionBy("item_id").orderBy("snapshot_date")
    islands = days.withColumn("island", F.date_sub("snapshot_date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("item_id", "island").agg(
        F.min("snapshot_date").alias("run_start"), F.max("snapshot_date").alias("run_end")
    )
    wr = Window.partitionBy("item_id").orderBy("run_start")
    return runs.select(
        "item_id",
        "run_start",
        "run_end",
        (F.datediff("run_end", "run_start") + 1).cast("int").alias("days"),
        F.row_number().over(wr).cast("int").alias("run_no"),
    )


def missing_snapshot_days(df: DataFrame) -> DataFrame:
    """Days within the table's date range on which a category has no rows.

    The calendar is generated per category from the table's overall bounds,
    which a window over the small per-category table supplies.
    """
    per = df.groupBy("category").agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    everywhere = Window.partitionBy()
    cats = per.select("category", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi"))
    cats = cats.where(F.col("category").isNotNull())
    calendar = cats.select("category", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    present = df.select("category", F.col("snapshot_date").alias("missing_date")).distinct()
    return calendar.join(present, on=["category", "missing_date"], how="left_anti")


def chained_price_index(df: DataFrame, base: float = 100.0) -> DataFrame:
    """Chained daily price index per category from items priced on both consecutive present days.

    The day's relative is the geometric mean of matched items' price ratios; the
    index is the base times the running product of relatives, computed as the
    exponential of a running sum of mean log ratios.
    """
    dates = df.select("category", "snapshot_date").distinct()
    wd = Window.partitionBy("category").orderBy("snapshot_date")
    dates = dates.withColumn("prev_date", F.lag("snapshot_date").over(wd))
    priced = (
        df.where(F.col("price") > 0)
        .groupBy("category", "item_id", "snapshot_date")
        .agg(F.min("price").cast("double").alias("p"))
    )
    # A null category is one group too; its struct equals itself in the join.
    days = dates.where(F.col("prev_date").isNotNull()).select(
        F.struct("category", "snapshot_date").alias("_day"), "prev_date"
    )
    seen = Window.partitionBy("category", "item_id").orderBy("snapshot_date")
    matched = (
        priced.withColumn("last_date", F.lag("snapshot_date").over(seen))
        .withColumn("pp", F.lag("p").over(seen))
        .withColumn("_day", F.struct("category", "snapshot_date"))
        .join(days, "_day")
        .where(F.col("last_date") == F.col("prev_date"))
    )
    rel = matched.groupBy("category", "snapshot_date").agg(
        F.count("*").alias("matched_items"), F.avg(F.log(F.col("p") / F.col("pp"))).alias("log_rel")
    )
    out = dates.join(
        rel, on=[dates["category"].eqNullSafe(rel["category"]), dates["snapshot_date"] == rel["snapshot_date"]], how="left"
    ).select(
        dates["category"],
        dates["snapshot_date"],
        F.coalesce(rel["matched_items"], F.lit(0)).alias("matched_items"),
        F.coalesce(rel["log_rel"], F.lit(0.0)).alias("log_rel"),
    )
    wc = Window.partitionBy("category").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "category",
        "snapshot_date",
        F.col("matched_items").cast("long"),
        (F.lit(base) * F.exp(F.sum("log_rel").over(wc))).alias("price_index"),
    )


def top_price_movers(df: DataFrame, n: int = 5) -> DataFrame:
    """Per category, the items whose price moved most on the latest day against their previous priced row."""
    latest = df.select(F.max("snapshot_date")).scalar()
    priced = df.where(F.col("price").isNotNull())
    on_d = priced.where(F.col("snapshot_date") == latest).select("item_id", "category", "price", "snapshot_date")
    before = (
        priced.where(F.col("snapshot_date") < latest)
        .groupBy("item_id")
        .agg(F.max_by(F.struct("snapshot_date", "price"), _last()).alias("prev"))
    )
    moves = on_d.join(before, "item_id").select(
        "category",
        "item_id",
        F.col("prev.snapshot_date").alias("previous_date"),
        F.col("prev.price").alias("previous_price"),
        "price",
        (F.col("price") - F.col("prev.price")).cast(MONEY).alias("change"),
    )
    moves = moves.where(F.col("change") != 0).withColumn(
        "pct_change", pct_change(F.col("price"), F.col("previous_price"))
    )
    w = Window.partitionBy("category").orderBy(F.abs("change").desc(), "item_id")
    return (
        moves.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select(
            "category",
            F.col("position").cast("int"),
            "item_id",
            "previous_date",
            "previous_price",
            "price",
            "change",
            "pct_change",
        )
    )


def price_stickiness(df: DataFrame) -> DataFrame:
    """Per category, how often listings seen on several days keep their price.

    An item counts in the category of its latest row. ``observations`` are
    consecutive pairs of its rows with both prices known; ``changes`` those
    whose prices differ. ``never_changed_share`` is the share of multi-day
    items with no change; ``change_rate`` is changes over observations.
    """
    flagged = _changes(df).withColumn(
        "observed", F.col("price").isNotNull() & F.col("previous_price").isNotNull()
    ).withColumn("changed", _is_change())
    items = flagged.groupBy("item_id").agg(
        F.max_by("category", _last()).alias("category"),
        F.count("*").alias("days"),
        F.count_if("observed").alias("observations"),
        F.count_if("changed").alias("changes"),
    )
    multi = items.where(F.col("days") >= 2)
    return multi.groupBy("category").agg(
        F.count("*").alias("items"),
        share(F.count_if(F.col("changes") == 0), F.count("*")).alias("never_changed_share"),
        F.sum("observations").alias("observations"),
        F.sum("changes").alias("changes"),
        share(F.sum("changes"), F.sum("observations")).alias("change_rate"),
    )


def relist_price_changes(df: DataFrame) -> DataFrame:
    """Every return of a listing after days unseen, with its price before the gap and after it.

    A listing's days split into runs of consecutive calendar days; each pair of
    consecutive runs is one return. ``price_before`` is the price on the last
    day of the earlier run, ``price_after`` on the first day of the next; the
    change shows whether sellers relist cheaper. Windows are per item, so they
    are bounded by the number of days.
    """
    days = df.groupBy("item_id", "snapshot_date").agg(
        F.min_by("price", "id").alias("price"), F.min_by("category", "id").alias("category")
    )
    w = Window.partitionBy("item_id").orderBy("snapshot_date")
    islands = days.withColumn("island", F.date_sub("snapshot_date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("item_id", "island").agg(
        F.min("snapshot_date").alias("run_start"),
        F.max("snapshot_date").alias("run_end"),
        F.min_by("price", "snapshot_date").alias("start_price"),
        F.max_by("price", "snapshot_date").alias("end_price"),
        F.min_by("category", "snapshot_date").alias("start_category"),
    )
    wr = Window.partitionBy("item_id").orderBy("run_start")
    pairs = (
        runs.withColumn("back_date", F.lead("run_start").over(wr))
        .withColumn("price_after", F.lead("start_price").over(wr))
        .withColumn("category", F.lead("start_category").over(wr))
        .where(F.col("back_date").isNotNull())
    )
    change = (F.col("price_after") - F.col("end_price")).cast(MONEY)
    return pairs.select(
        "item_id",
        "category",
        F.col("run_end").alias("gone_after"),
        "back_date",
        (F.datediff("back_date", "run_end") - 1).cast("int").alias("gap_days"),
        F.col("end_price").alias("price_before"),
        "price_after",
        change.alias("change"),
        pct_change(F.col("price_after"), F.col("end_price")).alias("pct_change"),
    )
