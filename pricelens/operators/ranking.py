"""Exact ranks of prices within large groups, without sorting a whole group in one task.

A window ``partitionBy(category).orderBy(price)`` puts every row of a category
into one task. When one category holds a third of the history, that task never
ends. The helpers here count rows per ``(group, price)`` first, combined on the
map side, and take running totals over that small table. A price whose rows all
fall into one tile needs no order among its rows. Only the few prices that lie
across a tile boundary do, and their rows are ordered in ranges of item ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint


def group_key(group_cols) -> Column:
    """One struct column standing for the group; equal structs match in joins even with null fields."""
    return F.struct(*[F.col(g) for g in group_cols]) if group_cols else F.lit(0)


def price_levels(df: DataFrame, group_cols, price_col: str = "price") -> DataFrame:
    """Per group and distinct non-null price: ``n_at`` rows at it, ``below`` rows under it, ``n`` in the group."""
    counts = (
        df.where(F.col(price_col).isNotNull())
        .withColumn("_gk", group_key(group_cols))
        .groupBy("_gk", *group_cols, price_col)
        .agg(F.count("*").alias("n_at"))
    )
    w = Window.partitionBy("_gk").orderBy(price_col)
    return counts.withColumn(
        "below", F.coalesce(F.sum("n_at").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("n", F.sum("n_at").over(Window.partitionBy("_gk")))


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """Equal-count tile (1-based) of a 1-based rank among ``n`` rows, earlier tiles larger.

    The first ``n mod tiles`` tiles hold ``floor(n / tiles) + 1`` rows and the
    rest ``floor(n / tiles)``; a group smaller than ``tiles`` uses tiles 1 to n.
    """
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(rem + F.floor((rank - big - 1) / q) + 1)
    ).cast("int")


def tile_spans(df: DataFrame, group_cols, tiles: int, price_col: str = "price") -> DataFrame:
    """Per group and distinct price, null last: the first and the last tile that its rows take.

    Also ``below``, the rows ahead of that price, and ``n``, the rows of the group.
    """
    counts = df.groupBy(*group_cols, price_col).agg(F.count("*").alias("n_at"))
    w = Window.partitionBy(*group_cols).orderBy(F.col(price_col).asc_nulls_last())
    before = F.sum("n_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    placed = counts.withColumn("below", F.coalesce(before, F.lit(0))).withColumn(
        "n", F.sum("n_at").over(Window.partitionBy(*group_cols))
    )
    return placed.withColumn("first_tile", tile_of_rank(F.col("below") + 1, F.col("n"), tiles)).withColumn(
        "last_tile", tile_of_rank(F.col("below") + F.col("n_at"), F.col("n"), tiles)
    )


# Item id ranges that share the work of ordering the rows at one price.
ID_RANGES = 256


def row_tiles(df: DataFrame, group_cols, tiles: int, price_col: str = "price", order_cols=("item_id", "snapshot_date")):
    """Adds ``tile``: equal-count tiles per group by price (null last), then ``order_cols`` ascending.

    Rows at a price across a tile boundary are split at up to ``ID_RANGES``
    values of the first order column. Each cut is the value with the lowest
    hash in its hash bucket, so a rerun finds the same cuts.
    """
    first = order_cols[0]
    spans = tile_spans(df, group_cols, tiles, price_col).select(
        F.struct(*group_cols, price_col).alias("_at"), "below", "n", "first_tile", "last_tile"
    )
    rows = df.withColumn("_at", F.struct(*group_cols, price_col))
    whole = rows.join(spans.where("first_tile = last_tile"), "_at").select(*df.columns, F.col("first_tile").alias("tile"))

    # All further steps read the rows at the few prices across a boundary, so these are set aside once.
    split = reliable_checkpoint(rows.join(spans.where("first_tile < last_tile"), "_at"))
    hashed = F.struct(F.xxhash64(first).alias("h"), F.col(first).alias("cut"))
    cuts = (
        split.where(F.col(first).isNotNull())
        .groupBy("_at", F.pmod(F.hash(first), F.lit(ID_RANGES)).alias("bucket"))
        .agg(F.min(hashed)["cut"].alias("cut"))
        .groupBy("_at")
        .agg(F.collect_list("cut").alias("cuts"))
    )
    id_range = F.when(F.col(first).isNull(), F.lit(ID_RANGES + 1)).otherwise(
        F.size(F.filter("cuts", lambda cut: cut <= F.col(first)))
    )
    ranged = split.join(cuts, "_at", "left").withColumn("_range", id_range).drop("cuts")
    ahead = Window.partitionBy("_at").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_at", "_range")
        .agg(F.count("*").alias("n_range"))
        .select("_at", "_range", F.coalesce(F.sum("n_range").over(ahead), F.lit(0)).alias("ahead"))
    )
    order = Window.partitionBy("_at", "_range").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    rank = F.col("below") + F.col("ahead") + F.row_number().over(order)
    ordered = ranged.join(offsets, ["_at", "_range"]).select(
        *df.columns, tile_of_rank(rank, F.col("n"), tiles).alias("tile")
    )
    return whole.unionByName(ordered)
