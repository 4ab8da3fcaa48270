"""Competitors of each listing: what listings with similar titles in its category ask.

Titles are compared as sets of words, and many titles share a set, so the
search runs over distinct sets. Two sets of ``n`` and ``m`` words can only be
similar if they share a minimum of words, and then they also share one of
their first few when both list their rarest words first. Only such pairs are
looked at, and each is confirmed on the whole sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.cleaning import dedup_first
from pricelens.session import reliable_checkpoint

#: Sets that hold one word are compared in blocks of about this many.
SETS_PER_BLOCK = 5000


def title_words(title: Column) -> Column:
    """The distinct runs of Unicode letters and numbers in a text, lower-cased and sorted; null without any."""
    found = F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(title, F.lit(r"([\p{L}\p{N}]+)")), F.lower)))
    return F.when(F.size(found) > 0, found)


def similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of similar word sets in one group, in both orders and each set with itself.

    ``sets`` has a row per ``set_id`` with its ``group`` and ``words``. Sets are
    similar when the words in both make up at least half of those in either.

    Sets meet at each of their rarest words, and the join itself confirms them,
    so only similar pairs leave it. A pair counts at the rarest word that both
    hold. The sets that hold a common word are dealt over several blocks.
    """
    word = sets.select("group", "set_id", F.size("words").alias("n"), F.explode("words").alias("word"))
    rarity = word.groupBy("group", "word").agg(F.count(F.lit(1)).alias("held"))
    # Each word sets one of 62 bits: a bit that only one of two sets has stands for a word that the other lacks.
    bit = F.pow(F.lit(2), F.pmod(F.xxhash64("word"), F.lit(62))).cast("long")
    ordered = (
        word.join(rarity, ["group", "word"])
        .groupBy("group", "set_id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("held", "word"))).alias("ranked"), F.bit_or(bit).alias("bits"))
        .withColumn("words", F.col("ranked.word"))
    )
    # A set of n words needs (n + m) / 3 words in common with one of m words: at least 2n / 3 with a longer set, n / 2 with
    # a shorter one. So it shares one of its rarest words that come before so many others.
    def entries(needed: Column) -> DataFrame:
        first = F.slice("ranked", F.lit(1), F.col("n") - F.ceil(needed) + 1)
        found = ordered.select("group", "set_id", "n", "bits", "words", F.explode(first).alias("at"))
        return found.select("group", "set_id", "n", "bits", "words", "at.word", F.ceil(F.col("at.held") / SETS_PER_BLOCK).alias("blocks"))

    shorter = entries(2 * F.col("n") / 3).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    longer = entries(F.col("n") / 2).select(
        "group", "word", F.pmod(F.xxhash64("set_id"), "blocks").alias("block"),
        *[F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "bits", "words")],
    )
    both = F.array_intersect("words", "other_words")
    lacking = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not("other_bits")))
    # The cheap comparisons stand first: few pairs get as far as having their words compared.
    similar = shorter.join(longer, ["group", "word", "block"]).where(
        (F.col("n") <= F.col("other_n"))
        & (3 * (F.col("n") - lacking) >= F.col("n") + F.col("other_n"))
        & ((F.col("n") < F.col("other_n")) | (F.col("set_id") < F.col("other_set_id")))
        & (3 * F.size(both) >= F.col("n") + F.col("other_n"))
        & (F.get(both, 0) == F.col("word"))
    )
    a, b = F.col("set_id"), F.col("other_set_id")
    orders = F.array(*[F.struct(x.alias("a"), y.alias("b")) for x, y in ((a, b), (b, a))])
    return similar.select(F.inline(orders)).unionByName(sets.select(a.alias("a"), a.alias("b")))


def comparable_listing_prices(df: DataFrame) -> DataFrame:
    """Per item of the latest day: how many comparable items have a price, how many are cheaper, and their median.

    Comparable items share the category and at least half of the title words in
    either. Their prices are counted per word set, so a title that thousands of
    items share costs no more than one; the item's own price is then taken out
    of its set's counts. A title without words has no comparables.
    """
    latest = df.select(F.max("snapshot_date")).scalar()
    today = df.where(F.col("snapshot_date") == latest)
    items = dedup_first(today.select("item_id", "id", "listing_title", "category", "price"), ["item_id"])
    items = items.select("item_id", "category", "price", title_words(F.col("listing_title")).alias("words"))
    set_id = F.when(F.col("words").isNotNull(), F.unhex(F.md5(F.to_json(F.struct("category", "words")))))
    items = reliable_checkpoint(items.withColumn("set_id", set_id))

    sets = items.where("set_id is not null").groupBy("set_id").agg(
        F.first(F.struct("category")).alias("group"), F.first("words").alias("words")
    )
    asked = items.where("set_id is not null and price is not null").groupBy("set_id", "price").agg(F.count(F.lit(1)).alias("n"))
    by_price = Window.partitionBy("set_id").orderBy("price")
    levels = (
        similar_sets(sets).withColumnsRenamed({"a": "set_id", "b": "other_id"})
        .join(asked.withColumnsRenamed({"set_id": "other_id"}), "other_id")
        .groupBy("set_id", "price").agg(F.sum("n").alias("n"))
        .withColumn("upto", F.sum("n").over(by_price))
        .withColumn("all", F.sum("n").over(Window.partitionBy("set_id")))
    )
    below, half = F.col("upto") - F.col("n"), F.floor(F.col("all") / 2)
    middle = [F.max(F.when((below < half + k) & (half + k <= F.col("upto")), F.col("price"))).alias(f"p{k}") for k in range(3)]
    middles = levels.groupBy("set_id", "all").agg(*middle)
    own = levels.select("set_id", "price", "upto", below.alias("cheaper"))
    out = items.join(middles, "set_id", "left").join(own, ["set_id", "price"], "left")
    has_price = F.col("price").isNotNull()
    return out.select(
        "item_id",
        "category",
        "price",
        F.coalesce(F.col("all") - has_price.cast("int"), F.lit(0)).cast("long").alias("comparables"),
        F.when(has_price, F.coalesce("cheaper", F.lit(0))).alias("cheaper"),
        _median_of_others(has_price).alias("median_price"),
    )


def _median_of_others(has_price: Column) -> Column:
    """The median of the comparables' prices, from those at ranks ``p0`` to ``p2`` around the middle of ``all``.

    Taking one price out moves all ranks after it down by one.
    """
    half, even = F.floor(F.col("all") / 2), F.col("all") % 2 == 0
    p = [F.col(f"p{k}").cast("double") for k in range(3)]
    without_own = [F.when(half + k < F.col("upto"), p[k]).otherwise(p[k + 1]) for k in range(2)]
    others = F.when(even, without_own[0]).otherwise((without_own[0] + without_own[1]) / 2)
    return F.when(has_price, others).when(even, (p[0] + p[1]) / 2).otherwise(p[1])
