"""Shards of bounded size by extendible hashing, with DataFrame functions only.

Each row has an address of 64 bits. The directory starts with as many prefix
bits as the total size calls for; then only buckets over the limit are split on
one more bit, until all fit.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 64


def address(key: Column) -> Column:
    """64 bits to deal a row by: 32 of its key, then 32 of its place in the input.

    The second half only matters if rows with one key exceed a shard.
    """
    high = F.xxhash64(key).bitwiseAND(F.lit(-1 << 32))
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32))


def prefix(depth: int) -> Column:
    """The first ``depth`` bits of the address, as a number."""
    return F.shiftrightunsigned("address", ADDRESS_BITS - depth) if depth else F.lit(0).cast("long")


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of each row, so that the texts of a shard hold at most ``limit`` bytes.

    Returns the key, ``n_bytes``, ``depth`` (the number of bits that name the
    shard) and ``shard``, those bits as text. A text over the limit gets a shard
    of its own. A null text has no bytes; null and repeated keys are dealt like
    others; an empty table gives an empty one.
    """
    rows = df.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    left = reliable_checkpoint(rows.withColumn("address", address(F.col(key))))
    total = left.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    depth = ceil(log2(total / limit)) if total > limit else 0
    done = []
    while True:
        named = left.withColumn("prefix", prefix(depth))
        over = (
            named.groupBy("prefix")
            .agg(F.sum("n_bytes").alias("held"), F.count(F.lit(1)).alias("rows"))
            .where((F.col("held") > limit) & (F.col("rows") > 1))
            .select("prefix")
        )
        over = reliable_checkpoint(over)
        bits = F.right(F.lpad(F.bin("prefix"), ADDRESS_BITS, "0"), F.lit(depth))
        fitting = named if depth == ADDRESS_BITS or over.isEmpty() else named.join(over, "prefix", "left_anti")
        done.append(fitting.select(key, "n_bytes", F.lit(depth).alias("depth"), bits.alias("shard")))
        if fitting is named:
            break
        left = named.join(over, "prefix", "left_semi").drop("prefix")
        depth += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
