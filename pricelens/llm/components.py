"""Connected components of a graph given by its links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint

#: Links that one task handles; few links over many partitions would mostly make small files.
TASK_LINKS = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Each round hangs all neighbours of a
    node under the smallest of them, first the larger ones, then the smaller
    ones, until the links form stars. Nodes without links to others are absent.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = reliable_checkpoint(edges), None
    tasks = 1 + edges.count() // TASK_LINKS
    edges = edges.coalesce(tasks)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.coalesce(tasks).distinct().coalesce(tasks)
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.unionByName(least.withColumnRenamed("m", "b")).coalesce(tasks)
        edges = reliable_checkpoint(edges.distinct().coalesce(tasks))
        now = edges.agg(F.count(F.lit(1)), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
