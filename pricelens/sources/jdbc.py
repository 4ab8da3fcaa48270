"""Reading the raw and clean tables from, and appending rows to, a relational database over JDBC.

Reads are split into parallel range queries on a numeric column, so a large
table is not pulled through one connection; writes go out in batches per
partition. JDBC has no conflict clause, so new clean rows are chosen with the
insert-if-absent join first and then appended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.cleaning import new_keys_only

WRITE_BATCH = 1000


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """Reads ``table`` in ``num_partitions`` range queries on ``partition_column``."""
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds is not None and bounds["lo"] is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(bounds["lo"]),
            upperBound=str(bounds["hi"]),
            numPartitions=str(num_partitions),
        )
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = WRITE_BATCH):
    """Appends rows in batches of ``batch_size`` statements per round trip."""
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {})).mode(
        "append"
    ).save()


def sync_new_clean_rows(spark: SparkSession, clean_rows: DataFrame, url: str, table: str, properties=None) -> int:
    """Appends the clean rows whose ``(item_id, snapshot_date)`` the database table lacks; returns their count."""
    dates = [r[0] for r in clean_rows.select("snapshot_date").distinct().collect()]
    existing = read_jdbc_table(spark, url, table, properties)
    if dates:
        existing = existing.where(F.col("snapshot_date").isin(dates))
    fresh = new_keys_only(clean_rows, existing).cache()
    n = fresh.count()
    append_jdbc(fresh, url, table, properties)
    fresh.unpersist()
    return n
