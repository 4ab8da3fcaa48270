"""Parquet tables: reading a named table from a folder, and partitioned appends."""

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ["categories", "search_pages", "staged_lines", "raw_listings", "listing_history"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables: ``name.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (a Hadoop file system check, not a local one)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty DataFrame with ``schema`` when it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Appends rows to a Parquet table partitioned by ``partition_col``."""
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer partitions than cores.

    JSON parsing is CPU-bound; a table stored as one unsplittable file would
    otherwise be parsed by one task. A large table arrives in many splits and
    is left as it is, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_raw_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table of a folder of tables, spread over the cores for payload parsing."""
    return spread(read_table(spark, base_dir, "raw_listings"))
