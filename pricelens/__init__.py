"""pricelens: marketplace listing-price analytics on Spark.

The package turns landed search-result pages into a replayable raw table, cleans
them into a daily price history with one row per item and snapshot day, and
answers pricing questions over that history. Every operator is a function from
DataFrame to DataFrame built from Spark built-ins, so Catalyst plans the work
and it scales with the cluster.

Layout:

- ``functions``  column expressions: money, dates, payload JSON, labels
- ``sources``    table readers and writers: Parquet tables, staged JSON Lines, JDBC
- ``operators``  DataFrame operators: ingest, cleaning, analytics, measures,
                 item histories, distributions, data quality, price model
- ``plans``      batch jobs that read and write tables (load, replay, refresh)
                 and one job per named query over a folder of tables
- ``streaming``  Structured Streaming versions of the loads and figures
"""

__version__ = "0.1.0"
