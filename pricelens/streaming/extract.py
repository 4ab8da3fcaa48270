"""Flattening search pages as they land, read as a stream.

Pages of one feed can arrive in different batches and out of offset order,
and a run's ordinals depend on all of its feeds. Each micro-batch therefore
stores its pages and extracts every run it touched again from all stored pages.

Pages and records lie in one folder per batch, its version, and a run's latest
version counts. A batch writes only its own version, so a stop midway loses
nothing stored earlier, and the batch run again replaces what it had written.
The staged JSON Lines files hold the latest version alone.

A feed's pages are released in offset order only while no earlier page is
missing: offsets step by the page limit the responses report, and a gap holds
the later pages back. When the stream ends, :func:`release_held` re-extracts
the runs that still hold pages, with no hold-back, which gives the batch
extraction's result.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import ingest
from pricelens.session import reliable_checkpoint
from pricelens.schemas import SEARCH_PAGES, STAGED_OUTPUT_COLUMNS, STAGED_RECORDS
from pricelens.sources.staged import write_staged_lines
from pricelens.sources.tables import read_if_exists

VERSION = T.StructField("version", T.LongType())
VERSIONED_PAGES = T.StructType([*SEARCH_PAGES.fields, VERSION])
VERSIONED_RECORDS = T.StructType([*STAGED_RECORDS.fields, VERSION])


def released_pages(pages: DataFrame) -> DataFrame:
    """Pages of each feed up to its first gap in the offset sequence ``0, L, 2L, ...``."""
    unique = ingest.unique_pages(pages)
    feed = Window.partitionBy(*ingest.FEED)
    limit = F.get_json_object(F.col("body"), "$.limit").cast("int")
    step = F.coalesce(F.min(limit).over(feed), F.min(F.when(F.col("page_offset") > 0, F.col("page_offset"))).over(feed))
    order = Window.partitionBy(*ingest.FEED).orderBy("page_offset")
    expected = (F.row_number().over(order) - 1) * step
    marked = unique.withColumn("expected", expected)
    gap = F.min(F.when(F.col("page_offset") != F.col("expected"), F.col("page_offset"))).over(feed)
    return marked.withColumn("gap", gap).where(F.col("gap").isNull() | (F.col("page_offset") < F.col("gap"))).drop(
        "expected", "gap"
    )


def stored_pages(spark: SparkSession, state_dir: str) -> DataFrame:
    """All pages taken so far, with the ``version`` that brought them."""
    return read_if_exists(spark, f"{state_dir}/pages", VERSIONED_PAGES)


def extract_runs(runs: DataFrame, version: int, categories: DataFrame, state_dir: str, staged_dir: str, hold_back=True) -> None:
    """Extracts the given runs from the stored pages as a new version of their records and staged files.

    A run without records gets a staged file of one blank line, so nothing of
    an earlier version stays behind.
    """
    spark = runs.sparkSession
    pages = stored_pages(spark, state_dir).drop("version").join(runs, "run_id", "left_semi")
    if hold_back:
        pages = released_pages(pages)
    target = f"{state_dir}/records/version={version}"
    ingest.extract_listings(pages, categories).write.mode("overwrite").partitionBy("run_id").parquet(target)
    records = spark.read.schema(STAGED_RECORDS).parquet(target)
    blank = runs.join(records, "run_id", "left_anti").select("run_id", F.lit(1).alias("line_no"), F.lit("").alias("line"))
    write_staged_lines(ingest.staged_lines(records).unionByName(blank), staged_dir)


def update_batch(batch: DataFrame, batch_id: int, categories: DataFrame, state_dir: str, staged_dir: str) -> None:
    """Stores a batch of pages and extracts the runs it touched again."""
    version = 2 * batch_id
    (
        batch.select(*SEARCH_PAGES.names)
        .dropDuplicates()
        .write.mode("overwrite")
        .partitionBy("run_id")
        .parquet(f"{state_dir}/pages/version={version}")
    )
    runs = stored_pages(batch.sparkSession, state_dir).where(F.col("version") == version).select("run_id").distinct()
    extract_runs(runs, version, categories, state_dir, staged_dir)


def release_held(spark: SparkSession, categories: DataFrame, state_dir: str, staged_dir: str) -> None:
    """After the stream ends, extracts runs whose feeds still hold pages, with no hold-back.

    Its version lies between those of the last batch and of the next one.
    """
    pages = stored_pages(spark, state_dir)
    last = pages.agg(F.max("version")).first()[0]
    if last is not None:
        pages = pages.drop("version")
        held = ingest.unique_pages(pages).join(released_pages(pages), [*ingest.FEED, "page_offset"], "left_anti")
        runs = reliable_checkpoint(held.select("run_id").distinct())
        extract_runs(runs, last + 1, categories, state_dir, staged_dir, hold_back=False)


def read_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each run's latest staged records, in the documented column order."""
    records = read_if_exists(spark, f"{state_dir}/records", VERSIONED_RECORDS)
    versions = stored_pages(spark, state_dir).select("run_id", "version").unionByName(records.select("run_id", "version"))
    latest = versions.groupBy("run_id").agg(F.max("version").alias("version"))
    return records.join(latest, ["run_id", "version"], "left_semi").select(*STAGED_OUTPUT_COLUMNS)


def streaming_extract(
    spark: SparkSession,
    pages_table: str,
    categories: DataFrame,
    state_dir: str,
    staged_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the stream from the page table; returns the ``StreamingQuery``.

    Call :func:`release_held` once the query has stopped. ``state_dir`` belongs
    to the checkpoint: a stream with a new checkpoint needs a new one.
    """
    reader = spark.readStream.schema(SEARCH_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(pages_table)
    categories = reliable_checkpoint(categories)

    def each(batch: DataFrame, batch_id: int) -> None:
        update_batch(batch, batch_id, categories, state_dir, staged_dir)

    writer = pages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
