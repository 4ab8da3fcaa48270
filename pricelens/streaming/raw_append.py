"""Loading staged lines into the raw table continuously as they land.

The line table is read with the file source. A line landed twice, in the same
or a later batch, is added once: each batch stores the keys of its lines in a
table partitioned by run, and a later batch looks up only the runs it holds. So
the stream itself carries no state that grows with the lines.

The foreach-batch sink is made idempotent through a small batch log written
before the raw append: a replayed batch reuses its logged load time and id
base, so it produces the same ids and skips those already stored.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import loading
from pricelens.schemas import RAW_LISTINGS, STAGED_LINES
from pricelens.sources.tables import append_partitioned, read_if_exists, table_exists

BATCH_LOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.StringType()),
        T.StructField("base_id", T.LongType()),
        T.StructField("top_id", T.LongType()),
    ]
)
LINE_KEY = ["run_id", "line_no"]
SEEN_LINES = "run_id string, line_no long, batch_id long"


def new_lines(batch: DataFrame, batch_id: int, seen_table: str) -> DataFrame:
    """The batch's lines that no earlier batch held, one row each; stores their keys under the batch."""
    spark = batch.sparkSession
    earlier = (
        read_if_exists(spark, seen_table, SEEN_LINES)
        .where(F.col("batch_id") < batch_id)
        .join(batch.select("run_id").distinct(), "run_id", "left_semi")
    )
    fresh = loading.distinct_lines(batch).join(earlier, LINE_KEY, "left_anti")
    fresh.select(*LINE_KEY).write.mode("overwrite").partitionBy("run_id").parquet(f"{seen_table}/batch_id={batch_id}")
    return fresh


def _base_for_batch(spark: SparkSession, raw_table: str, log_table: str, batch_id: int):
    """The logged ``(loaded_at, base_id)`` of a batch, or a new pair when the batch is new."""
    log = read_if_exists(spark, log_table, BATCH_LOG)
    mine = log.where(F.col("batch_id") == batch_id).collect()
    if mine:
        return mine[0]["loaded_at"], mine[0]["base_id"], True
    # Other jobs append raw rows too, and a logged batch may not have stored its rows yet.
    logged = log.agg(F.max("top_id")).first()[0]
    stored = read_if_exists(spark, raw_table, RAW_LISTINGS).agg(F.max("id")).first()[0]
    top = max(logged or 0, stored or 0)
    return datetime.now().isoformat(sep=" ", timespec="microseconds"), top, False


def append_batch(
    batch: DataFrame, batch_id: int, raw_table: str, log_table: str, skipped_table: str | None = None
) -> None:
    """Appends one batch of distinct new lines as raw rows with the batch's load time."""
    spark = batch.sparkSession
    lines = batch.cache()
    loaded_at, base_id, replay = _base_for_batch(spark, raw_table, log_table, batch_id)
    rows, skipped = loading.raw_rows(lines, F.lit(base_id), loaded_at)
    rows = rows.cache()
    top = rows.agg(F.max("id")).first()[0]
    if not replay:
        entry = spark.createDataFrame([(batch_id, loaded_at, base_id, int(top or base_id))], BATCH_LOG)
        entry.write.mode("append").parquet(log_table)
    else:
        at = F.lit(loaded_at).cast("timestamp_ntz")
        stored = read_if_exists(spark, raw_table, RAW_LISTINGS).where(
            (F.col("load_date") == F.to_date(at)) & (F.col("scraped_at") == at)
        )
        rows = rows.join(stored.select("id"), "id", "left_anti")
    append_partitioned(rows, raw_table, "load_date")
    if skipped_table:
        out = skipped.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if replay and table_exists(spark, skipped_table):
            seen = spark.read.parquet(skipped_table).where(F.col("batch_id") == batch_id)
            out = out.join(seen.select("run_id", "line_no"), ["run_id", "line_no"], "left_anti")
        out.write.mode("append").parquet(skipped_table)
    rows.unpersist()
    lines.unpersist()


def streaming_raw_append(
    spark: SparkSession,
    lines_table: str,
    raw_table: str,
    state_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the stream from the staged-line table into the raw table; returns the ``StreamingQuery``.

    ``state_dir`` holds the batch log, the keys of the lines taken and the table
    of lines not loaded. It belongs to the checkpoint: a stream with a new
    checkpoint needs a new one.
    """
    reader = spark.readStream.schema(STAGED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_table)
    log_table = f"{state_dir}/batch_log"
    skipped_table = f"{state_dir}/not_loaded"

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, f"{state_dir}/seen")
        append_batch(fresh, batch_id, raw_table, log_table, skipped_table)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
