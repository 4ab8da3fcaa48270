"""Staged JSON lines to raw rows: no validation, no dedup, one load time per load.

Raw ids must exceed every id already stored and increase with
``(run_id, line_no)``. A global ``row_number`` would sort the whole load in one
task; instead each run gets an offset from a running total of its largest
line number over the small per-run table, and a line's id is
``max_id + run_offset + line_no``. Ids stay unique and ordered, with gaps where
lines were not loaded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.payload import is_json_object

BLANK_LINE = "blank_line"
BAD_JSON = "not_a_json_object"
BROKEN_ARRAY = "not_a_json_array"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(run_id, line_no)``: rows with the same pair are copies of one line."""
    return lines.dropDuplicates(["run_id", "line_no"])


def line_problem() -> Column:
    """Why a staged line is not loaded, or null when it is one complete JSON object."""
    return F.when(F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$"), F.lit(BLANK_LINE)).when(
        ~is_json_object(F.col("line")), F.lit(BAD_JSON)
    )


def run_offsets(lines: DataFrame) -> DataFrame:
    """Per run of a load: the id offset, the running total of earlier runs' largest line numbers."""
    per_run = lines.groupBy("run_id").agg(F.max("line_no").alias("max_line"))
    w = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_run.select("run_id", F.coalesce(F.sum("max_line").over(w), F.lit(0)).cast("long").alias("run_offset"))


def raw_rows(lines: DataFrame, max_id: Column, loaded_at: str):
    """``(rows, skipped)``: raw rows for the loadable lines, and the lines not loaded with a reason.

    ``max_id`` is a column holding the largest id already stored (null for an
    empty table), typically a scalar subquery over the raw table.
    """
    unique = distinct_lines(lines).withColumn("problem", line_problem())
    offsets = run_offsets(unique)
    loaded_ts = F.lit(loaded_at).cast("timestamp_ntz")
    ok = unique.where(F.col("problem").isNull()).join(offsets, "run_id", "inner")
    rows = ok.select(
        (F.coalesce(max_id, F.lit(0)).cast("long") + F.col("run_offset") + F.col("line_no")).alias("id"),
        F.get_json_object(F.col("line"), "$.item_id").alias("item_id"),
        F.col("line").alias("raw_json"),
        loaded_ts.alias("scraped_at"),
        F.to_date(loaded_ts).alias("load_date"),
    )
    skipped = unique.where(F.col("problem").isNotNull()).select("run_id", "line_no", "line", "problem")
    return rows, skipped


def snapshot_rows(entries: DataFrame, max_id: int, loaded_at: str) -> DataFrame:
    """The entries of snapshot files as raw rows with their run and ordinal, and why an entry isn't loaded.

    ``entries`` come from ``read_snapshot_files``. Every element of an array
    file is a row; of a JSON Lines file, every line that is a JSON object. Ids
    lie above ``max_id`` and increase with the ordinal within a file, since each
    file gets the range after the files before it. A row with a ``problem`` is
    not to be stored.
    """
    problem = F.when(F.col("line").isNull(), F.lit(BROKEN_ARRAY)).when(~F.col("array"), line_problem())
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    ranges = entries.groupBy("file").agg(F.max("ordinal").alias("size"))
    ranges = ranges.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    loaded_ts = F.lit(loaded_at).cast("timestamp_ntz")
    return entries.join(F.broadcast(ranges), "file").select(
        "run_id",
        "ordinal",
        (F.lit(max_id) + F.col("offset") + F.col("ordinal")).cast("long").alias("id"),
        F.get_json_object("line", "$.item_id").alias("item_id"),
        F.col("line").alias("raw_json"),
        loaded_ts.alias("scraped_at"),
        F.to_date(loaded_ts).alias("load_date"),
        "file",
        problem.alias("problem"),
    )
