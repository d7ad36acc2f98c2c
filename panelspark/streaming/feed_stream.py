"""Structured Streaming jobs over the mortality feed.

`stream_current` keeps the stored current table up to date from a stream of
feed files: every micro-batch is merged into the table (see
`current_table.merge`), and progress is tracked in the checkpoint, so a
stopped query restarts where it left off. A replayed micro-batch merges
again to the same result, so nothing is applied twice with a different
outcome. Late rows are never dropped: the merge compares load times.

`stream_load_monitor` counts received and rejected rows per UTC day of
arrival, cause and location in a checkpointed streaming aggregation without
a watermark, so rows arriving after later days still count in their own day.
Each micro-batch's updated counts are stored in the sink under its batch id;
a replay rewrites the same folder. The final per-day, per-cause counts take
each key's latest running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import utc_day
from panelspark.operators.feed import with_reason
from panelspark.sources.tables import MORTALITY_SCHEMA
from panelspark.streaming import current_table


def feed_stream(spark: SparkSession, source: str, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed read as a stream of Parquet files matching `source`."""
    reader = spark.readStream.schema(MORTALITY_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def state_folder(spark: SparkSession, source: str, root: str) -> str:
    """The folder under `root` for the tables and checkpoint of a stream over `source`.

    A stream never reads a file name twice. So the files that it was given are
    listed here with size and time, and once one of them has changed or gone, the
    stream starts afresh in a new folder. New files continue in the same one.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    number = 0
    while current_table.exists(spark, f"{root}/{number}/files"):
        known = spark.read.schema(files.schema).parquet(f"{root}/{number}/files")
        if known.join(files, files.columns, "left_anti").isEmpty():
            files = files.join(known, files.columns, "left_anti")
            break
        number += 1
    files.write.mode("append").parquet(f"{root}/{number}/files")
    return f"{root}/{number}"


def stream_current(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Merge every micro-batch of the feed into the stored table until the input is drained."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        current_table.merge(batch.sparkSession, table_path, batch, F.lit(f"stream-{batch_id}"))

    query = (stream.writeStream.foreachBatch(upsert)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


COUNT_KEY = ["day", "cause_id", "location_id"]


def stream_load_counts(spark: SparkSession, stream: DataFrame, causes: DataFrame, sink: str,
                       checkpoint: str) -> None:
    """Running received/rejected counts per (day, cause, location), stored per micro-batch."""
    flagged = with_reason(stream, causes).select(
        utc_day("loaded_at").alias("day"), "cause_id", "location_id",
        F.col("reason").isNotNull().cast("long").alias("rejected"))
    counts = flagged.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("row_count"),
                                             F.sum("rejected").alias("rejected"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(store)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def load_monitor(spark: SparkSession, sink: str) -> DataFrame:
    """Per (day, cause): rows, rejected rows and distinct locations, from the stored counts."""
    stored = spark.read.schema(
        "day date, cause_id bigint, location_id bigint, row_count bigint, rejected bigint, "
        "batch_id long").parquet(sink)
    latest = stored.groupBy(*COUNT_KEY).agg(
        F.max_by(F.struct("row_count", "rejected"), "batch_id").alias("c"))
    return latest.groupBy("day", "cause_id").agg(
        F.sum("c.row_count").alias("row_count"), F.sum("c.rejected").alias("rejected"),
        F.count("location_id").alias("distinct_locations"))
