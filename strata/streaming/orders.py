"""Order exports as a stream.

``stream_latest_orders`` keeps a stored table of each order's latest version: every
micro-batch becomes one batch of the table (``strata.sources.order_table``), so one that
is replayed after a restart replaces itself.

``stream_daily_counts`` counts distinct orders per purchase day. A row is too late
when the end of its purchase day lies more than ``late_days`` before its own
export time; that test uses only the row, so the result does not depend on how
the stream is split into micro-batches. Pairs (day, order) are deduplicated in
streaming state. A day is stored once, when the watermark has passed its deadline;
with exports arriving in export-time order no row that counts comes after that.
"""

from __future__ import annotations

import posixpath

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.sources.order_table import add_batch, stored_orders

LATEST_COLUMNS = ["order_id", "status", "purchase_ts", "delivered_ts", "extracted_ts"]


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_latest_orders(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process every export file not yet processed (an ``availableNow`` run that
    resumes from ``checkpoint``) and return the stored table."""
    schema = spark.read.parquet(source_dir).schema
    query = (_source(spark, source_dir, schema, files_per_batch)
             .writeStream.foreachBatch(lambda batch, number: add_batch(batch, table_path, f"stream-{number}"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_orders(spark, table_path).select(*LATEST_COLUMNS)


def counted_rows(rows: DataFrame, late_days: int = 3) -> DataFrame:
    """Rows that are not too late, with their purchase ``day`` and the day's
    ``deadline`` (end of the day plus the lateness limit)."""
    day = F.to_date("purchase_ts")
    deadline = (F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days)))
    return (rows.select("order_id", "extracted_ts", day.alias("day"), deadline.alias("deadline"))
                .filter(F.col("extracted_ts") <= F.col("deadline")))


def _write_days(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("day", "n_orders").write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch_id={batch_id}"))
    return write


def stream_daily_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        late_days: int = 3, files_per_batch: int | None = None) -> DataFrame:
    """Distinct orders per purchase day, late exports accepted up to ``late_days``
    after the day ends. Resumes from ``checkpoint``; returns the days stored so far,
    which are final. ``close_daily_counts`` stores the others once the input has ended."""
    schema = spark.read.parquet(source_dir).schema
    kept = counted_rows(_source(spark, source_dir, schema, files_per_batch), late_days)
    # A deadline is at most late_days + 1 day after its row's export time; the
    # margin keeps every counted row inside the watermark.
    # Watermarks need a zoned timestamp; the cast keeps the deadlines' order.
    days = (kept.withColumn("_deadline", F.col("deadline").cast("timestamp"))
                .withWatermark("_deadline", f"{late_days + 4} days")
                .dropDuplicates(["day", "order_id", "_deadline"])
                .groupBy("_deadline", "day").agg(F.count(F.lit(1)).alias("n_orders")))
    query = (days.writeStream.outputMode("append").foreachBatch(_write_days(out_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_days(spark, out_dir)


def close_daily_counts(spark: SparkSession, source_dir: str, out_dir: str, late_days: int = 3) -> DataFrame:
    """Store the days that are still open, counted from the exports, and return all days.
    For the end of the input, when no later export can close them. Calling it again
    stores the same days again in their place."""
    final = stored_days(spark, out_dir, closing=False)
    kept = counted_rows(spark.read.parquet(source_dir), late_days)
    still_open = (kept.join(final, "day", "left_anti").groupBy("day").agg(F.count_distinct("order_id").alias("n_orders")))
    _write_days(out_dir)(still_open, _CLOSING)
    return stored_days(spark, out_dir)


#: Takes the place of a batch number for the days stored when the input has ended.
_CLOSING = -1


def stored_days(spark: SparkSession, out_dir: str, closing: bool = True) -> DataFrame:
    """The days stored so far, with or without those stored by ``close_daily_counts``."""
    fs, path = pafs.FileSystem.from_uri(out_dir)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:  # no batch has run yet
        return spark.createDataFrame([], "day DATE, n_orders BIGINT")
    days = spark.read.schema("day DATE, n_orders BIGINT, batch_id BIGINT").parquet(out_dir)
    return (days if closing else days.where(F.col("batch_id") != _CLOSING)).select("day", "n_orders")
