"""One alert for each order that is still open when its promised delivery date passes.

Exports arrive as a stream in the order of their export time, which is the clock. Each batch
moves the clock to its newest export, and every order whose newest version was open at its
promised date by then is alerted, also without another export of the order.

What a batch leaves for the next is stored as a table: the newest version of each order that is
open, and the orders alerted so far. A batch writes its alerts to a folder of its own number and
keeps the state it began with, so one that is repeated after a restart replaces what it left,
and no alert is lost or repeated.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.operators import orders as O
from strata.sources.tables import read_parts

ALERT_SCHEMA = "order_id BIGINT, alert_ts TIMESTAMP_NTZ, estimated_ts TIMESTAMP_NTZ, status STRING"
CLOSED = ["delivered", *O.INACTIVE_STATUSES]
_STATE = "order_id BIGINT, extracted_ts TIMESTAMP_NTZ, estimated_ts TIMESTAMP_NTZ, status STRING, is_open BOOLEAN, alerted BOOLEAN"


def _versions(exports: DataFrame) -> DataFrame:
    """The valid version of each order at each export time, in the columns of the state."""
    is_open = F.col("delivered_ts").isNull() & F.col("estimated_ts").isNotNull() & ~F.coalesce(F.col("status").isin(CLOSED), F.lit(False))
    order = [F.col(c).isNull() for c in ("delivered_ts", "carrier_ts")]
    for c in ("status", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts", "estimated_ts"):
        order += [F.col(c).isNull(), F.col(c)]
    first = F.min_by(F.struct("estimated_ts", "status", is_open.alias("is_open")), F.struct(*order)).alias("v")
    return O.clean_orders(exports).groupBy("order_id", "extracted_ts").agg(first).select("order_id", "extracted_ts", "v.*", F.lit(False).alias("alerted"))


def _watch(out_dir: str, state_dir: str):
    """The function that handles a batch of exports. Of the tables of state, it reads one and replaces
    the other, which only the batch before needed."""
    def handle(batch: DataFrame, number: int) -> None:
        clock = F.lit(str(batch.agg(F.max("extracted_ts")).first()[0])).try_cast("timestamp_ntz")
        rows = read_parts(batch.sparkSession, posixpath.join(state_dir, f"turn={number % 2}"), _STATE).unionByName(_versions(batch))
        until = F.lead("extracted_ts").over(Window.partitionBy("order_id").orderBy("extracted_ts"))
        due = F.greatest("extracted_ts", "estimated_ts")
        in_force = F.when(F.col("until").isNull(), due <= clock).otherwise(due < F.col("until"))
        seen = rows.withColumn("until", until).withColumn("alert_ts", F.when(F.col("is_open") & in_force, due))
        newest = F.max_by(F.struct("extracted_ts", "estimated_ts", "status", "is_open"), "extracted_ts").alias("newest")
        first = F.min_by(F.struct("alert_ts", "estimated_ts", "status"), "alert_ts").alias("first")
        orders = seen.groupBy("order_id").agg(newest, first, F.max("alerted").alias("before")).persist()
        try:
            is_new = ~F.col("before") & F.col("first").isNotNull()
            orders.where(is_new).select("order_id", "first.*").write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch={number}"))
            after = orders.select("order_id", "newest.*", (F.col("before") | is_new).alias("alerted")).where("alerted OR is_open")
            after.write.mode("overwrite").parquet(posixpath.join(state_dir, f"turn={(number + 1) % 2}"))
        finally:
            orders.unpersist()
    return handle


def stream_overdue_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every export file not yet processed and return all alerts so far. Rows of equal
    export time must arrive together. The state is stored beside Spark's own below ``checkpoint``."""
    reader = spark.readStream.schema(spark.read.parquet(source_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source_dir).writeStream.foreachBatch(_watch(out_dir, posixpath.join(checkpoint, "watched")))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, out_dir, ALERT_SCHEMA)
