"""Incremental processing of completed snapshots.

A snapshot's manifest is committed only once all its objects are stored, and then
one record is added to the lake's flat ``completions`` folder
(``strata.sources.raw_zone``). That folder is the stream of completed snapshots:
one directory listing per micro-batch however long the history. Each call is an
``availableNow`` run that resumes from its checkpoint: it hands the manifest rows
of the snapshots completed since the previous call to a handler, once, and stops.
A handler that overwrites its output per batch id makes a replayed batch replace
the output of exactly its own snapshots.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.sources.raw_zone import COMPLETION_SCHEMA, MANIFEST_SCHEMA, completions_path

Handler = Callable[[DataFrame, int], None]


def completed_snapshots(spark: SparkSession, lake: str, per_batch: int) -> DataFrame:
    """Completion records of the lake as a stream, at most ``per_batch`` snapshots
    per micro-batch."""
    return (spark.readStream.schema(COMPLETION_SCHEMA).option("maxFilesPerTrigger", per_batch)
                 .parquet(completions_path(lake)))


def _objects_of(handler: Handler):
    def run(completions: DataFrame, batch_id: int) -> None:
        # At most per_batch manifest paths reach the driver; the manifests are read
        # by the executors.
        paths = sorted({r.manifest for r in completions.select("manifest").distinct().collect()})
        if not paths:
            return
        handler(completions.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(*paths), batch_id)
    return run


def process_new_snapshots(spark: SparkSession, lake: str, checkpoint: str, handler: Handler,
                          per_batch: int = 1000) -> None:
    """Run ``handler(objects, batch_id)`` over the manifest rows of the snapshots
    completed since the last call and return when they are done."""
    query = (completed_snapshots(spark, lake, per_batch).writeStream
             .foreachBatch(_objects_of(handler))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def store_per_batch(out_dir: str, call_no: int) -> Handler:
    """A handler writing each batch's objects, tagged with the call that processed
    them, to the batch's own folder. A batch replayed after a restart holds the same
    snapshots (the stream's offset log fixes them), so overwriting the batch folder
    replaces exactly those snapshots' output."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("key", "size_bytes", "source", "snapshot_id", F.lit(call_no).alias("call_no"))
              .write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch_id={batch_id}")))
    return handle


def processed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the per-batch handler stored, one row per object."""
    return (spark.read.parquet(out_dir)
                 .select(F.col("key").alias("object_key"), F.col("source").cast("string"),
                         F.col("snapshot_id").cast("string"), "size_bytes", F.col("call_no").cast("int")))
