"""Operators over the raw zone's landing log: which snapshots are complete, what
they hold, how they differ, how the zone grows and which runs failed.

The landing log has one row per landed object (``object_key`` =
``source/snapshot_id/name``) and one row per landing run. Every snapshot is a
full copy of its source, so reports that must not multiply rows first pick
snapshots through the (small) run table and semi-join the objects to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.functions.time import month_of
from strata.operators.grouping import with_group_values


def complete_snapshots(runs: DataFrame) -> DataFrame:
    """(source, snapshot_id, started_ts) of snapshots whose run finished."""
    return (runs.filter(F.col("finished_ts").isNotNull())
                .groupBy("source", "snapshot_id").agg(F.min("started_ts").alias("started_ts")))


def latest_complete(runs: DataFrame, as_of=None) -> DataFrame:
    """Per source, the complete snapshot with the greatest id started at or before
    ``as_of`` (any time when ``as_of`` is None): one row per source."""
    done = complete_snapshots(runs)
    if as_of is not None:
        done = done.filter(F.col("started_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    return done.groupBy("source").agg(F.max("snapshot_id").alias("snapshot_id"))


def select_latest(objects: DataFrame, runs: DataFrame, as_of=None) -> DataFrame:
    """Objects of each source's newest complete snapshot. The chosen snapshots are
    one row per source, so the semi join broadcasts them and, over a lake stored
    by source and snapshot, prunes every other snapshot's files."""
    chosen = latest_complete(runs, as_of)
    return (objects.join(chosen, ["source", "snapshot_id"], "left_semi")
                   .select("object_key", "source", "snapshot_id", "name", "size_bytes"))


def snapshot_diff(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """Per source, each complete snapshot against the previous complete one, per
    file name: added, removed, changed (other sha256) or unchanged.

    Each object is emitted twice, as the current side of its own snapshot's pair
    and as the previous side of the next snapshot's pair; one aggregation by
    (source, pair, name) then sees both sides. That is a single shuffle with no
    full outer join.
    """
    done = complete_snapshots(runs).select("source", "snapshot_id")
    by_id = Window.partitionBy("source").orderBy("snapshot_id")
    pairs = (done.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(by_id))
                 .withColumn("next_snapshot_id", F.lead("snapshot_id").over(by_id)))
    objs = objects.select("source", "snapshot_id", "name", "sha256").join(pairs, ["source", "snapshot_id"])
    cur = (objs.filter(F.col("prev_snapshot_id").isNotNull())
               .select("source", "snapshot_id", "name", F.col("sha256").alias("cur_sha"),
                       F.lit(None).cast("string").alias("prev_sha")))
    prev = (objs.filter(F.col("next_snapshot_id").isNotNull())
                .select("source", F.col("next_snapshot_id").alias("snapshot_id"), "name",
                        F.lit(None).cast("string").alias("cur_sha"), F.col("sha256").alias("prev_sha")))
    both = (cur.unionByName(prev)
               .groupBy("source", "snapshot_id", "name")
               .agg(F.max("cur_sha").alias("cur_sha"), F.max("prev_sha").alias("prev_sha"),
                    F.max(F.col("cur_sha").isNotNull()).alias("in_cur"),
                    F.max(F.col("prev_sha").isNotNull()).alias("in_prev")))
    change = (F.when(~F.col("in_prev"), "added")
               .when(~F.col("in_cur"), "removed")
               .when(F.col("cur_sha") != F.col("prev_sha"), "changed")
               .otherwise("unchanged"))
    prev_ids = pairs.select("source", "snapshot_id", "prev_snapshot_id")
    return (both.join(prev_ids, ["source", "snapshot_id"])
                .select("source", "snapshot_id", "name", "prev_snapshot_id", change.alias("change")))


def object_count(objects: DataFrame, by_source: bool = True) -> DataFrame:
    """Objects and bytes over all history: one row per source (when ``by_source``)
    plus the total with source null. The total is a global aggregate of the
    per-source rows, so it exists (with zeros) even for an empty input."""
    per_source = (objects.groupBy("source")
                  .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").cast("bigint").alias("total_bytes")))
    total = per_source.agg(F.lit(None).cast("string").alias("source"),
                           F.coalesce(F.sum("n_objects"), F.lit(0)).cast("bigint").alias("n_objects"),
                           F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
    return per_source.unionByName(total) if by_source else total


def tail_objects(objects: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` greatest object keys in code-point order as printed audit lines,
    ranked 1 (smallest of them) to n. A top-n, planned as one bounded sort per task."""
    top = objects.orderBy(F.col("object_key").desc()).limit(n).select("object_key", "size_bytes")
    rank = F.row_number().over(Window.orderBy("object_key")).cast("int")
    return top.select(rank.alias("rank"), "object_key",
                      F.format_string("  - %s (%d bytes)", "object_key", "size_bytes").alias("line"))


def storage_by_month(objects: DataFrame) -> DataFrame:
    """Raw-zone growth per source and month of landing, with the bytes that repeat
    a content already landed in an earlier snapshot of the source.

    A content that recurs in most snapshots is spread over many tasks.
    """
    tagged = with_group_values(objects, ["source", "sha256"], F.min("snapshot_id").alias("_first"))
    redundant = F.when(F.col("snapshot_id") > F.col("_first"), F.col("size_bytes")).otherwise(F.lit(0))
    return (tagged.groupBy("source", month_of("landed_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes"),
                 F.count_distinct("sha256").alias("distinct_contents"),
                 F.sum(redundant).cast("bigint").alias("redundant_bytes")))


def failed_runs(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Runs that crashed (no finish time), what they left in the raw zone, and
    whether the same source ran again later on the same UTC day."""
    day = F.to_date("started_ts")
    last_of_day = runs.groupBy("source", day.alias("_day")).agg(F.max("started_ts").alias("_last"))
    crashed = (runs.filter(F.col("finished_ts").isNull())
                   .withColumn("_day", day)
                   .join(last_of_day, ["source", "_day"]))
    left = (objects.groupBy("source", "snapshot_id")
                   .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").alias("bytes")))
    return (crashed.join(left, ["source", "snapshot_id"], "left")
                   .select("run_id", "source", "snapshot_id",
                           F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
                           F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                           (F.col("_last") > F.col("started_ts")).alias("retried")))
