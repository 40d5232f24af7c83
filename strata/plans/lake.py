"""Raw-zone jobs over the landing log: audit counts and tail, latest complete
snapshots, snapshot-to-snapshot changes, storage growth and failed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import lake as L
from strata.session import Tables


def object_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes in the raw zone per source and overall."""
    return L.object_count(Tables(spark, data_dir).landed_objects)


def tail_objects_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The audit's last ``n`` objects in key order, as printed lines."""
    return L.tail_objects(Tables(spark, data_dir).landed_objects, n)


def select_latest_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Objects of each source's newest complete snapshot (as of a time if given)."""
    t = Tables(spark, data_dir)
    return L.select_latest(t.landed_objects, t.snapshot_runs, as_of)


def snapshot_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """File changes between consecutive complete snapshots of each source."""
    t = Tables(spark, data_dir)
    return L.snapshot_diff(t.landed_objects, t.snapshot_runs)


def storage_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone growth per source and month."""
    return L.storage_by_month(Tables(spark, data_dir).landed_objects)


def failed_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashed landing runs with what they left behind."""
    t = Tables(spark, data_dir)
    return L.failed_runs(t.snapshot_runs, t.landed_objects)
