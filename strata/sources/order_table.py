"""The stored table of order exports: plain Parquet with one folder for each batch.

Adding a batch writes only that batch, and a batch that comes again replaces itself. Readers
take each order's latest version over all batches with one aggregation, so neither the order
of the batches nor a repeated one matters.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from strata.operators import orders as O
from strata.sources.tables import read_parts

_SCHEMA = ("order_id BIGINT, shopper_id BIGINT, status STRING, purchase_ts TIMESTAMP_NTZ, approved_ts TIMESTAMP_NTZ, "
           "carrier_ts TIMESTAMP_NTZ, delivered_ts TIMESTAMP_NTZ, estimated_ts TIMESTAMP_NTZ, extracted_ts TIMESTAMP_NTZ")


def add_batch(exports: DataFrame, path: str, batch: str) -> None:
    """Store raw order exports as the batch of that name."""
    rows = O.clean_orders(exports).drop("status_valid")
    rows.write.mode("overwrite").parquet(posixpath.join(path, f"batch={batch}"))


def stored_orders(spark: SparkSession, path: str) -> DataFrame:
    """One row per order: its latest version, with all columns of the exports."""
    return O.latest_versions(read_parts(spark, path, _SCHEMA))
