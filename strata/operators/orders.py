"""Order exports: cleaning, the latest version of each order, and clean order lines.

An order is exported many times as it moves through its steps. Its state is the
row with the greatest ``extracted_ts``; ties go to the row with a delivery time,
then with a carrier time, then the smallest cleaned status. Exact copies count once.

Scale notes: no step gathers one order's rows in one task. Exact copies are
dropped by a distinct that combines map-side and shuffles on all columns, so a
hot order (or a hot group of copies) spreads over many tasks. The latest version
is then the least value of a sort-key struct per order, a partial aggregation:
each task sends at most one row per order to the shuffle, however many versions
it holds. Later joins on ``order_id`` are left to adaptive execution, which
splits a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions.money import cents
from strata.functions.text import clean_lower
from strata.operators.validate import Rule

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable",
                  "invoiced", "processing", "created", "approved"]
INACTIVE_STATUSES = ["canceled", "unavailable"]

ORDER_COLUMNS = ["order_id", "shopper_id", "status", "purchase_ts", "approved_ts",
                 "carrier_ts", "delivered_ts", "estimated_ts", "extracted_ts"]
LINE_COLUMNS = ["order_id", "line_no", "product_id", "merchant_id", "ship_limit_ts", "price", "freight"]


def clean_orders(purchases: DataFrame, *extra: str) -> DataFrame:
    """One row per export row: status trimmed and lower-cased (null when empty),
    ``status_valid`` when it is a known status. ``extra`` columns stay. Idempotent."""
    status = clean_lower("status")
    return purchases.select(
        *[status.alias("status") if c == "status" else F.col(c) for c in ORDER_COLUMNS],
        F.coalesce(status.isin(ORDER_STATUSES), F.lit(False)).alias("status_valid"), *extra)


def latest_key() -> Column:
    """A struct whose least value among an order's distinct rows is its latest
    version (the rule above, then the remaining columns in ascending order as a
    deterministic tie-break), with the row's columns as the payload. Each
    sort field is a null flag followed by the value, so nulls sort last; the
    extraction time is negated (in exact microseconds) to sort descending."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def asc(c: str) -> list[Column]:
        return [F.col(c).isNull(), F.col(c)]
    keys = [F.col("extracted_ts").isNull(),
            -F.timestamp_diff("MICROSECOND", epoch, F.col("extracted_ts").cast("timestamp_ntz")),
            F.col("delivered_ts").isNull(), F.col("carrier_ts").isNull(), *asc("status"),
            *asc("purchase_ts"), *asc("approved_ts"), *asc("carrier_ts"), *asc("delivered_ts"),
            *asc("estimated_ts"), *asc("shopper_id")]
    payload = [F.col(c).alias(c) for c in ORDER_COLUMNS if c != "order_id"]
    return F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], *payload)


def _unpack_latest(picked: DataFrame, *extra: str) -> DataFrame:
    return picked.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"],
                         *extra)


def latest_orders(purchases: DataFrame) -> DataFrame:
    """One row per order_id: its latest exported version, status cleaned, and
    ``n_versions``, the number of distinct (cleaned) rows of the order."""
    rows = clean_orders(purchases).drop("status_valid").dropDuplicates()
    picked = rows.groupBy("order_id").agg(F.min(latest_key()).alias("_v"),
                                          F.count(F.lit(1)).cast("int").alias("n_versions"))
    return _unpack_latest(picked, "n_versions")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines (all columns compared). The distinct combines copies
    map-side and shuffles on all columns, so a hot order is spread out."""
    return lines.select(*LINE_COLUMNS).dropDuplicates()


def priced_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines with price > 0 and freight null or >= 0; price and
    freight as cents-exact decimals, null freight as 0. Orders are not checked."""
    return (distinct_lines(lines)
            .filter((F.col("price") > 0) & (F.col("freight").isNull() | (F.col("freight") >= 0)))
            .select("order_id", "line_no", "product_id", "merchant_id", "ship_limit_ts",
                    cents("price").alias("price"),
                    F.coalesce(cents("freight"), F.lit(0).cast("decimal(12,2)")).alias("freight")))


def clean_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean order lines (``priced_lines``) whose order_id is present in ``orders``."""
    return priced_lines(lines).join(orders.select("order_id"), "order_id", "left_semi")


def order_rules(known_shopper: str = "_known_shopper") -> list[Rule]:
    """Rules for latest orders, in report order."""
    return [
        ("status_valid", F.coalesce(F.col("status").isin(ORDER_STATUSES), F.lit(False))),
        ("approved_after_purchase", F.col("approved_ts").isNull() | (F.col("approved_ts") >= F.col("purchase_ts"))),
        ("delivered_after_carrier", F.col("delivered_ts").isNull()
         | (F.col("carrier_ts").isNotNull() & (F.col("delivered_ts") >= F.col("carrier_ts")))),
        ("delivered_has_time", ~F.coalesce(F.col("status") == "delivered", F.lit(False)) | F.col("delivered_ts").isNotNull()),
        ("known_shopper", F.coalesce(F.col(known_shopper), F.lit(False))),
    ]


def with_known_shopper(orders: DataFrame, shoppers: DataFrame, flag: str = "_known_shopper") -> DataFrame:
    """Flag orders whose shopper_id exists in ``shoppers``."""
    ids = shoppers.select("shopper_id").dropDuplicates().withColumn(flag, F.lit(True))
    return orders.join(ids, "shopper_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def active_orders(latest: DataFrame) -> DataFrame:
    """Latest orders that were not canceled or made unavailable."""
    return latest.filter(~F.coalesce(F.col("status").isin(INACTIVE_STATUSES), F.lit(False)))


def latest_versions(exports: DataFrame) -> DataFrame:
    """One row per order of raw or cleaned exports, with ``ORDER_COLUMNS``: the latest version,
    the least ``latest_key``. Copies need not be dropped for that, so each task sends at most one row
    per order to the shuffle."""
    rows = clean_orders(exports).drop("status_valid")
    return _unpack_latest(rows.groupBy("order_id").agg(F.min(latest_key()).alias("_v")))
