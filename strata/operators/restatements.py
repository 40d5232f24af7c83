"""Monthly sales figures kept up to date by signed changes.

A daily run learns of new order exports. An order whose state changes is taken out of the
month it counted in and added to the month it counts in now, so a run reads only what the
orders it has news of had before, and the figures of all other orders stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.functions.money import TOTAL
from strata.functions.time import month_of
from strata.operators import orders as O

LOG_SCHEMA = ("run_date DATE, order_month STRING, n_orders BIGINT, revenue DECIMAL(18,2), "
              "n_orders_change BIGINT, revenue_change DECIMAL(18,2)")


def run_date(known_ts: Column, run_at: dt.time) -> Column:
    """The day of the first daily run at or after a time."""
    past_midnight = dt.timedelta(days=1) - dt.timedelta(hours=run_at.hour, minutes=run_at.minute, seconds=run_at.second)
    return F.to_date(known_ts + F.lit(past_midnight - dt.timedelta(microseconds=1)))


def order_states(purchases: DataFrame, run_at: dt.time) -> DataFrame:
    """(order_id, run_date, order_month) for every run with news of an order: the month it
    counts in from then on, null if it counts in none. Exports of a later run are later
    exports, so the latest version of a run is the order's state."""
    rows = O.clean_orders(purchases).withColumn("run_date", run_date(F.col("extracted_ts"), run_at))
    state = rows.groupBy("order_id", "run_date").agg(F.min(O.latest_key()).alias("state"))
    counts = ~F.coalesce(F.col("state.status").isin(O.INACTIVE_STATUSES), F.lit(False))
    return state.select("order_id", "run_date", F.when(counts, month_of("state.purchase_ts")).alias("order_month"))


def signed_changes(states: DataFrame, lines: DataFrame, after: dt.date | None) -> DataFrame:
    """(run_date, order_month, n_orders_change, revenue_change) of the runs later than
    ``after``, where either change is not zero."""
    history = Window.partitionBy("order_id").orderBy("run_date")
    moved = states.withColumn("before", F.lag("order_month").over(history))
    moved = moved.where(~F.col("before").eqNullSafe(F.col("order_month")))
    if after is not None:
        moved = moved.where(F.col("run_date") > F.lit(after))
    revenue = O.priced_lines(lines).groupBy("order_id").agg(F.sum("price").alias("revenue"))
    both = F.array(F.struct(F.col("before").alias("order_month"), F.lit(-1).alias("sign")),
                   F.struct("order_month", F.lit(1).alias("sign")))
    signed = (moved.join(revenue, "order_id", "left")
              .select("run_date", F.coalesce("revenue", F.lit(0)).alias("revenue"), F.inline(both)))
    return (signed.where(F.col("order_month").isNotNull()).groupBy("run_date", "order_month")
            .agg(F.sum("sign").alias("n_orders_change"), F.sum(F.col("sign") * F.col("revenue")).cast(TOTAL).alias("revenue_change"))
            .where("n_orders_change != 0 OR revenue_change != 0"))


def month_figures(log: DataFrame) -> DataFrame:
    """The latest figures of every month in the log of changes."""
    return (log.groupBy("order_month").agg(F.max_by(F.struct("n_orders", "revenue"), "run_date").alias("f"))
            .select("order_month", "f.*"))


def restate(log: DataFrame, purchases: DataFrame, lines: DataFrame, after: dt.date | None, run_at: dt.time) -> DataFrame:
    """The log rows of all runs later than ``after``, the last run in ``log``: each month whose
    figures changed, with the new figures and the changes."""
    if after is not None:
        news = purchases.where(run_date(F.col("extracted_ts"), run_at) > F.lit(after)).select("order_id").distinct()
        purchases, lines = purchases.join(news, "order_id", "left_semi"), lines.join(news, "order_id", "left_semi")
    changes = signed_changes(order_states(purchases, run_at), lines, after)
    known = month_figures(log).withColumnsRenamed({"n_orders": "n_before", "revenue": "revenue_before"})
    so_far = Window.partitionBy("order_month").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.join(known, "order_month", "left").select(
        "run_date", "order_month",
        (F.coalesce("n_before", F.lit(0)) + F.sum("n_orders_change").over(so_far)).alias("n_orders"),
        (F.coalesce("revenue_before", F.lit(0)) + F.sum("revenue_change").over(so_far)).cast(TOTAL).alias("revenue"),
        "n_orders_change", "revenue_change")
