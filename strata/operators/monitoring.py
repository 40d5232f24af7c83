"""Reports that watch over the business and its data: merchants' scores, the backlog of
open orders, and a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from strata.functions.text import strip_ws
from strata.operators import orders as O
from strata.operators.ranking import running_sums
from strata.session import checkpoint_root


def merchant_scorecard(lines: DataFrame, latest: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per merchant with a clean line: its orders, the share of them canceled or
    unavailable, lines handed to the carrier and the share handed over late, and the
    reviews of its orders with their mean score. Lines are summed per order first, so
    the busiest merchant's lines are not gathered in one task."""
    sold = O.priced_lines(lines).join(latest.select("order_id", "status", "carrier_ts"), "order_id")
    per_order = sold.groupBy("merchant_id", "order_id").agg(
        F.max(F.col("status").isin(O.INACTIVE_STATUSES)).alias("unfulfilled"),
        F.count("carrier_ts").alias("handed"), F.count_if(F.col("carrier_ts") > F.col("ship_limit_ts")).alias("late"))
    scores = (reviews.where(F.col("score").between(1, 5)).select("review_id", "order_id", "score").distinct()
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("score")))
    per = per_order.join(scores, "order_id", "left").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if("unfulfilled").alias("unfulfilled"),
        F.sum("handed").alias("n_handed"), F.sum("late").alias("late"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("n_reviews"), F.sum("score").alias("score"))
    return per.select("merchant_id", "n_orders", (F.col("unfulfilled") / F.col("n_orders")).alias("unfulfilled_share"),
                      "n_handed", F.when(F.col("n_handed") > 0, F.col("late") / F.col("n_handed")).alias("late_share"),
                      "n_reviews", F.when(F.col("n_reviews") > 0, F.col("score") / F.col("n_reviews")).alias("mean_score"))


def order_backlog(latest: DataFrame) -> DataFrame:
    """Open orders at the end of each day by the step they wait for, and how many are past
    their estimated delivery.

    Canceled and unavailable orders are left out, and delivered ones without a time of
    delivery. An order is in a step from one day to another, so it adds one on the first
    day and takes it back on the last; running sums over the days give the counts. The
    work is a few rows per order, not one for each day that it is open."""
    kept = O.active_orders(latest).where(~F.coalesce(F.col("status") == "delivered", F.lit(False)) | F.col("delivered_ts").isNotNull())
    never = F.lit("9999-12-31").cast("date")
    on = lambda name: F.coalesce(F.to_date(name), never)
    kept = kept.select(F.to_date("purchase_ts").alias("start"), on("approved_ts").alias("approved"), on("carrier_ts").alias("carrier"),
                       on("delivered_ts").alias("end"), on("estimated_ts").alias("due"))
    steps = {"n_to_approve": ("start", F.least("end", "carrier", "approved")), "n_to_dispatch": (F.greatest("start", "approved"), F.least("end", "carrier")),
             "n_in_transit": (F.greatest("start", "carrier"), F.col("end")), "n_overdue": (F.greatest("start", "due"), F.col("end"))}

    def change(step: str, first: Column | str, after: Column) -> Column:
        first = F.col(first) if isinstance(first, str) else first
        row = lambda day, by: F.struct(day.alias("day"), *(F.lit(by if s == step else 0).alias(s) for s in steps))
        return F.when(first < after, F.array(row(first, 1), row(after, -1)))

    changes = (kept.select(F.explode(F.flatten(F.array_compact(F.array(*(change(s, *x) for s, x in steps.items()))))).alias("c"))
               .select("c.*").groupBy("day").agg(*(F.sum(s).alias(s) for s in steps)))
    days = kept.agg(F.min("start").alias("a"), F.max("start").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    by_day = days.join(changes, "day", "left").na.fill(0)
    counts = running_sums(by_day.select("day", *(F.col(s).alias(f"{s}_change") for s in steps)), [F.col("day").asc()], {s: F.col(f"{s}_change") for s in steps})
    n_open = F.col("n_to_approve") + F.col("n_to_dispatch") + F.col("n_in_transit")
    return counts.select("day", n_open.alias("n_open"), *steps)


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, nulls, exact distinct values, and what its
    type allows: blank and longest texts, least and greatest numbers (NaN ignored) or
    times. Measures that don't fit the type are null.

    The rows of each value are counted column by column, and the measures taken from these
    counts. A task then holds the distinct values of one column only. Distinct counts of
    all columns in one aggregation would copy every row once per column."""
    def profile(field) -> DataFrame:
        value, kind = F.col("value"), field.dataType
        text, number, time = isinstance(kind, StringType), isinstance(kind, NumericType), isinstance(kind, (TimestampType, TimestampNTZType))
        real = F.when(~F.isnan(value.cast("double")), value.cast("double")) if number else None
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
        found = {
            "table_name": F.lit(name), "column_name": F.lit(field.name),
            "n_rows": rows(F.lit(True)), "n_null": rows(value.isNull()), "n_distinct": F.count(value),
            "n_blank": rows(strip_ws(value) == "") if text else F.lit(None).cast("bigint"),
            "max_chars": F.max(F.char_length(value)) if text else F.lit(None).cast("int"),
            "min_number": F.min(real) if number else F.lit(None).cast("double"), "max_number": F.max(real) if number else F.lit(None).cast("double"),
            "min_ts": F.min(value.cast("timestamp_ntz")) if time else F.lit(None).cast("timestamp_ntz"),
            "max_ts": F.max(value.cast("timestamp_ntz")) if time else F.lit(None).cast("timestamp_ntz")}
        values = table.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(*(measure.alias(key) for key, measure in found.items()))

    return reduce(DataFrame.unionByName, map(profile, table.schema.fields))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_columns`` of several tables by name. The rows of each table's profile are
    stored before the next table's turn: one plan for the columns of all tables would
    need much memory on the driver."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        checkpoint_root(df.sparkSession)
        return profile_columns(df, name).checkpoint()

    return reduce(DataFrame.unionByName, (stored(df, name) for name, df in tables.items()))
