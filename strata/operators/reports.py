"""Analytical reports over the cleaned orders, lines, payments and reviews.

Inputs are the latest order versions (``orders.latest_orders``), clean lines
(``orders.clean_lines``), accounts and products. Every report is an aggregation
that Spark combines map-side before the shuffle; global orders (ranks, running
shares, percentiles) go through ``strata.operators.ranking`` so that no step
funnels all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.functions.money import TOTAL
from strata.functions.text import clean_lower, clean_upper, nfc
from strata.functions.time import days_between, hours_between, month_of, whole_days_between
from strata.operators import entities as E
from strata.operators import orders as O
from strata.operators.gold import order_lines
from strata.operators.ranking import nearest_rank_percentiles, running_sums, value_quantiles
from strata.session import checkpoint_root


def _ratio(num, den) -> F.Column:
    """num / den as a double, 0 when den is 0 or null."""
    return F.when(F.coalesce(den, F.lit(0)) != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def shopper_state(df: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Add ``state``: the account's state trimmed and upper-cased, 'unknown' when
    null or the account is missing."""
    states = shoppers.select("shopper_id", clean_upper("state").alias("_state"))
    return (df.join(states, "shopper_id", "left")
              .withColumn("state", F.coalesce("_state", F.lit("unknown"))).drop("_state"))


def person_orders(latest: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Active orders (not canceled or unavailable) of known accounts, with the person."""
    return (O.active_orders(latest)
            .join(shoppers.select("shopper_id", "person_id"), "shopper_id")
            .select("order_id", "person_id", "purchase_ts"))


def order_revenue(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue (sum of clean line prices) per order with at least one clean line."""
    return O.clean_lines(lines, latest).groupBy("order_id").agg(F.sum("price").cast(TOTAL).alias("revenue"))


# --- persons ------------------------------------------------------------------

def lifetime_value(latest: DataFrame, lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per person: orders, revenue of their clean lines, first and last order, and
    average order value."""
    orders = person_orders(latest, shoppers).join(order_revenue(lines, latest), "order_id", "left")
    per = orders.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
        F.min("purchase_ts").alias("first_order"),
        F.max("purchase_ts").alias("last_order"))
    return per.withColumn("aov", F.col("revenue").cast("double") / F.col("n_orders"))


def rfm(latest: DataFrame, lines: DataFrame, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person as of the last purchase
    in any export, each scored 1-5 by rank quintile (5 best)."""
    as_of = purchases.agg(F.max("purchase_ts")).first()[0]
    ltv = lifetime_value(latest, lines, shoppers)
    base = ltv.select(
        "person_id",
        whole_days_between(F.col("last_order"), F.lit(as_of).cast("timestamp_ntz")).alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("revenue").alias("monetary"))
    # One row per person, read by three rankings: checkpointed once so each
    # ranking starts from stored rows instead of recomputing the lifetime values.
    checkpoint_root(base.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.count()
    scores = [("recency_days", "r", False), ("frequency", "f", True), ("monetary", "m", True)]
    scored = base
    for col, out, asc in scores:
        ranks = value_quantiles(base, col, 5, out, ascending=asc, n=n)
        scored = scored.join(ranks, col, "left")
    return scored.select("person_id", "recency_days", "frequency", "monetary", "r", "f", "m")


def repeat_buyers(latest: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per month of a person's first order: persons, persons with two or more
    orders, and their share."""
    per = person_orders(latest, shoppers).groupBy("person_id").agg(
        month_of(F.min("purchase_ts")).alias("first_month"), F.count(F.lit(1)).alias("n"))
    out = per.groupBy("first_month").agg(F.count(F.lit(1)).alias("n_persons"),
                                         F.count_if(F.col("n") >= 2).alias("n_repeat"))
    return out.withColumn("repeat_rate", _ratio(F.col("n_repeat"), F.col("n_persons")))


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cohort_retention(latest: DataFrame, shoppers: DataFrame, max_k: int = 35) -> DataFrame:
    """Per first-order month (cohort) and month distance k: distinct persons ordering
    in month cohort + k, and their share of the cohort."""
    orders = person_orders(latest, shoppers).withColumn("_m", _month_index(F.col("purchase_ts")))
    first = orders.groupBy("person_id").agg(F.min("_m").alias("_c"))
    active = (orders.select("person_id", "_m").distinct().join(first, "person_id")
              .withColumn("k", (F.col("_m") - F.col("_c")).cast("int"))
              .filter(F.col("k").between(0, max_k)))
    counts = active.groupBy("_c", "k").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("_size"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
    return (counts.join(sizes, "_c")
            .select(cohort.alias("cohort"), "k", "n_active",
                    (F.col("n_active") / F.col("_size")).alias("retention")))


# --- sales --------------------------------------------------------------------

def daily_revenue(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue and orders per purchase day from the first to the last day with a
    clean line (empty days as 0), with the running total of the year and the mean
    of the day and the six days before it. The day series is bounded by the
    calendar span, not by the data volume; the running total is a window per
    year and the weekly mean a fan-out to the next six days and a group-by, so
    no step holds the whole series in one task."""
    sold = order_lines(lines, latest).withColumn("day", F.to_date("purchase_ts"))
    per_day = sold.groupBy("day").agg(F.count_distinct("order_id").alias("n_orders"),
                                      F.sum("price").cast(TOTAL).alias("revenue"))
    days = (per_day.agg(F.min("day").alias("a"), F.max("day").alias("b"))
            .select(F.explode(F.sequence("a", "b")).alias("day")))
    filled = (days.join(per_day, "day", "left")
              .select("day", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                      F.coalesce("revenue", F.lit(0).cast(TOTAL)).alias("revenue")))
    ytd = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # The 7-day mean without a window over all days: each day's revenue is sent
    # to itself and the six days after it, and every day averages what it got.
    # The series has no gaps, so this is the mean of the day and the up to six
    # series days before it.
    week = (filled.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "day", "revenue")
            .groupBy(F.date_add("day", F.col("_k")).alias("day"))
            .agg((F.sum("revenue").cast("double") / F.count(F.lit(1))).alias("avg_7d")))
    return (filled.join(week, "day")
            .select("day", "n_orders", "revenue",
                    F.sum("revenue").over(ytd).cast(TOTAL).alias("ytd"), "avg_7d"))


BASKET_SLICE = 2_000


def co_purchase_pairs(lines: DataFrame, latest: DataFrame, min_orders: int = 5,
                      slice_size: int = BASKET_SLICE) -> DataFrame:
    """Pairs of distinct products bought in the same order in at least
    ``min_orders`` orders, with support and lift.

    A pair can only reach ``min_orders`` if each of its products does, so order
    baskets are first cut to such products, and baskets left with fewer than two
    products are dropped (both exact prunings, not samples). Pairs are formed
    inside each order by a self-join on (order_id, slice): a basket of ``k``
    products is cut into ``ceil(k / slice_size)`` slices by a hash of the first
    product, and the second side is repeated once per slice of its order. Small
    baskets have one slice; a huge basket is spread over many join keys, so
    one hot order does not pin its whole pair enumeration on one task."""
    basket = O.clean_lines(lines, latest).select("order_id", "product_id").distinct()
    n_orders = basket.select("order_id").distinct().count()
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_prod"))
    frequent = per_product.filter(F.col("n_prod") >= min_orders)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = (kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
             .filter(F.col("_k") >= 2)
             .select("order_id", F.ceil(F.col("_k") / F.lit(slice_size)).cast("int").alias("_slices")))
    sliced = kept.join(sizes, "order_id")
    a = sliced.select("order_id", F.col("product_id").alias("product_a"),
                      F.pmod(F.xxhash64("product_id"), F.col("_slices")).cast("int").alias("_slice"))
    b = sliced.select("order_id", F.col("product_id").alias("product_b"),
                      F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    pairs = (a.join(b, ["order_id", "_slice"]).filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
             .filter(F.col("n_orders") >= min_orders))
    share_a = frequent.select(F.col("product_id").alias("product_a"), F.col("n_prod").alias("na"))
    share_b = frequent.select(F.col("product_id").alias("product_b"), F.col("n_prod").alias("nb"))
    total = F.lit(float(max(n_orders, 1)))
    return (pairs.join(share_a, "product_a").join(share_b, "product_b")
            .select("product_a", "product_b", "n_orders",
                    (F.col("n_orders") / total).alias("support"),
                    ((F.col("n_orders") / total) / ((F.col("na") / total) * (F.col("nb") / total))).alias("lift")))


def category_translation_gaps(catalog: DataFrame, category_names: DataFrame, lines: DataFrame,
                              latest: DataFrame) -> DataFrame:
    """Cleaned catalog categories with no English name, with their products, clean
    lines and revenue."""
    products = catalog.select("product_id", clean_lower("category").alias("category")).filter(F.col("category").isNotNull())
    missing = products.join(E.category_lookup(category_names), "category", "left_anti")
    n_products = missing.groupBy("category").agg(F.count(F.lit(1)).alias("n_products"))
    sold = (O.clean_lines(lines, latest).join(missing, "product_id")
            .groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("price").cast(TOTAL).alias("revenue")))
    return (n_products.join(sold, "category", "left")
            .select("category", "n_products", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("revenue", F.lit(0).cast(TOTAL)).alias("revenue")))


def late_exports(purchases: DataFrame, late_days: float = 2.0) -> DataFrame:
    """Per month of export: distinct export rows, rows exported more than
    ``late_days`` after the order's last event, and the largest such lag."""
    rows = purchases.select(*O.ORDER_COLUMNS).distinct()
    last_event = F.greatest("purchase_ts", "approved_ts", "carrier_ts", "delivered_ts")
    lag = days_between(last_event, F.col("extracted_ts"))
    rows = rows.select(month_of("extracted_ts").alias("arrival_month"), lag.alias("lag"))
    late = F.col("lag") > F.lit(late_days)
    return rows.groupBy("arrival_month").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.count_if(late).alias("n_late"),
                                             F.max(F.when(late, F.col("lag"))).alias("max_lag_days"))


def freight_share(lines: DataFrame, latest: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Freight against price per shopper state and purchase year."""
    sold = shopper_state(order_lines(lines, latest), shoppers)
    out = sold.groupBy("state", F.year("purchase_ts").alias("year")).agg(
        F.sum("price").cast(TOTAL).alias("revenue"), F.sum("freight").cast(TOTAL).alias("freight"))
    return out.withColumn("freight_share", _ratio(F.col("freight"), F.col("revenue")))


def merchant_concentration(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Each merchant's share of clean lines and revenue, its rank by revenue and
    the cumulative revenue share of ranks 1..rank."""
    per = (O.clean_lines(lines, latest).groupBy("merchant_id")
           .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("price").cast(TOTAL).alias("revenue")))
    tot = per.agg(F.sum("n_lines"), F.sum("revenue")).first()
    n_all, rev_all = float(tot[0] or 0), float(tot[1] or 0)
    ranked = running_sums(per, [F.col("revenue").desc(), F.col("merchant_id").asc()],
                          {"rank": F.lit(1), "_cum": F.col("revenue")})
    return ranked.select(
        "merchant_id", F.col("rank").cast("int").alias("rank"), "n_lines",
        (F.col("n_lines") / F.lit(n_all or 1.0)).alias("line_share"),
        (F.col("revenue").cast("double") / F.lit(rev_all or 1.0)).alias("revenue_share"),
        (F.col("_cum").cast("double") / F.lit(rev_all or 1.0)).alias("cum_revenue_share"))


def merchant_monthly_top(lines: DataFrame, latest: DataFrame, top: int = 10) -> DataFrame:
    """Top merchants by revenue per purchase month with their share of the month.
    The rank filter lets Spark keep only the top rows per month in each task
    before the shuffle (window group limit)."""
    sold = order_lines(lines, latest).withColumn("order_month", month_of("purchase_ts"))
    per = sold.groupBy("order_month", "merchant_id").agg(
        F.sum("price").cast(TOTAL).alias("revenue"), F.count_distinct("order_id").alias("n_orders"))
    months = per.groupBy("order_month").agg(F.sum("revenue").alias("_month_rev"))
    w = Window.partitionBy("order_month").orderBy(F.col("revenue").desc(), F.col("merchant_id").asc())
    best = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return (best.join(months, "order_month")
            .select("order_month", F.col("rank").cast("int").alias("rank"), "merchant_id", "revenue", "n_orders",
                    _ratio(F.col("revenue"), F.col("_month_rev")).alias("share")))


def delivery_delay(latest: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Delivered orders per shopper state and purchase month: count, mean days to
    deliver and share delivered after the estimate."""
    done = latest.filter((F.col("status") == "delivered") & F.col("delivered_ts").isNotNull())
    done = shopper_state(done, shoppers)
    return done.groupBy("state", month_of("purchase_ts").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg(days_between("purchase_ts", "delivered_ts")).alias("mean_days"),
        F.avg((F.col("delivered_ts") > F.col("estimated_ts")).cast("double")).alias("late_share"))


def status_funnel(latest: DataFrame) -> DataFrame:
    """Orders per purchase month and final status, with how many reached
    approval, carrier hand-over and delivery."""
    return latest.groupBy(month_of("purchase_ts").alias("order_month"), "status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("approved_ts").alias("n_approved"),
        F.count("carrier_ts").alias("n_shipped"),
        F.count("delivered_ts").alias("n_delivered"))


def approx_distinct_buyers(purchases: DataFrame, shoppers: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct persons per purchase month and shopper state, from
    mergeable HLL sketches (``hll_sketch_agg``); small counts are exact because the
    sketch keeps individual hashes until it fills."""
    rows = purchases.select("shopper_id", month_of("purchase_ts").alias("order_month")).join(
        shoppers.select("shopper_id", "person_id", F.coalesce(clean_upper("state"), F.lit("unknown")).alias("state")),
        "shopper_id")
    sketches = rows.groupBy("order_month", "state").agg(F.hll_sketch_agg("person_id", lg_k).alias("sketch"))
    return sketches.select("order_month", "state", F.hll_sketch_estimate("sketch").cast("bigint").alias("n_persons"))


def approx_price_quantiles(lines: DataFrame, latest: DataFrame, products: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles and 95th percentile per category label, rank
    error at most 1/accuracy of the label's lines."""
    labels = products.select("product_id", "category_label")
    sold = (O.clean_lines(lines, latest).join(labels, "product_id", "left")
            .withColumn("category", F.coalesce("category_label", F.lit("unknown"))))
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    out = sold.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
    return out.select("category", "n_lines", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


# --- payments -----------------------------------------------------------------

def payment_mix(payments: DataFrame, latest: DataFrame) -> DataFrame:
    """Payments per purchase month and method, with amount and its share of the month."""
    paid = (E.clean_payments(payments)
            .join(latest.select("order_id", month_of("purchase_ts").alias("order_month")), "order_id"))
    per = paid.groupBy("order_month", "method").agg(F.count(F.lit(1)).alias("n_payments"),
                                                    F.sum("amount").cast(TOTAL).alias("amount"))
    months = per.groupBy("order_month").agg(F.sum("amount").alias("_month"))
    return (per.join(months, "order_month")
            .select("order_month", "method", "n_payments", "amount", _ratio(F.col("amount"), F.col("_month")).alias("share")))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Card payments per installment count: payments, amount and mean amount."""
    card = E.clean_payments(payments).filter(F.col("method") == "credit_card")
    out = card.groupBy("installments").agg(F.count(F.lit(1)).alias("n_payments"),
                                           F.sum("amount").cast(TOTAL).alias("amount"))
    return out.withColumn("mean_amount", F.col("amount").cast("double") / F.col("n_payments"))


def payment_reconciliation(latest: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their lines plus freight by more than a cent."""
    due = (O.clean_lines(lines, latest).groupBy("order_id")
           .agg(F.sum(F.col("price") + F.col("freight")).cast(TOTAL).alias("_due")))
    paid = (E.clean_payments(payments).groupBy("order_id").agg(F.sum("amount").cast(TOTAL).alias("_paid")))
    zero = F.lit(0).cast(TOTAL)
    rows = (latest.select("order_id").join(due, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", F.coalesce("_due", zero).alias("due"), F.coalesce("_paid", zero).alias("paid"),
                    F.col("_due").isNull().alias("_no_lines"), F.col("_paid").isNull().alias("_unpaid")))
    rows = rows.withColumn("diff", (F.col("paid") - F.col("due")).cast(TOTAL)).filter(F.abs("diff") > F.lit(0.01))
    kind = (F.when(F.col("_unpaid"), "unpaid").when(F.col("_no_lines"), "no_lines")
            .when(F.col("paid") > F.col("due"), "over").otherwise("under"))
    return rows.select("order_id", "due", "paid", "diff", kind.alias("kind"))


# --- reviews ------------------------------------------------------------------

def review_score_by_category(reviews: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Scored reviews per category label of their order's products: count, mean
    score and share of scores 1-2. A review counts once per label of its order."""
    scored = E.clean_reviews(reviews).filter(F.col("score").isNotNull()).select("order_id", "score")
    labels = (lines.select("order_id", "product_id").distinct()
              .join(products.select("product_id", "category_label"), "product_id", "left")
              .select("order_id", F.coalesce("category_label", F.lit("unknown")).alias("category"))
              .distinct())
    return (scored.join(labels, "order_id")
            .groupBy("category").agg(F.count(F.lit(1)).alias("n_reviews"),
                                     F.avg("score").alias("mean_score"),
                                     F.avg((F.col("score") <= 2).cast("double")).alias("low_share")))


def review_answer_time(reviews: DataFrame) -> DataFrame:
    """Hours to answer per score: count, exact nearest-rank median and 90th
    percentile, and share answered within 24 hours."""
    answered = (E.clean_reviews(reviews)
                .filter(F.col("score").isNotNull() & F.col("answered_ts").isNotNull())
                .select("score", hours_between("created_ts", "answered_ts").alias("hours")))
    summary = answered.groupBy("score").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg((F.col("hours") <= 24).cast("double")).alias("within_day"))
    pct = nearest_rank_percentiles(answered, "hours", ["score"], {"p50_hours": (1, 2), "p90_hours": (9, 10)})
    return summary.join(pct, "score").select("score", "n", "p50_hours", "p90_hours", "within_day")


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word, how many reviews hold it, how many of those have a score of 1 or 2, and
    how much larger that share is than among all reviews (``lift``). Words are runs of
    letters and combining marks, in lower case and NFC."""
    rows = (reviews.where(F.col("score").between(1, 5) & F.col("message").isNotNull())
            .select("review_id", "order_id", "score", "message").distinct())
    low = F.col("score") <= 2
    n, n_low = rows.agg(F.count(F.lit(1)), F.count_if(low)).first()
    words = F.regexp_extract_all(nfc(F.lower("message")), F.lit(r"([\p{L}\p{M}]+)"))
    per = (rows.select(low.alias("low"), F.explode(F.array_distinct(words)).alias("word"))
           .groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if("low").alias("n_low")))
    share = F.lit(n_low / n if n_low else None).cast("double")
    return per.withColumn("lift", F.col("n_low") / F.col("n_reviews") / share)
