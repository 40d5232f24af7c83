"""Curated star schema: dimensions, facts and the sales summary.

Shared inputs are the latest order versions and the clean order lines, both
partitioned by ``order_id``; joining them needs no further shuffle. Product
lookups join on ``product_id``, which has one hot product: adaptive execution
splits that skewed partition (``spark.sql.adaptive.skewJoin.enabled``), and
the catalog is broadcast only when adaptive execution measures it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.functions.money import TOTAL
from strata.functions.time import month_of, whole_days_between
from strata.operators import entities as E
from strata.operators import orders as O


def order_lines(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Clean lines with their order's shopper, purchase time and status. ``latest``
    has one row per order, so the inner join both drops lines of unknown orders
    and adds the order's columns; both sides are partitioned by order_id."""
    return O.priced_lines(lines).join(
        latest.select("order_id", "shopper_id", "purchase_ts", "status"), "order_id")


def dim_shopper(shoppers: DataFrame) -> DataFrame:
    """One row per account with its person and cleaned geography; ``n_accounts``
    counts the accounts of the person. The count is a partial aggregation per
    person joined back, so a person with very many accounts is not one window."""
    clean = E.clean_shoppers(shoppers)
    per_person = shoppers.groupBy("person_id").agg(F.count(F.lit(1)).cast("int").alias("n_accounts"))
    return (clean.join(per_person, "person_id", "left")
                 .select("shopper_id", "person_id", "zip_prefix", "city", "state", "n_accounts"))


def dim_product(catalog: DataFrame, category_names: DataFrame) -> DataFrame:
    """One row per product with category, English name, label and size measures."""
    return (E.with_category_label(E.clean_catalog(catalog, category_names))
            .select("product_id", "category", "category_en", "category_label", "weight_g", "volume_cm3"))


def dim_merchant(merchants: DataFrame, lines: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per merchant with cleaned geography and first and last sale.
    Sales are aggregated per merchant before the join (map-side partial
    aggregation absorbs the hot merchant)."""
    sales = (order_lines(lines, latest).groupBy("merchant_id")
             .agg(F.min("purchase_ts").alias("first_sale"), F.max("purchase_ts").alias("last_sale")))
    return (E.clean_merchants(merchants).join(sales, "merchant_id", "left")
            .select("merchant_id", "trade_name", "city", "state", "first_sale", "last_sale"))


def fact_order_lines(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per clean order line with keys, order time and status and money."""
    return order_lines(lines, latest).select(
        "order_id", "line_no", "product_id", "merchant_id", "shopper_id", "purchase_ts", "status",
        F.col("price").cast(TOTAL).alias("revenue"),
        F.col("freight").cast(TOTAL).alias("freight"),
        (F.col("price") + F.col("freight")).cast(TOTAL).alias("gross"))


def fact_orders(latest: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with line count, revenue, freight, payments and delivery;
    orders without lines or payments stay, with zeros."""
    zero = F.lit(0).cast(TOTAL)
    per_order = (O.clean_lines(lines, latest).groupBy("order_id")
                 .agg(F.count(F.lit(1)).cast("int").alias("n_lines"),
                      F.sum("price").cast(TOTAL).alias("revenue"),
                      F.sum("freight").cast(TOTAL).alias("freight")))
    paid = (payments.groupBy("order_id")
            .agg(F.sum(F.col("amount").cast("decimal(12,2)")).cast(TOTAL).alias("paid")))
    return (latest.join(per_order, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", "shopper_id", "status", "purchase_ts",
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("revenue", zero).alias("revenue"),
                    F.coalesce("freight", zero).alias("freight"),
                    F.coalesce("paid", zero).alias("paid"),
                    F.when(F.col("delivered_ts").isNotNull(),
                           whole_days_between("purchase_ts", "delivered_ts")).alias("delivery_days"),
                    F.when(F.col("delivered_ts").isNotNull(),
                           F.col("delivered_ts") > F.col("estimated_ts")).alias("late")))


def labelled_lines(lines: DataFrame, latest: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines with order month and category label ('unknown' for a product
    missing from the catalog)."""
    labels = products.select("product_id", "category_label")
    return (order_lines(lines, latest)
            .join(labels, "product_id", "left")
            .withColumn("category", F.coalesce("category_label", F.lit("unknown")))
            .withColumn("order_month", month_of("purchase_ts")))


def sales_summary(lines: DataFrame, latest: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, items, revenue and freight by purchase month and category label."""
    return (labelled_lines(lines, latest, products)
            .groupBy("order_month", "category")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_items"),
                 F.sum("price").cast(TOTAL).alias("revenue"),
                 F.sum("freight").cast(TOTAL).alias("freight")))


def daily_tiles(line_fact: DataFrame) -> DataFrame:
    """Dashboard tiles per purchase day from the line fact: orders, items, revenue,
    freight and average order value."""
    return (line_fact.groupBy(F.to_date("purchase_ts").alias("day"))
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_items"),
                 F.sum("revenue").cast(TOTAL).alias("revenue"),
                 F.sum("freight").cast(TOTAL).alias("freight"))
            .withColumn("avg_order_value", (F.col("revenue") / F.col("n_orders")).cast("decimal(18,2)")))
