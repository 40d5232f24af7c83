"""Cleaning rules for the export tables other than orders: accounts, merchants,
catalog, payments and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.functions.money import cents
from strata.functions.text import (clean_city, clean_lower, clean_message, clean_state,
                                   clean_zip5, strip_ws)
from strata.operators.validate import Rule

PAYMENT_METHODS = ["credit_card", "bank_slip", "voucher", "debit_card"]


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Accounts with normalised geography; ``valid`` is false when zip or state is null."""
    out = shoppers.select(
        "shopper_id", "person_id",
        clean_zip5("zip_prefix").alias("zip_prefix"),
        clean_city("city").alias("city"),
        clean_state("state").alias("state"),
        "created_ts")
    return out.withColumn("valid", F.col("zip_prefix").isNotNull() & F.col("state").isNotNull())


def clean_merchants(merchants: DataFrame) -> DataFrame:
    """Merchants with trimmed trade name and the same address rules as accounts."""
    return merchants.select(
        "merchant_id",
        strip_ws("trade_name").alias("trade_name"),
        clean_zip5("zip_prefix").alias("zip_prefix"),
        clean_city("city").alias("city"),
        clean_state("state").alias("state"),
        "joined_ts")


def category_lookup(category_names: DataFrame) -> DataFrame:
    """Cleaned category -> English name, one row per cleaned category."""
    return (category_names
            .select(clean_lower("category").alias("category"), F.col("category_en"))
            .filter(F.col("category").isNotNull())
            .groupBy("category").agg(F.min("category_en").alias("category_en")))


def _positive(c: str):
    return F.when(F.col(c) != 0, F.col(c))


def clean_catalog(catalog: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with cleaned category, English name, measures (0 as null) and volume."""
    lookup = category_lookup(category_names)
    base = catalog.select(
        "product_id",
        clean_lower("category").alias("category"),
        "photos_qty",
        _positive("weight_g").alias("weight_g"),
        _positive("length_cm").alias("length_cm"),
        _positive("height_cm").alias("height_cm"),
        _positive("width_cm").alias("width_cm"))
    return (base.join(lookup, "category", "left")
                .select("product_id", "category", "category_en", "photos_qty", "weight_g",
                        (F.col("length_cm").cast("bigint") * F.col("height_cm") * F.col("width_cm")).alias("volume_cm3")))


def with_category_label(products: DataFrame) -> DataFrame:
    """``category_label``: English name, else cleaned category, else 'unknown'."""
    return products.withColumn("category_label",
                               F.coalesce(F.col("category_en"), F.col("category"), F.lit("unknown")))


def clean_payments(payments: DataFrame) -> DataFrame:
    """One row per payment: method trimmed and lower-cased, amount in cents."""
    return (payments.dropDuplicates()
            .select("order_id", "payment_seq", clean_lower("method").alias("method"),
                    "installments", cents("amount").alias("amount")))


def payment_rules(known_order: str = "_known_order") -> list[Rule]:
    return [
        ("known_method", F.coalesce(F.col("method").isin(PAYMENT_METHODS), F.lit(False))),
        ("positive_installments", F.col("installments") >= 1),
        ("positive_amount", F.col("amount") > 0),
        ("known_order", F.coalesce(F.col(known_order), F.lit(False))),
    ]


def line_rules(known_order: str = "_known_order") -> list[Rule]:
    return [
        ("positive_price", F.col("price") > 0),
        ("freight_not_negative", F.col("freight").isNull() | (F.col("freight") >= 0)),
        ("known_order", F.coalesce(F.col(known_order), F.lit(False))),
    ]


def with_known_order(df: DataFrame, purchases: DataFrame, flag: str = "_known_order") -> DataFrame:
    """Flag rows whose order_id exists in ``purchases``."""
    ids = purchases.select("order_id").dropDuplicates().withColumn(flag, F.lit(True))
    return df.join(ids, "order_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id): the repeat with the latest answer time
    (nulls last), then the longest message. Text trimmed, CR LF to LF, blanks null;
    score kept when 1-5; ``n_chars`` counts code points of the message."""
    rows = reviews.select(
        "review_id", "order_id",
        F.when(F.col("score").between(1, 5), F.col("score")).alias("score"),
        clean_message("title").alias("title"),
        clean_message("message").alias("message"),
        "created_ts", "answered_ts")
    rows = rows.withColumn("n_chars", F.coalesce(F.char_length("message"), F.lit(0)).cast("int"))
    w = Window.partitionBy("review_id", "order_id").orderBy(
        F.col("answered_ts").desc_nulls_last(), F.col("n_chars").desc(),
        F.col("created_ts").desc_nulls_last(), F.col("score").desc_nulls_last(),
        F.col("message").asc_nulls_last(), F.col("title").asc_nulls_last())
    return (rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
                .select("review_id", "order_id", "score", "title", "message", "created_ts",
                        "answered_ts", "n_chars"))
