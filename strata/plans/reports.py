"""Report jobs: each reads the export tables of one data folder and returns a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import api as A
from strata.operators import gold as G
from strata.operators import monitoring as M
from strata.operators import orders as O
from strata.operators import reports as R
from strata.session import Tables
from strata.sources.exports import EXPORT_SCHEMAS


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.rfm(O.latest_orders(t.purchases), t.purchase_lines, t.shoppers, t.purchases)


def shopper_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.lifetime_value(O.latest_orders(t.purchases), t.purchase_lines, t.shoppers)


def daily_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.daily_revenue(t.purchase_lines, O.latest_orders(t.purchases))


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.co_purchase_pairs(t.purchase_lines, O.latest_orders(t.purchases))


def category_translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.category_translation_gaps(t.catalog, t.category_names, t.purchase_lines, O.latest_orders(t.purchases))


def late_arriving_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_exports(Tables(spark, data_dir).purchases)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.approx_distinct_buyers(t.purchases, t.shoppers)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.approx_price_quantiles(t.purchase_lines, O.latest_orders(t.purchases),
                                    G.dim_product(t.catalog, t.category_names))


def freight_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.freight_share(t.purchase_lines, O.latest_orders(t.purchases), t.shoppers)


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.merchant_concentration(t.purchase_lines, O.latest_orders(t.purchases))


def merchant_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.merchant_monthly_top(t.purchase_lines, O.latest_orders(t.purchases))


def delivery_delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.delivery_delay(O.latest_orders(t.purchases), t.shoppers)


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_funnel(O.latest_orders(Tables(spark, data_dir).purchases))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.payment_mix(t.payments, O.latest_orders(t.purchases))


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.installment_profile(Tables(spark, data_dir).payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.payment_reconciliation(O.latest_orders(t.purchases), t.purchase_lines, t.payments)


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.review_score_by_category(t.reviews, t.purchase_lines, G.dim_product(t.catalog, t.category_names))


def review_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_answer_time(Tables(spark, data_dir).reviews)


def repeat_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.repeat_buyers(O.latest_orders(t.purchases), t.shoppers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.cohort_retention(O.latest_orders(t.purchases), t.shoppers)


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.merchant_scorecard(t.purchase_lines, O.latest_orders(t.purchases), t.reviews)


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.order_backlog(O.latest_orders(Tables(spark, data_dir).purchases))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.profile_tables({name: getattr(t, name) for name in EXPORT_SCHEMAS})


def review_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.complaint_words(Tables(spark, data_dir).reviews)


def api_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.price_gaps(G.order_lines(t.purchase_lines, O.latest_orders(t.purchases)), t.product_links,
                        A.product_records(t.api_responses))
