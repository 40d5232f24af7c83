"""How long a delivery will take, learnt from past orders.

The model sees only what is known of an order when it is placed: what was bought, from
where to where, when, and the date then promised. It fits the logarithm of the days, whose
middle is what is predicted: a few very late deliveries don't raise all forecasts.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from strata.functions.time import days_between
from strata.operators import entities as E
from strata.operators import orders as O

NUMBERS = ["promised_days", "n_lines", "price", "freight", "weight_kg", "same_state", "season_sin", "season_cos", "weekend"]


def delivered_orders(latest: DataFrame) -> DataFrame:
    """(order_id, shopper_id, purchase_ts, actual_days) of orders delivered after their purchase."""
    done = latest.where("status = 'delivered' AND delivered_ts >= purchase_ts")
    return done.select("order_id", "shopper_id", "purchase_ts", days_between("purchase_ts", "delivered_ts").alias("actual_days"))


def order_features(orders: DataFrame, purchases: DataFrame, lines: DataFrame, shoppers: DataFrame,
                   merchants: DataFrame, catalog: DataFrame) -> DataFrame:
    """``orders`` with what is known of them at purchase. The promise is that of the first
    export of each order; what is unknown counts as zero."""
    promise = purchases.groupBy("order_id").agg(F.min(F.struct("extracted_ts", "estimated_ts"))["estimated_ts"].alias("promised_ts"))
    sent_from = E.clean_merchants(merchants).select("merchant_id", F.col("state").alias("sent_from"))
    goods = (O.priced_lines(lines).join(sent_from, "merchant_id", "left").join(catalog.select("product_id", "weight_g"), "product_id", "left")
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("price"), F.sum("freight").alias("freight"),
                                      (F.sum("weight_g") / 1000).alias("weight_kg"), F.min("sent_from").alias("sent_from")))
    sent_to = E.clean_shoppers(shoppers).select("shopper_id", F.col("state").alias("sent_to"))
    known = orders.join(promise, "order_id", "left").join(goods, "order_id", "left").join(sent_to, "shopper_id", "left")
    season = F.dayofyear("purchase_ts") * (2 * math.pi / 365.25)
    known = known.withColumns({
        "promised_days": days_between("purchase_ts", "promised_ts"), "same_state": F.col("sent_from") == F.col("sent_to"),
        "season_sin": F.sin(season), "season_cos": F.cos(season), "weekend": F.dayofweek("purchase_ts").isin(1, 7),
        "sent_to": F.coalesce("sent_to", F.lit("unknown"))})
    return known.select(*orders.columns, "sent_to", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS))


def train_delivery_time(features: DataFrame) -> PipelineModel:
    """A model of the logarithm of ``actual_days``."""
    stages = [StringIndexer(inputCol="sent_to", outputCol="place", handleInvalid="keep"),
              OneHotEncoder(inputCol="place", outputCol="places", handleInvalid="keep"),
              VectorAssembler(inputCols=["places", *NUMBERS], outputCol="features"),
              LinearRegression(labelCol="log_days", predictionCol="predicted_log", regParam=0.1)]
    return Pipeline(stages=stages).fit(features.withColumn("log_days", F.log1p("actual_days")))


def predict_delivery_time(model: PipelineModel, features: DataFrame, most_days: float = 365.0) -> DataFrame:
    """``features`` with ``predicted_days``, between 0 and ``most_days``."""
    days = F.greatest(F.lit(0.0), F.least(F.lit(most_days), F.expm1("predicted_log")))
    return model.transform(features).withColumn("predicted_days", days)
