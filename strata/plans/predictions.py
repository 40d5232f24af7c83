"""Jobs that learn from past orders: delivery times and product recommendations."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators import forecasts as P
from strata.operators import gold as G
from strata.operators import orders as O
from strata.operators.recommendations import recommend
from strata.session import Tables, checkpoint_root, work_dir


def delivery_time_forecast(spark: SparkSession, data_dir: str, lake: str | None = None, test_days: int = 180) -> DataFrame:
    """Learn delivery times from all orders but those of the last ``test_days``, store the model
    as ``models/delivery_time``, and predict the orders held out with the stored model. No
    rows when there is nothing to learn from."""
    t, path = Tables(spark, data_dir), os.path.join(lake or work_dir(spark, "forecast"), "models", "delivery_time")
    checkpoint_root(spark)
    orders = P.delivered_orders(O.latest_orders(t.purchases))
    features = P.order_features(orders, t.purchases, t.purchase_lines, t.shoppers, t.merchants, t.catalog).checkpoint()
    latest = features.agg(F.max("purchase_ts")).first()[0]
    held_out = F.col("purchase_ts") > F.lit(latest) - F.make_dt_interval(F.lit(test_days))
    past = features.where(~held_out)
    if past.isEmpty():
        return spark.createDataFrame([], "order_id BIGINT, actual_days DOUBLE, predicted_days DOUBLE")
    P.train_delivery_time(past).write().overwrite().save(path)
    return P.predict_delivery_time(PipelineModel.load(path), features.where(held_out)).select("order_id", "actual_days", "predicted_days")


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` products for every person with an order that was not cancelled."""
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    lines = G.labelled_lines(t.purchase_lines, O.active_orders(O.latest_orders(t.purchases)), G.dim_product(t.catalog, t.category_names))
    persons = t.shoppers.where("person_id IS NOT NULL").select("shopper_id", "person_id")
    bought = (lines.where("product_id IS NOT NULL").join(persons, "shopper_id").groupBy("person_id", "product_id")
              .agg(F.count(F.lit(1)).alias("n_bought"), F.min("category").alias("category")).checkpoint())
    return recommend(bought, k)
