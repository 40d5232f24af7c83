"""Forecasts and recommendations on orders held out."""

from __future__ import annotations

import os
import random
import tempfile
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel

from comparison import data_root, duck
from strata.plans import predictions

ACTUAL = """
WITH latest AS (SELECT order_id, max_by(struct_pack(s := lower(trim(status, ' \t\n\r')), p := purchase_ts, d := delivered_ts), (extracted_ts, delivered_ts IS NOT NULL)) AS v
                FROM purchases GROUP BY 1)
SELECT order_id, v.p, epoch(v.d - v.p) / 86400.0 FROM latest WHERE v.s = 'delivered' AND v.d >= v.p"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_delivery_times(spark, folder):
    data_dir, lake = os.path.join(data_root(), folder), tempfile.mkdtemp(prefix="strata-forecast-")
    found = predictions.delivery_time_forecast(spark, data_dir, lake).collect()
    rows = duck(data_dir).execute(ACTUAL).fetchall()
    end = max(p for _, p, _ in rows)
    held_out = {o: days for o, p, days in rows if (end - p).total_seconds() < 180 * 86400}
    assert {r.order_id: pytest.approx(r.actual_days) for r in found} == held_out and len(found) == len(held_out)
    plain = median(days for o, _, days in rows if o not in held_out)
    assert mean(abs(r.predicted_days - r.actual_days) for r in found) <= 1.1 * mean(abs(plain - r.actual_days) for r in found)
    assert all(0 <= r.predicted_days < 366 for r in found)
    assert len(PipelineModel.load(os.path.join(lake, "models", "delivery_time")).stages) == 4


def test_recommendations_over_tables(spark):
    found = predictions.product_recommendations(spark, os.path.join(data_root(), "odd"))
    assert found.groupBy("person_id").count().where("count > 10").isEmpty() and not found.isEmpty()
