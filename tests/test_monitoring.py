"""Column profiles and price gaps on small made-up tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.api import price_gaps
from strata.operators.monitoring import profile_columns


def test_profile_of_odd_values(spark):
    t = dt.datetime(2024, 1, 2, 3)
    rows = [("", float("nan"), t), ("  \n", -0.0, None), ("é😀", 0.0, t), (None, 2.5, t), ("É😀", float("nan"), t)]
    found = {r.column_name: r for r in profile_columns(spark.createDataFrame(rows, "a string, b double, c timestamp_ntz"), "made_up").collect()}
    assert tuple(found["a"]) == ("made_up", "a", 5, 1, 4, 2, 3, None, None, None, None)
    assert tuple(found["b"]) == ("made_up", "b", 5, 0, 3, None, None, 0.0, 2.5, None, None)
    assert tuple(found["c"]) == ("made_up", "c", 5, 1, 1, None, None, None, None, t, t)
    empty = profile_columns(spark.createDataFrame([], "a string, b int"), "empty").collect()
    assert [tuple(r) for r in empty] == [("empty", "a", 0, 0, 0, 0, None, None, None, None, None), ("empty", "b", 0, 0, 0, None, None, None, None, None, None)]


def test_profile_of_repeated_rows_and_columns_without_values(spark):
    rows = [("x", None, float("nan"), 7), ("x", None, float("nan"), 7), (None, None, None, -3), (" ", None, None, 7)]
    table = spark.createDataFrame(rows, "`a.b` string, value string, n double, d int").withColumn("flag", F.col("d") > 0)
    found = {r.column_name: tuple(r)[2:] for r in profile_columns(table, "made_up").collect()}
    assert found == {"a.b": (4, 1, 2, 1, 1, None, None, None, None), "value": (4, 4, 0, 0, None, None, None, None, None), "n": (4, 2, 1, None, None, None, None, None, None),
                     "d": (4, 0, 2, None, None, -3.0, 7.0, None, None), "flag": (4, 0, 2, None, None, None, None, None, None)}


def test_profile_does_not_copy_rows_for_each_column(spark):
    table = spark.createDataFrame([("x", 1.0, 2)], "a string, b double, c int")
    assert "Expand" not in profile_columns(table, "made_up")._jdf.queryExecution().optimizedPlan().toString()


def test_price_in_force_at_purchase(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    lines = spark.createDataFrame([(i, 1, p, 9, day(d), Decimal("10.00")) for i, p, d in [(1, 5, 1), (2, 5, 2), (3, 5, 4), (4, 5, 9), (5, 6, 9), (6, 7, 9)]],
                                  "order_id long, line_no int, product_id long, merchant_id long, purchase_ts timestamp_ntz, price decimal(12,2)")
    links = spark.createDataFrame([(5, 50), (7, 70)], "product_id long, api_product_id long")
    records = [(1, day(2), 50, "8.00"), (2, day(2), 50, "9.00"), (3, day(3), 50, None), (4, day(5), 50, "12.00")]
    products = spark.createDataFrame([(a, b, c, p and Decimal(p)) for a, b, c, p in records], "response_id long, fetched_ts timestamp_ntz, product_id long, price decimal(12,2)")
    found = {r.order_id: (r.api_product_id, r.api_price, r.price_gap) for r in price_gaps(lines, links, products).collect()}
    nine, twelve = (Decimal("9.00"), Decimal("1.00")), (Decimal("12.00"), Decimal("-2.00"))
    assert found == {1: (50, None, None), 2: (50, *nine), 3: (50, *nine), 4: (50, *twelve), 5: (None, None, None), 6: (70, None, None)}
