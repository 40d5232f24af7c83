"""Reports checked against plain-Python versions on small made-up rows, with the
skew-handling paths forced (tiny basket slices)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.operators import orders as O
from strata.operators import reports as R
from strata.operators.ranking import running_sums

LINES = "order_id BIGINT, line_no INT, product_id BIGINT, merchant_id BIGINT, ship_limit_ts TIMESTAMP_NTZ, " \
        "price DOUBLE, freight DOUBLE"
ORDERS = "order_id BIGINT, shopper_id BIGINT, status STRING, purchase_ts TIMESTAMP_NTZ, approved_ts TIMESTAMP_NTZ, " \
         "carrier_ts TIMESTAMP_NTZ, delivered_ts TIMESTAMP_NTZ, estimated_ts TIMESTAMP_NTZ, extracted_ts TIMESTAMP_NTZ"
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _line(order_id, line_no, product_id, price=10.0, freight=1.0):
    return (order_id, line_no, product_id, 7, T0, price, freight)


def _order(order_id, day=0, extracted_day=0, status="delivered", delivered=True):
    ts = T0 + dt.timedelta(days=day)
    return (order_id, 1, status, ts, ts, ts, ts if delivered else None, ts, T0 + dt.timedelta(days=extracted_day))


def _basket_rows():
    # One big basket (order 1) and many small ones; copies, a zero price, a
    # negative freight and an unknown order are the odd rows.
    lines = [_line(1, i, p) for i, p in enumerate(range(100, 130))]
    lines += [_line(1, 0, 100)]  # exact copy
    for o in range(2, 40):
        prods = [100 + (o % 6), 101 + (o % 5), 110 + (o % 3), 120]
        lines += [_line(o, i, p) for i, p in enumerate(prods)]
    lines += [_line(2, 9, 125, price=0.0), _line(3, 9, 126, freight=-1.0), _line(999, 0, 100)]
    orders = [_order(o) for o in range(1, 40)]
    return lines, orders


def _brute_pairs(lines, orders, min_orders=5):
    known = {o[0] for o in orders}
    baskets = {}
    for (oid, _, pid, _, _, price, freight) in set(lines):
        if oid in known and price > 0 and (freight is None or freight >= 0):
            baskets.setdefault(oid, set()).add(pid)
    n = len(baskets)
    per_prod = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pr for b in baskets.values() for pr in combinations(sorted(b), 2))
    return sorted((a, b, c, round(c / n, 9), round((c / n) / ((per_prod[a] / n) * (per_prod[b] / n)), 9))
                  for (a, b), c in pairs.items() if c >= min_orders)


@pytest.mark.parametrize("slice_size", [1, 3, 2_000])
def test_co_purchase_pairs_match_brute_force(spark, slice_size):
    lines, orders = _basket_rows()
    got = R.co_purchase_pairs(spark.createDataFrame(lines, LINES),
                              O.latest_orders(spark.createDataFrame(orders, ORDERS)), slice_size=slice_size)
    rows = sorted((r.product_a, r.product_b, r.n_orders, round(r.support, 9), round(r.lift, 9))
                  for r in got.collect())
    assert rows == _brute_pairs(lines, orders)
    assert rows


def test_daily_revenue_weekly_mean_over_gaps(spark):
    # Sales on days 0, 1, 5, 12 and 13: empty days count as 0 in the weekly mean.
    days = [0, 1, 5, 12, 13, 13]
    orders = [_order(i + 1, day=d) for i, d in enumerate(days)]
    lines = [_line(i + 1, 0, 100, price=10.0 * (i + 1)) for i in range(len(days))]
    got = R.daily_revenue(spark.createDataFrame(lines, LINES),
                          O.latest_orders(spark.createDataFrame(orders, ORDERS))).orderBy("day").collect()
    per_day = Counter()
    for i, d in enumerate(days):
        per_day[d] += 10.0 * (i + 1)
    series = [per_day.get(d, 0.0) for d in range(0, 14)]
    assert [r.day for r in got] == [(T0 + dt.timedelta(days=d)).date() for d in range(14)]
    for d, r in enumerate(got):
        window = series[max(0, d - 6):d + 1]
        assert r.avg_7d == pytest.approx(sum(window) / len(window))
        assert float(r.ytd) == pytest.approx(sum(series[:d + 1]))


def test_latest_orders_picks_the_latest_version_of_a_hot_order(spark):
    # Order 1 has many versions (it is the hot key); the latest extraction wins,
    # a tie on extraction goes to the row with a delivery time, and copies
    # count once in n_versions.
    rows = [_order(1, extracted_day=d, status="shipped", delivered=False) for d in range(200)]
    rows += [_order(1, extracted_day=300, status="shipped", delivered=False),
             _order(1, extracted_day=300, status="delivered", delivered=True),
             _order(1, extracted_day=300, status="delivered", delivered=True),
             _order(2, extracted_day=5, status=" Invoiced ", delivered=False)]
    got = {r.order_id: r for r in O.latest_orders(spark.createDataFrame(rows, ORDERS)).collect()}
    assert got[1].status == "delivered" and got[1].delivered_ts is not None
    assert got[1].extracted_ts == T0 + dt.timedelta(days=300)
    assert got[1].n_versions == 202
    assert got[2].status == "invoiced" and got[2].n_versions == 1


def test_running_sums_over_very_many_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        rows = running_sums(spark.range(5000).selectExpr("id", "id % 7 AS v"), [F.col("v").desc(), F.col("id").asc()],
                            {"total": F.col("v"), "place": F.lit(1)}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, total = {}, 0
    for place, i in enumerate(sorted(range(5000), key=lambda i: (-(i % 7), i)), 1):
        total += i % 7
        want[i] = (total, place)
    assert {r.id: (r.total, r.place) for r in rows} == want
