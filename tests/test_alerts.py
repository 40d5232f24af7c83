"""Overdue alerts: the stream against a plain-Python replay, however it is cut into batches and
restarted."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from collections import defaultdict

from pyspark.sql import functions as F

from comparison import data_root
from strata.streaming.alerts import stream_overdue_alerts


def _replay(rows):
    """The first time at which each order's newest version is overdue."""
    end, by_order, want = max(r.extracted_ts for r in rows), defaultdict(lambda: defaultdict(list)), []
    for r in rows:
        by_order[r.order_id][r.extracted_ts].append(r)
    late = lambda v: (v is None, v or dt.datetime.min)
    status = lambda r: r.status.strip(" \t\r\n").lower()
    tie = lambda r: (r.delivered_ts is None, r.carrier_ts is None, status(r), *map(late, (r.purchase_ts, r.approved_ts, r.carrier_ts, r.delivered_ts, r.estimated_ts)))
    for order, versions in by_order.items():
        times = sorted(versions)
        for begin, until in zip(times, [*times[1:], end + dt.timedelta(microseconds=1)]):
            state = min(versions[begin], key=tie)
            first = max(begin, state.estimated_ts)
            if state.delivered_ts is None and status(state) not in ("delivered", "canceled", "unavailable") and first < until:
                want.append((order, first, state.estimated_ts, status(state)))
                break
    return sorted(want)


def test_alerts_match_replay(spark):
    rows = spark.read.parquet(os.path.join(data_root(), "odd", "purchases.parquet"))
    want = _replay(rows.collect())
    ends = [r[0] for r in rows.select("extracted_ts").distinct().orderBy("extracted_ts").collect()]
    folder = tempfile.mkdtemp(prefix="strata-alerts-")
    src, bounds = os.path.join(folder, "in"), [ends[len(ends) * k // 4] for k in range(4)] + [ends[-1] + dt.timedelta(seconds=1)]
    seen = []
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):  # a restart before each new file
        part = rows.where((F.col("extracted_ts") >= F.lit(low).cast("timestamp_ntz")) & (F.col("extracted_ts") < F.lit(high).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(src)
        found = sorted(map(tuple, stream_overdue_alerts(spark, src, os.path.join(folder, "out"), os.path.join(folder, "ckpt")).collect()))
        assert set(seen) <= set(found)  # none is withdrawn
        seen = found
    assert found == want and len(want) > 10


def test_many_orders_take_little_time_each(spark):
    folder = tempfile.mkdtemp(prefix="strata-alerts-")
    day = lambda n: f"TIMESTAMP_NTZ'2024-01-01' + make_dt_interval({n}, 0, 0, id % 1000)"
    spark.range(150_000).selectExpr(
        "id AS order_id", "id AS shopper_id", "'shipped' AS status", f"{day(0)} AS purchase_ts", f"{day(0)} AS approved_ts", f"{day(1)} AS carrier_ts",
        "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_ts", f"{day('id % 20')} AS estimated_ts", f"{day(9)} AS extracted_ts").write.parquet(os.path.join(folder, "in"))
    begin = time.monotonic()
    alerts = stream_overdue_alerts(spark, os.path.join(folder, "in"), os.path.join(folder, "out"), os.path.join(folder, "ckpt"))
    assert 75_000 <= alerts.count() < 80_000
    assert time.monotonic() - begin < 20
