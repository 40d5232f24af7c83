"""Stored-table merges and streaming jobs on small made-up exports: merge order
and replays, restarts from a checkpoint, the lateness limit, and incremental
processing of committed snapshots."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from comparison import data_root, rows_of
from strata.operators import orders as O
from strata.sources.order_table import add_batch, stored_orders
from strata.streaming import orders as S

SCHEMA = ("order_id BIGINT, shopper_id BIGINT, status STRING, purchase_ts TIMESTAMP_NTZ, approved_ts TIMESTAMP_NTZ, "
          "carrier_ts TIMESTAMP_NTZ, delivered_ts TIMESTAMP_NTZ, estimated_ts TIMESTAMP_NTZ, extracted_ts TIMESTAMP_NTZ")


def t(day, hour=12):
    return dt.datetime(2024, 1, day, hour)


# Made-up exports: versions of three orders, a tie on extracted_ts, an exact copy,
# a status with blanks and upper case, and a late row.
ROWS = [
    (1, 10, "created", t(1), None, None, None, t(9), t(1, 13)),
    (1, 10, " SHIPPED ", t(1), t(1, 14), t(2), None, t(9), t(3)),
    (1, 10, "delivered", t(1), t(1, 14), t(2), t(4), t(9), t(3)),      # same extracted_ts, delivered wins
    (1, 10, "delivered", t(1), t(1, 14), t(2), t(4), t(9), t(3)),      # exact copy
    (2, 11, "approved", t(2), t(2, 13), None, None, t(9), t(2, 14)),
    (2, 11, "canceled", t(2), t(2, 13), None, None, t(9), t(2, 14)),   # tie: smallest status wins
    (3, 12, "processing", t(3), t(3, 13), None, None, t(9), t(20)),     # exported 17 days later
]


def _latest(rows):
    return [(r.order_id, r.status, r.purchase_ts, r.delivered_ts, r.extracted_ts) for r in rows]


def test_upsert_order_and_replay_do_not_matter(spark):
    full = _latest(O.latest_orders(spark.createDataFrame(ROWS, SCHEMA)).collect())
    for seed in range(3):
        rows = ROWS[:]
        random.Random(seed).shuffle(rows)
        path = tempfile.mkdtemp(prefix="strata-upsert-")
        for i in range(0, len(rows), 3):
            add_batch(spark.createDataFrame(rows[i:i + 3], SCHEMA), path, str(i))
        stored = rows_of(_latest(stored_orders(spark, path).collect()))
        add_batch(spark.createDataFrame(rows[:3], SCHEMA), path, "0")   # replay
        assert rows_of(_latest(stored_orders(spark, path).collect())) == stored == rows_of(full)
    assert sorted((r[0], r[1]) for r in full) == [(1, "delivered"), (2, "approved"), (3, "processing")]


def _export_folder(spark, batches):
    folder = tempfile.mkdtemp(prefix="strata-exports-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        part = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, f"exports-{i:03d}.parquet")
        os.link(os.path.join(folder, f"tmp{i}", part), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_stream_latest_restarts_from_checkpoint(spark):
    folder = tempfile.mkdtemp(prefix="strata-stream-")
    src = os.path.join(folder, "in")
    os.makedirs(src)
    first = _export_folder(spark, [ROWS[:3]])
    os.link(os.path.join(first, "exports-000.parquet"), os.path.join(src, "a.parquet"))
    table, ckpt = os.path.join(folder, "table"), os.path.join(folder, "ckpt")
    S.stream_latest_orders(spark, src, table, ckpt)
    later = _export_folder(spark, [ROWS[3:]])
    os.link(os.path.join(later, "exports-000.parquet"), os.path.join(src, "b.parquet"))
    S.stream_latest_orders(spark, src, table, ckpt)            # restart: only the new file
    got = S.stream_latest_orders(spark, src, table, ckpt)      # nothing new
    want = _latest(O.latest_orders(spark.createDataFrame(ROWS, SCHEMA)).collect())
    assert rows_of(got.collect()) == rows_of(want)


def test_daily_counts_lateness_limit(spark):
    # Made-up exports in export-time order: day 1 gets two orders and a copy; a
    # day-2 export 3 days after the day ended still counts, 1 second later does not.
    rows = [
        (1, 1, "created", t(1, 8), None, None, None, t(9), t(1, 9)),
        (1, 1, "created", t(1, 8), None, None, None, t(9), t(1, 9)),
        (2, 1, "created", t(1, 9), None, None, None, t(9), t(2, 1)),
        (3, 1, "created", t(2, 9), None, None, None, t(9), dt.datetime(2024, 1, 6, 0, 0, 0)),
        (4, 1, "created", t(2, 9), None, None, None, t(9), dt.datetime(2024, 1, 6, 0, 0, 1)),
        (5, 1, "created", t(9, 9), None, None, None, t(9), t(9, 10)),
    ]
    src = _export_folder(spark, [rows[:2], rows[2:4], rows[4:]])
    out, ckpt = tempfile.mkdtemp(prefix="strata-out-"), tempfile.mkdtemp(prefix="strata-ckpt-")
    counts = {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 2): 1, dt.date(2024, 1, 9): 1}
    days = lambda df: sorted(tuple(r) for r in df.collect())
    final = days(S.stream_daily_counts(spark, src, out, ckpt, late_days=3, files_per_batch=1))
    assert set(final) < set(counts.items())                       # the last day is still open
    assert days(S.stream_daily_counts(spark, src, out, ckpt, late_days=3, files_per_batch=1)) == final
    for _ in range(2):
        assert days(S.close_daily_counts(spark, src, out, late_days=3)) == sorted(counts.items())
