"""Raw-zone reports on inputs the tests build: snapshot choice as of a time, the
audit count of an empty zone, and snapshot changes with every kind of change."""

from __future__ import annotations

import datetime as dt
import os

from comparison import data_root, rows_of
from strata.operators import lake as L

OBJ = "object_key STRING, source STRING, snapshot_id STRING, name STRING, size_bytes BIGINT, sha256 STRING, landed_ts TIMESTAMP_NTZ"
RUNS = "run_id BIGINT, source STRING, snapshot_id STRING, started_ts TIMESTAMP_NTZ, finished_ts TIMESTAMP_NTZ"


def _ts(day: int, hour: int = 18) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0)


def _obj(source, snap, name, size=1, sha="h"):
    return (f"{source}/{snap}/{name}", source, snap, name, size, sha, _ts(1))


def test_select_latest_as_of_skips_crashed_and_later(spark):
    runs = spark.createDataFrame([
        (1, "a", "20240101_180000", _ts(1), _ts(1, 19)),
        (2, "a", "20240102_180000", _ts(2), None),            # crashed
        (3, "a", "20240103_180000", _ts(3), _ts(3, 19)),
        (4, "b", "20240101_180000", _ts(1), None),            # b never completes
    ], RUNS)
    objs = spark.createDataFrame([
        _obj("a", "20240101_180000", "x.csv"), _obj("a", "20240102_180000", "x.csv"),
        _obj("a", "20240103_180000", "x.csv"), _obj("a", "20240103_180000", "y.csv"),
        _obj("b", "20240101_180000", "z.csv"),
    ], OBJ)
    newest = L.select_latest(objs, runs).select("object_key").collect()
    assert sorted(r.object_key for r in newest) == ["a/20240103_180000/x.csv", "a/20240103_180000/y.csv"]
    as_of = L.select_latest(objs, runs, as_of=_ts(2, 20)).select("object_key").collect()
    assert [r.object_key for r in as_of] == ["a/20240101_180000/x.csv"]


def test_object_count_of_empty_zone_is_one_zero_row(spark):
    empty = spark.createDataFrame([], OBJ)
    assert [tuple(r) for r in L.object_count(empty).collect()] == [(None, 0, 0)]


def test_snapshot_diff_kinds(spark):
    runs = spark.createDataFrame([
        (1, "a", "s1", _ts(1), _ts(1, 19)),
        (2, "a", "s2", _ts(2), None),                          # crashed: skipped
        (3, "a", "s3", _ts(3), _ts(3, 19)),
    ], RUNS)
    objs = spark.createDataFrame([
        _obj("a", "s1", "same", sha="1"), _obj("a", "s1", "edit", sha="2"), _obj("a", "s1", "gone", sha="3"),
        _obj("a", "s2", "junk", sha="9"),
        _obj("a", "s3", "same", sha="1"), _obj("a", "s3", "edit", sha="7"), _obj("a", "s3", "new", sha="8"),
        _obj("a", "s3", "Same", sha="1"),                      # names compare byte for byte
    ], OBJ)
    got = rows_of(L.snapshot_diff(objs, runs).collect())
    assert got == rows_of([
        ("a", "s3", "same", "s1", "unchanged"), ("a", "s3", "edit", "s1", "changed"),
        ("a", "s3", "gone", "s1", "removed"), ("a", "s3", "new", "s1", "added"),
        ("a", "s3", "Same", "s1", "added"),
    ])


def test_tail_of_odd_copy_is_sorted_by_code_point(spark):
    objs = spark.read.parquet(os.path.join(data_root(), "odd", "landed_objects.parquet"))
    keys = sorted((r.object_key for r in objs.select("object_key").collect()), key=lambda k: k.encode("utf-8"))
    got = L.tail_objects(objs).collect()
    assert [r.object_key for r in got] == keys[-5:]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
