"""Faults in landed data that must raise or show up, never vanish."""

import json
import zipfile

import pytest
from pyspark.sql import functions as F

from strata.functions.documents import check_json, landed_text
from strata.operators.landing import snapshot_id
from strata.sources import archives


def test_every_archive_counts(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "_x.zip", "w") as z:
        z.writestr("a.csv", "made up")
    assert [r.name for r in archives.member_digests(archives.archive_paths(spark, str(tmp_path))).collect()] == ["a.csv"]
    (tmp_path / "cut.zip").write_bytes(b"")  # an upload that broke off
    with pytest.raises(Exception, match="not a zip file"):
        archives.member_digests(archives.archive_paths(spark, str(tmp_path))).collect()


def test_numbers_keep_their_value(spark):
    assert json.loads(landed_text('{"a": [-0, 1e400, -1e400, 1.50, 12345678901234567890]}'), parse_int=str, parse_float=str) == {"a": ["-0", "1e400", "-1e400", "1.5", "12345678901234567890"]}
    rows = spark.createDataFrame([('{"total": 9007199254740993}',), ("[]",), (None,)], "body string").repartition(1)
    assert {r.t for r in rows.select(check_json("body", F.lit("x"))["total"].alias("t")).collect()} == {9007199254740993, None}


def test_snapshot_ids_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # this hour does not exist in New York
        assert spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS t").select(snapshot_id(F.col("t"))).first()[0] == "20240310_023000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
