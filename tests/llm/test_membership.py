"""The filter lets all members pass and few others, whatever the number of keys."""

import pytest
from pyspark.sql import functions as F

from strata.llm import membership
from strata.llm.membership import hash_of, with_membership, without


@pytest.mark.parametrize("n,part", [(0, 1024), (3, 1024), (40_000, 8), (40_000, 1024)])
def test_share_of_false_hits(spark, monkeypatch, n, part):
    monkeypatch.setattr(membership, "PART", part)
    keys = spark.range(n).select(hash_of(F.col("id")))
    found = with_membership(spark.range(4 * n + 1000).withColumnRenamed("id", "bit_at"), hash_of(F.col("bit_at")), keys, "held")
    assert found.columns == ["bit_at", "held"]
    assert found.where((F.col("bit_at") < n) & ~F.col("held")).isEmpty()
    assert found.where(F.col("bit_at") >= n).agg(F.avg(F.col("held").cast("int"))).first()[0] <= 1 / membership.BITS_PER_KEY


def test_ids_removed(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "d"), (3, "e")], "doc_id long, text string")
    assert sorted(r.text for r in without(docs, spark.createDataFrame([(2,), (None,), (9,)], "x long"), "doc_id").collect()) == ["a", "b", "e"]


def test_rows_that_stay_are_not_shuffled(spark):
    docs = spark.range(1000).withColumn("text", F.col("id").cast("string"))
    plan = without(docs, spark.range(5), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan  # Spark moves such a join below the filter, to all rows


def test_key_is_not_computed_again_to_filter_rows(spark):
    docs = spark.range(10).select(F.concat(F.lit("text "), "id").alias("text"))
    found = with_membership(docs, hash_of(F.upper("text")), spark.range(5), "held")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("upper(") == 1


def test_rows_with_a_null_key_are_left_out(spark):
    docs = spark.createDataFrame([(-7, "a"), (None, "b"), (12, "c")], "key long, text string")
    found = with_membership(docs, F.col("key"), spark.createDataFrame([(-7,)], "key long"), "held")
    assert sorted((r.text, r.held) for r in found.collect()) == [("a", True), ("c", False)]
