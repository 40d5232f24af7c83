"""Classes of links that form a long chain, which take many passes to join."""

from pyspark.sql import functions as F

from strata.llm.components import components


def test_long_chain_is_one_class(spark):
    ends = spark.range(1000).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    lowest = ends.agg(F.least(F.min("a"), F.min("b"))).first()[0]
    found = components(ends)
    assert found.count() == 1001 and found.where(F.col("class_id") != lowest).isEmpty()


def test_no_links_have_no_classes(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
    assert components(spark.createDataFrame([(5, 5)], "a long, b long")).isEmpty()
