"""Group values joined back: null keys, groups left out, and a hot group over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.grouping import with_group_values


def test_values_of_groups(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 5), ("b", 1, 2), (None, 1, 3), (None, 1, 4)], "k string, j int, v int")
    found = with_group_values(rows, ["k", "j"], F.max("v").alias("top"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", None, 1, 5), ("a", None, 5, 5), ("b", 1, 2, 2), (None, 1, 3, 4), (None, 1, 4, 4)], key=str)
    large = [with_group_values(rows, ["k"], F.count("v").alias("n"), where="n > 1", how=how) for how in ("inner", "left")]
    assert [x.count() for x in large] == [4, 5] and large[1].where("n IS NULL").first().k == "b"


def test_a_hot_group_is_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 40_000, 1, 16).select(F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("v"))
        found = with_group_values(rows, ["k"], F.count("v").alias("n")).select("*", F.spark_partition_id().alias("task")).collect()
        found = [r for r in found if r.k == 0]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(found) == 26_667 == found[0].n and len({r.task for r in found}) > 4
