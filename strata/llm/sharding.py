"""Reproducible shuffle of a corpus into shards of equal row counts.

A Feistel network permutes the row numbers 0 to n-1, so the shard and the slot of any
row follow from its number alone, without a shuffle of the texts and without a table
of random keys.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.numbering import number_rows

ROUNDS = 6


def _sides(n: int) -> tuple[int, int]:
    """The smallest near-square grid of at least ``n`` cells."""
    a = max(1, isqrt(max(0, n - 1)) + 1)
    return a, max(1, -(-n // a))


def feistel(x: Column, n: int, seed: int) -> Column:
    """A permutation of the cells 0 to a*b-1 of the grid that holds ``n`` numbers.

    Each round adds a hash of one coordinate to the other, which can be undone, so no
    two numbers meet.
    """
    a, b = _sides(n)
    start = F.struct(F.floor(x / b).cast("long").alias("u"), (x % b).alias("v"))

    def mix(at: Column, i: Column) -> Column:
        u, v = at["u"], at["v"]
        return F.when(i % 2 == 0, F.struct(F.pmod(u + F.pmod(F.xxhash64(F.lit(seed), i, v), F.lit(a)), F.lit(a)).alias("u"), v.alias("v"))) \
            .otherwise(F.struct(u.alias("u"), F.pmod(v + F.pmod(F.xxhash64(F.lit(seed), i, u), F.lit(b)), F.lit(b)).alias("v")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mix, lambda at: at["u"] * b + at["v"])


def _longest_walk(spark: SparkSession, n: int, seed: int) -> int:
    """Applications after which every number below ``n`` is below ``n`` again.

    Only the cells above ``n`` (fewer than its square root) prolong a walk, so following
    those to their exit gives the exact length. Cells that come back to themselves are
    never entered from below.
    """
    a, b = _sides(n)
    steps = 1
    left = spark.range(n, a * b, 1, 1).select(F.col("id").alias("first"), F.col("id").alias("x"))
    while not left.isEmpty():
        left = left.select("first", feistel(F.col("x"), n, seed).alias("x")).where((F.col("x") >= n) & (F.col("x") != F.col("first")))
        steps += 1
    return steps


def permute(spark: SparkSession, x: Column, n: int, seed: int) -> Column:
    """A permutation of 0 to n-1: the network is applied again while a number lies above."""
    steps = F.sequence(F.lit(1), F.lit(_longest_walk(spark, n, seed)))
    return F.aggregate(steps, F.struct(x.alias("x"), F.lit(True).alias("out")),
                       lambda at, _: F.when(at["out"], _step(at["x"], n, seed)).otherwise(at), lambda at: at["x"])


def _step(x: Column, n: int, seed: int) -> Column:
    moved = F.transform(F.array(feistel(x, n, seed)), lambda y: F.struct(y.alias("x"), (y >= n).alias("out")))
    return F.get(moved, F.lit(0))


def shard_rows(df: DataFrame, order_by: list[str], shards: int, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (int, 0 to shards-1) and ``slot`` (long, gapless from 0 in
    each shard) in a shuffled order.

    Shards differ by one row at most. The result depends on ``order_by``, the rows and
    ``seed`` only, not on files or partitions; rows that tie on ``order_by`` may swap
    places. Nulls order first; an empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows, n = number_rows(df, order_by, "shuffled_position")
    place = permute(df.sparkSession, F.col("shuffled_position"), n, seed)
    return (rows.withColumn("shuffled_position", place)
            .withColumn("shard", (F.col("shuffled_position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("shuffled_position") / shards).cast("long"))
            .drop("shuffled_position"))
