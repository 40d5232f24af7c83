"""A compact test for "is this key in that table?", used to spare rows a shuffle.

The keys of a table set bits in a bitmap, as many as its size asks for. A set bit says
"perhaps", a clear bit says "no", so only the rows that may match go on to the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name, saved

#: Bits for each key: of the rows that are not among the keys, one in 16 passes at most.
BITS_PER_KEY = 16
#: The largest bitmap, 128 MB for each executor. With over 67 million keys, more rows pass.
MOST_BITS = 2**30
#: The bitmap is sent in parts of so many words of 64 bits, a power of two.
PART = 1024


def hash_of(*keys: Column) -> Column:
    """The hash by which keys are looked up; nulls count as values."""
    return F.xxhash64(*keys, *(k.isNull() for k in keys))


def _bitmap(hashes: DataFrame, bits: int) -> DataFrame:
    """(part, masks) for all parts of a bitmap with the bits of ``hashes`` (hash) set."""
    bit = F.pmod("hash", F.lit(bits))
    words = hashes.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(hash, {bits}L) % 64 AS INT)))").alias("mask"))
    every = hashes.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    return (every.groupBy(F.floor(F.col("word") / PART).alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("mask", F.lit(0)).alias("mask")))).alias("words")).select("part", F.col("words.mask").alias("masks")))


def with_membership(df: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``df`` with the boolean ``name``, which is true wherever the hash ``key`` is in the only
    column of ``keys``, and false for nearly all other rows."""
    hashes = saved(keys.toDF("hash"))
    bits, wanted = 64 * PART, BITS_PER_KEY * hashes.count()
    while bits < min(MOST_BITS, wanted):
        bits *= 2
    at, part, masks = (free_name(df, x) for x in ("bit_at", "bit_part", "bit_masks"))
    bitmap = saved(_bitmap(hashes, bits)).toDF(part, masks)
    # The bits are a power of two, so this is the remainder. Spark takes a division for perhaps null, and
    # would compute the key, often from whole texts, once more to filter rows ahead of the join.
    df = df.withColumn(at, key.bitwiseAND(F.lit(bits - 1)))
    word = F.get(F.col(masks), (F.shiftright(at, 6) % PART).cast("int"))
    held = F.call_function("shiftright", word, (F.col(at) % 64).cast("int")).bitwiseAND(1) == 1
    return df.join(F.broadcast(bitmap), F.floor(F.col(at) / (64 * PART)) == F.col(part)).withColumn(name, held).drop(at, part, masks)


def without(docs: DataFrame, gone: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the ids in the only column of ``gone``. Rows that cannot be among
    them stay where they are; null ids always stay."""
    perhaps, is_gone = free_name(docs, "perhaps_gone"), free_name(docs, "is_gone")
    gone = saved(gone.toDF(id_col).where(F.col(id_col).isNotNull()).distinct())
    docs = with_membership(docs, hash_of(F.col(id_col)), gone.select(hash_of(F.col(id_col))), perhaps)
    # Spark would do an anti join ahead of the filter, and shuffle all rows for it.
    left = docs.where(perhaps).join(gone.withColumn(is_gone, F.lit(True)), id_col, "left").where(F.col(is_gone).isNull()).drop(is_gone)
    return docs.where(~F.col(perhaps)).unionByName(left).drop(perhaps)
