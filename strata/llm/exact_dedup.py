"""Exact deduplication by progressive refinement.

Documents are first grouped by length and by a hash of their first characters, which
are cheap to compare. Only documents that still share a group get a hash of their full
text, and only those hashes decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name, one_space, saved
from strata.llm.membership import hash_of, with_membership

#: Characters of the beginning that the second step compares.
PREFIX = 256


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, with every column but the text, and with ``keep_id`` (the
    smallest id among the equal texts), ``group_size`` and ``kept``.

    Texts are equal when they are identical after each run of blanks became one space;
    null counts as empty. One row of each group is kept, also if several have the smallest
    id. Null ids come last; a group of nothing else keeps null. Columns of the same names
    are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    text, shared, key, first_row, row = (free_name(docs, x) for x in ("plain_text", "is_shared", "text_key", "first_row", "row_no"))
    docs = docs.withColumn(text, one_space(F.col(text_col)))
    if text_col != id_col:
        docs = docs.drop(text_col)
    # Lengths are in bytes, as characters would have to be counted.
    # Texts that are alone in their length are alone in length and beginning too, so one
    # grouping makes both steps.
    first = hash_of(F.octet_length(text), F.substring(text, 1, PREFIX))
    crowded = docs.groupBy(first.alias("first")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("first")
    rows = with_membership(docs, first, crowded, shared)
    # A text that is alone needs no hash of its content: length and beginning make a key that no other row has.
    rows = rows.withColumn(key, F.when(F.col(shared), F.sha2(F.col(text), 256)).otherwise(first.cast("string"))).drop(text, shared)
    rows = saved(rows.withColumn(row, F.monotonically_increasing_id()))
    order = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    # Saved, so that the join can split the rows of a text that very many have.
    groups = saved(rows.groupBy(key).agg(F.min(order).alias(first_row), F.count(F.lit(1)).alias("group_size")))
    return (rows.join(groups, key).withColumn("keep_id", F.col(f"{first_row}.id"))
            .withColumn("kept", F.col(row) == F.col(f"{first_row}.row")).drop(key, first_row, row))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, whole. Only texts that may go move."""
    text_hash, perhaps, stay, total = (free_name(docs, x) for x in ("text_hash", "perhaps_gone", "rows_stay", "rows_all"))
    docs = docs.withColumn(text_hash, F.xxhash64(one_space(F.col(text_col))))
    marks = mark_copies(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(text_hash).alias("hash")), "id", "text")
    known = saved(marks.groupBy("id", "hash").agg(F.count_if("kept").alias(stay), F.count(F.lit(1)).alias(total)).where(f"{stay} < {total}").drop(total))
    rows = with_membership(docs, hash_of(F.col(id_col), F.col(text_hash)), known.select(hash_of(F.col("id"), F.col("hash"))), perhaps)
    known = known.withColumnsRenamed({"id": "known_id", "hash": "known_hash"})
    found = rows.where(perhaps).join(known, F.col(id_col).eqNullSafe(F.col("known_id")) & (F.col(text_hash) == F.col("known_hash")), "left").drop("known_id", "known_hash")
    once = found.where(F.col(stay) > 0).dropDuplicates([id_col, text_hash])  # rows that repeat a kept id and its text
    return (rows.where(~F.col(perhaps)).unionByName(found.where(F.col(stay).isNull()).drop(stay)).unionByName(once.drop(stay))
            .drop(text_hash, perhaps))
