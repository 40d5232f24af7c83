"""Gapless row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.columns import free_name, saved


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with the position (long, from 0) of each row in the order of ``order_by``
    (nulls first), and the number of rows.

    The rows are cut into ranges of that order, each range is sorted by itself, and the
    sizes of the ranges before it are added. Rows that tie on ``order_by`` are spread
    over ranges as well, so a value that many rows share does not land in one task;
    which of them comes first is left open. An empty table gives an empty result.
    """
    tie, part, at, before = (free_name(df, x) for x in ("tie", "range_no", "range_at", "range_before"))
    ranges = (df.withColumn(tie, F.monotonically_increasing_id())
              .repartitionByRange(*order_by, tie).sortWithinPartitions(*order_by, tie).drop(tie)
              .withColumn(part, F.spark_partition_id())
              .withColumn(at, F.monotonically_increasing_id().bitwiseAND(2**33 - 1)))
    ranges = saved(ranges)
    sizes = saved(ranges.groupBy(part).agg(F.count(F.lit(1)).alias("rows")))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = sizes.select(part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    total = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    numbered = ranges.join(F.broadcast(starts), part).withColumn(name, F.col(at) + F.col(before))
    return numbered.drop(part, at, before), total
