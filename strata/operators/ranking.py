"""Ranks, running sums and exact percentiles over a whole table without a
single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task. The
operators here instead range-partition the rows by the order, sum each partition (one
row for each), and run the window inside each partition only; every partition gets the
sums of those before it as an offset. Ranks are computed over a histogram of distinct
values, so a value held by many rows is one row of work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.session import checkpoint_root


def running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """Add one running sum per ``sums`` entry over rows in ``order`` (within
    ``partition_by`` groups, if any), the row itself included. ``order`` must be a total
    order without ties."""
    parts = list(partition_by)
    # Read twice (range totals and the windowed pass): a reliable checkpoint computes the
    # ranges once, so both see the same ones.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy(*parts, "_range").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    before = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_range",
                            *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_off_{n}") for n in sums])
    w = Window.partitionBy(*parts, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(offsets, [*parts, "_range"])
    for n, c in sums.items():
        out = out.withColumn(n, F.col(f"_off_{n}") + F.sum(c).over(w))
    return out.drop("_range", *[f"_off_{n}" for n in sums])


def value_ranks(df: DataFrame, col: str, ascending: bool = True, partition_by: Sequence[str] = ()) -> DataFrame:
    """Histogram of ``col`` (non-null numeric) with ``n`` rows per distinct value,
    ``below`` rows strictly before it in the order and ``at_or_below`` rows up to
    and including it. ``below + 1`` is the SQL RANK() of the value."""
    parts = list(partition_by)
    hist = df.groupBy(*parts, col).agg(F.count(F.lit(1)).alias("n"))
    order = F.col(col).asc() if ascending else F.col(col).desc()
    ranked = running_sums(hist, [order], {"at_or_below": F.col("n")}, partition_by=parts)
    return ranked.withColumn("below", F.col("at_or_below") - F.col("n"))


def value_quantiles(df: DataFrame, col: str, n_groups: int, out: str, ascending: bool = True,
                    n: int | None = None) -> DataFrame:
    """One row per distinct value of ``col`` (non-null) with ``out`` = 1 +
    floor(n_groups * (rank - 1) / n), its group (1..n_groups) by rank, ties sharing
    the lower group; ``n`` is the row count when the caller knows it."""
    n = df.count() if n is None else n
    return value_ranks(df, col, ascending).select(
        col, (F.floor(F.lit(n_groups) * F.col("below") / F.lit(max(n, 1))) + 1).cast("int").alias(out))


def nearest_rank_percentiles(df: DataFrame, col: str, group_by: Sequence[str],
                             fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles per group: for each ``name: (num, den)`` the
    smallest value with at least num/den of the group's rows at or below it.
    Works on the per-group value histogram with range-cut running counts, so no
    group's values are collected into one task. Nulls in ``col`` are ignored."""
    parts = list(group_by)
    ranked = value_ranks(df.filter(F.col(col).isNotNull()), col, True, partition_by=parts)
    sizes = ranked.groupBy(*parts).agg(F.sum("n").alias("_size"))
    with_size = ranked.join(sizes, parts)
    aggs = [F.min(F.when(F.col("at_or_below") * F.lit(den) >= F.col("_size") * F.lit(num), F.col(col))).alias(name)
            for name, (num, den) in fractions.items()]
    return with_size.groupBy(*parts).agg(*aggs)
