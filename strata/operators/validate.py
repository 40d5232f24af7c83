"""Named row rules: list the rules each row fails, split valid from rejected rows,
and count failures per rule in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

Rule = tuple[str, Column]


def failed_rules(rules: Sequence[Rule]) -> Column:
    """ARRAY<STRING> of the names of failed rules, in rule order. A rule whose
    outcome is null counts as failed; write the rule null-safe where null should pass."""
    flags = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_compact(F.array(*flags))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``valid`` (true when no rule failed)."""
    return (df.withColumn("failed_rules", failed_rules(rules))
              .withColumn("valid", F.size("failed_rules") == 0))


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected). Valid plus rejected rows equal the input rows."""
    flagged = apply_rules(df, rules)
    return flagged.filter("valid"), flagged.filter(~F.col("valid"))


def quality_report(df: DataFrame, rules: Sequence[Rule], checked: Column | None = None) -> DataFrame:
    """One row per rule: rule, n_checked, n_failed, fail_rate. One aggregation pass,
    then an unpivot of the single result row.

    ``checked`` counts the rows checked (default: all rows)."""
    aggs = [F.count(F.lit(1)).alias("n_checked") if checked is None else checked.alias("n_checked")]
    aggs += [F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"f{i}") for i, (_, cond) in enumerate(rules)]
    row = df.agg(*aggs)
    stacked = row.select(
        "n_checked",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(name).alias("rule"), F.col(f"f{i}").alias("n_failed"))
                            for i, (name, _) in enumerate(rules)])).alias("r"))
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("n_checked").cast("bigint").alias("n_checked"),
        F.col("r.n_failed").cast("bigint").alias("n_failed"),
        F.when(F.col("n_checked") > 0, F.col("r.n_failed") / F.col("n_checked")).otherwise(F.lit(0.0)).alias("fail_rate"))
