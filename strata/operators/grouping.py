"""Values of each row's group, also where one group holds much of the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from strata.session import checkpoint_root


def with_group_values(df: DataFrame, keys: list[str], *values: Column, where: str = "true", how: str = "inner") -> DataFrame:
    """``df`` with the aggregates ``values`` of its groups by ``keys`` (null is a key like any other).

    Groups are summed up before they are shuffled, and stored. Joined back from there, they
    are a table of their own, so adaptive execution can spread the rows of a large group over many
    tasks. Without that, Spark would reuse the partitioning of the aggregation, and one task
    would get the whole group. ``where`` keeps some groups only; rows of the others go, or
    have null values if ``how`` is ``left``.
    """
    checkpoint_root(df.sparkSession)
    groups = df.groupBy(*keys).agg(*values).where(where).checkpoint()
    names = {k: f"_group_{k}" for k in keys}
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()))
    return df.join(groups.withColumnsRenamed(names), same, how).drop(*names.values())
