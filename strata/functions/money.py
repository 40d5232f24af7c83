"""Money as exact decimals: amounts arrive as doubles with two decimals and are
summed in cents so totals do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CENTS = "decimal(12,2)"
TOTAL = "decimal(18,2)"


def cents(c: Column | str) -> Column:
    """A double amount as DECIMAL(12,2), rounded half up to cents."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(CENTS)


def total(c: Column | str) -> Column:
    """Exact sum of a cents column, as DECIMAL(18,2); 0 over no rows is left to the caller."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(TOTAL)
