"""Time expressions for zone-less (TIMESTAMP_NTZ) values.

``date_format`` renders through the session time zone, which shifts wall-clock
times that fall in a daylight-saving gap. These helpers work on the value's
string form or on zone-free differences, so results do not depend on the
session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0


def month_of(c: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.substring(_col(c).cast("string"), 1, 7)


def snapshot_id_of(c: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` of a timestamp, seconds truncated."""
    return F.translate(F.substring(_col(c).cast("string"), 1, 19), " -:", "_")


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in days, as a fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_DAY)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_HOUR)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(days_between(start, end)).cast("int")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
