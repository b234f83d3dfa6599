"""Measures shared by the marts: ratios, capacity rules and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating division that gives null on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def availability_rate(avg_free: Column | str, avg_empty: Column | str) -> Column:
    """Ratio of averages: mean bikes over mean bikes plus mean docks.

    This is the availability rate of the city, ranking and weekly marts; it
    ignores the stated capacity. Null when the denominator is zero."""
    free = _col(avg_free)
    return safe_ratio(free, free + _col(avg_empty))


def mean_availability_rate(free: Column | str = "free_bikes",
                           empty: Column | str = "empty_slots") -> Column:
    """Aggregate form of :func:`availability_rate` over raw reading rows."""
    return availability_rate(F.avg(_col(free)), F.avg(_col(empty)))


def total_slots(slots: Column | str = "slots", free: Column | str = "free_bikes",
                empty: Column | str = "empty_slots") -> Column:
    """Capacity as the utilization mart reads it: ``slots``, or bikes plus docks
    when ``slots`` is null. A zero capacity stays zero."""
    return F.coalesce(_col(slots), _col(free) + _col(empty))


def backfill_capacity(slots: Column | str = "slots", free: Column | str = "free_bikes",
                      empty: Column | str = "empty_slots") -> Column:
    """Capacity as backfills read it: ``slots`` unless null or zero, else bikes
    plus docks."""
    return F.coalesce(F.nullif(_col(slots), F.lit(0)), _col(free) + _col(empty))


def day_of_week_sunday0(d: Column | str) -> Column:
    """Day of week 0 (Sunday) to 6 (Saturday), as a long."""
    return (F.dayofweek(_col(d)) - 1).cast("long")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date, as a date."""
    return F.trunc(_col(d), "week")


def utc_hour(ts: Column | str) -> Column:
    """Hour 0-23 of an instant in the session time zone (UTC in every job)."""
    return F.hour(_col(ts)).cast("long")
