"""The deterministic time-of-day availability profile used by backfills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockwise.functions.measures import backfill_capacity

# Cities whose profile is shifted down by 0.1 (bikes are scarcer in the largest cities).
DEFAULT_MAJOR_CITIES = ("Berlin", "Hamburg", "München", "Köln", "Frankfurt")

# Factor bounds after the minute term.
FACTOR_FLOOR = 0.25
FACTOR_CEILING = 0.85


def availability_factor(ts: Column | str, city: Column | str,
                        major_cities: Sequence[str] = DEFAULT_MAJOR_CITIES,
                        time_zone: str = "UTC") -> Column:
    """Expected share of docks holding a bike at an instant in a city.

    Base by hour ``h``: nights (0-4) ``0.7 + h/20``; morning peak (7-8)
    ``0.3 + (h-7)/10``; evening peak (16-18) ``0.35 + (h-16)/15``; otherwise
    ``0.5 + |h-12|/48``. Weekends lower afternoons (12-17) by 0.2, floored at
    0.3, and raise other hours by 0.1, capped at 0.8. Major cities lose 0.1,
    floored at 0.25. A minute term ``0.05 * sin(0.1047 * minute)`` is added and
    the result clamped to [0.25, 0.85]. Double arithmetic throughout.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    c = F.col(city) if isinstance(city, str) else city
    local = t if time_zone == "UTC" else F.from_utc_timestamp(t, time_zone)
    h = F.hour(local).cast("double")
    m = F.minute(local).cast("double")
    base = (
        F.when(h <= 4, F.lit(0.7) + h / F.lit(20.0))
        .when(h.between(7, 8), F.lit(0.3) + (h - F.lit(7.0)) / F.lit(10.0))
        .when(h.between(16, 18), F.lit(0.35) + (h - F.lit(16.0)) / F.lit(15.0))
        .otherwise(F.lit(0.5) + F.abs(h - F.lit(12.0)) / F.lit(48.0))
    )
    weekend = F.dayofweek(local).isin(1, 7)
    base = F.when(
        weekend,
        F.when(h.between(12, 17), F.greatest(F.lit(0.3), base - F.lit(0.2)))
        .otherwise(F.least(F.lit(0.8), base + F.lit(0.1))),
    ).otherwise(base)
    if major_cities:
        base = F.when(c.isin(list(major_cities)),
                      F.greatest(F.lit(0.25), base - F.lit(0.1))).otherwise(base)
    wave = F.lit(0.05) * F.sin(F.lit(0.1047) * m)
    return F.least(F.lit(FACTOR_CEILING), F.greatest(F.lit(FACTOR_FLOOR), base + wave))


def split_capacity(factor: Column, slots: str = "slots", free: str = "free_bikes",
                   empty: str = "empty_slots") -> tuple[Column, Column]:
    """Bikes and docks for a backfilled reading.

    Capacity is ``slots`` unless null or zero, else bikes plus docks. With a
    positive capacity, bikes = floor(capacity * factor) limited to
    [0, capacity] and docks = the rest; otherwise both counts are kept.
    """
    cap = backfill_capacity(slots, free, empty)
    bikes = F.least(F.greatest(F.floor(cap * factor), F.lit(0)), cap).cast("long")
    new_free = F.when(cap > 0, bikes).otherwise(F.col(free)).cast("long")
    new_empty = F.when(cap > 0, cap - bikes).otherwise(F.col(empty)).cast("long")
    return new_free, new_empty
