"""Column helpers: every function returns a Spark ``Column`` (JVM-side, codegen'd)."""

from dockwise.functions.clock import (
    clean_station_clock,
    format_instant,
    parse_station_clock,
    seconds_between,
    slot_start,
)
from dockwise.functions.geo import great_circle_m
from dockwise.functions.measures import (
    availability_rate,
    backfill_capacity,
    day_of_week_sunday0,
    is_weekend,
    mean_availability_rate,
    safe_ratio,
    total_slots,
    utc_hour,
    week_start,
)
from dockwise.functions.profile import availability_factor, split_capacity

__all__ = [
    "availability_factor", "availability_rate", "backfill_capacity", "clean_station_clock",
    "day_of_week_sunday0", "format_instant", "great_circle_m", "is_weekend",
    "mean_availability_rate", "parse_station_clock", "safe_ratio", "seconds_between",
    "slot_start", "split_capacity", "total_slots", "utc_hour", "week_start",
]
