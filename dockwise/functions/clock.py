"""Clock helpers: station clock text, poll slots and instant formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T' or a space, time with an optional fraction
# of up to six digits, then an optional single zone ('Z' or +HH:MM / -HH:MM).
ISO_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

SLOT_MINUTES = 30
_MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_station_clock(text: Column | str) -> Column:
    """Drop a final 'Z' only when the text also carries a '+' offset.

    Feeds sometimes write ``+00:00Z``; the repair keeps ``-05:00Z`` (no '+')
    and plain ``...Z`` untouched.
    """
    t = _col(text)
    return F.when(t.endswith("Z") & t.contains("+"),
                  t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def parse_station_clock(text: Column | str) -> Column:
    """Station clock text as a UTC instant, or null.

    Accepts an ISO-8601 date-time with 'Z' or one +-HH:MM offset; text with no
    zone is read as UTC. Anything else -- a zone written twice, empty text,
    'n/a', bare digits, impossible dates -- gives null instead of failing.
    """
    t = _col(text)
    zoned = F.when(t.rlike(ZONE_SUFFIX_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_CLOCK_PATTERN), zoned.try_cast("timestamp"))


def slot_start(ts: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Start of the half-open slot of ``minutes`` (aligned to UTC midnight)
    holding the instant."""
    width = minutes * _MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(width)) * F.lit(width))


def format_instant(ts: Column | str) -> Column:
    """ISO text of an instant in UTC, such as ``2024-01-01T07:30:00+00:00``.

    Requires the session time zone to be UTC (the jobs pin it)."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with microsecond precision (double)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def instant_from_epoch_nanos(nanos: Column | str) -> Column:
    """An instant from epoch nanoseconds (files written with nanosecond
    timestamps), truncated to the microseconds Spark keeps."""
    n = _col(nanos).cast("decimal(20,0)")
    return F.timestamp_micros(F.floor(n / F.lit(1000)).cast("long"))
