"""Time expressions that do not depend on the session time zone.

Stored times are UTC instants.  Business days are calendar days in a named zone (Seoul by default),
so every conversion names its zone explicitly and none relies on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from histdim.schema import OPEN_END_EPOCH_SECONDS

DEFAULT_ZONE = "Asia/Seoul"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_end() -> Column:
    """The expiration of a current version: 9999-12-31 00:00:00 UTC."""
    return F.timestamp_seconds(F.lit(OPEN_END_EPOCH_SECONDS))


def epoch_second_window(ts: Column | str, start: int, end: int) -> Column:
    """True when the instant, truncated to whole epoch seconds, lies in the closed range [start, end].

    The bare column is compared with timestamp bounds, so the predicate reaches the Parquet scan;
    ``end + 0.999999 s`` is inside and ``end + 1 s`` is not.  NULL times are outside.
    """
    if end < start:
        return F.lit(False)
    c = _col(ts)
    return (c >= F.timestamp_seconds(F.lit(int(start)))) & (c < F.timestamp_seconds(F.lit(int(end) + 1)))


def local_date(ts: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Calendar date of an instant in ``zone`` (the zone's true offset, daylight saving included)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    wall = F.unix_micros(F.from_utc_timestamp(_col(ts), z))
    return F.date_from_unix_date(F.floor(wall / F.lit(MICROS_PER_DAY)).cast("int"))


def local_midnight_epoch(day: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Epoch seconds of 00:00 local time on a date in ``zone``."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    wall = F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))
    return F.unix_seconds(F.to_utc_timestamp(wall, z))


def partition_label(day: Column | str) -> Column:
    """A run date as its ``yyyyMMdd`` partition label."""
    return F.date_format(_col(day), "yyyyMMdd")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference of two instants in seconds, keeping the microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
