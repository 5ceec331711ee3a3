"""Time formatting that does not depend on the session time zone.

Instants are turned into UTC wall-clock values by adding their epoch offset to
the `TIMESTAMP_NTZ` epoch, so `date_format` renders UTC whatever the session
zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds since the epoch of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC,
# the range a four-digit-year text can show.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """A TIMESTAMP instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_NTZ_EPOCH))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Formats a TIMESTAMP instant in UTC."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return F.to_date(utc_wall_clock(ts))


def epoch_millis_text(text: Column | str, pattern: str, tz: str = "UTC") -> Column:
    """Formats epoch-millisecond text in zone `tz` (UTC by default); '' when it is not an integer.

    Integer means an optional minus sign and digits only; ten-digit second
    values are still read as milliseconds.
    """
    t = _col(text)
    millis = F.when(t.rlike(r"^-?[0-9]+\z"), F.regexp_replace(t, r"^(-?)0+(?=[0-9])", "$1").try_cast("bigint"))
    in_range = millis.between(F.lit(_MIN_MILLIS), F.lit(_MAX_MILLIS))
    wall = F.timestamp_add("MILLISECOND", millis, F.expr(_NTZ_EPOCH))
    if tz != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    return F.coalesce(F.when(in_range, F.date_format(wall, pattern)), F.lit(""))
