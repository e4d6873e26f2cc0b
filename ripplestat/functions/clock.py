"""Hour of day and weekday of a timestamp on a chosen wall clock.

The arithmetic runs on whole microseconds since the epoch and divides only remainders
that a double holds exactly, so results do not depend
on the session time zone. Zones other than UTC go through Spark's time-zone
rules (``from_utc_timestamp``), which include daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# 1970-01-01 was a Thursday: its index in WEEKDAY_NAMES.
EPOCH_WEEKDAY = 3
# Width the weekday name is right-padded to, as a 'Day' format pads it.
WEEKDAY_WIDTH = 9

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: Column, tz: str = "UTC") -> Column:
    """Microseconds since the epoch of the wall-clock reading of ``ts`` in ``tz``."""
    if tz.upper() in ("UTC", "Z", "ETC/UTC"):
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def hour_of_day(ts: Column, tz: str = "UTC") -> Column:
    """Hour 0 to 23 of ``ts`` on the ``tz`` wall clock, as an INT."""
    of_day = F.pmod(wall_clock_micros(ts, tz), F.lit(_MICROS_PER_DAY))
    return F.floor(of_day / F.lit(_MICROS_PER_HOUR)).cast("int")


def weekday_name(ts: Column, tz: str = "UTC", width: int = WEEKDAY_WIDTH) -> Column:
    """English weekday name of ``ts`` on the ``tz`` wall clock, right-padded to ``width``."""
    of_week = F.pmod(wall_clock_micros(ts, tz), F.lit(7 * _MICROS_PER_DAY))
    index = F.pmod(F.floor(of_week / F.lit(_MICROS_PER_DAY)) + EPOCH_WEEKDAY, F.lit(7)).cast("int")
    names = F.array(*[F.lit(name) for name in WEEKDAY_NAMES])
    name = F.when(ts.isNotNull(), F.element_at(names, index + 1))
    return F.rpad(name, width, " ") if width else name


def day_of(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` on the ``tz`` wall clock."""
    micros = wall_clock_micros(ts, tz)
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(F.rint(midnight / F.lit(_MICROS_PER_DAY)).cast("int"))
