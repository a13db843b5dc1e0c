"""Time expressions that do not depend on the session time zone.

Trip times are wall-clock ``timestamp_ntz`` values. Arithmetic here goes
through the epoch as a wall-clock value, so a session in any zone gives the
same hours, months and epoch numbers. Streaming watermarks need instants
(``timestamp``); ``to_instant`` / ``to_wall_clock`` convert as if the wall
clock were UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unix epoch as a wall-clock value.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.expr(EPOCH_NTZ)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp, read as UTC.

    Built from calendar fields (days since the epoch, hour, minute, seconds
    with fraction), which timestamp_ntz yields without any zone; a timestamp
    difference would pass through the session zone and shift times that fall
    in a daylight-saving gap.
    """
    col = _col(c)
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(col).cast("bigint") * 3600 + F.minute(col).cast("bigint") * 60
    micros_in_minute = (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(86_400_000_000) + seconds * F.lit(1_000_000) + micros_in_minute


def epoch_millis(c: str | Column) -> Column:
    """Milliseconds since the epoch of a wall-clock timestamp, read as UTC."""
    return F.floor(epoch_micros(c) / F.lit(1000)).cast("bigint")


def from_epoch_millis(c: str | Column) -> Column:
    """Wall-clock UTC timestamp (ntz) of epoch milliseconds."""
    return epoch() + _col(c).cast("bigint") * F.expr("INTERVAL '0.001' SECOND")


def from_epoch_micros(c: str | Column) -> Column:
    """Wall-clock UTC timestamp (ntz) of epoch microseconds.

    Interval arithmetic on timestamp_ntz ignores the session zone, unlike
    ``timestampadd``, which moves times that fall in a daylight-saving gap.
    """
    return epoch() + _col(c).cast("bigint") * F.expr("INTERVAL '0.000001' SECOND")


def to_instant(c: str | Column) -> Column:
    """Wall-clock timestamp_ntz to an instant (timestamp), reading it as UTC."""
    return F.timestamp_micros(epoch_micros(c))


def to_wall_clock(c: str | Column) -> Column:
    """Instant (timestamp) to its UTC wall-clock value as timestamp_ntz."""
    return from_epoch_micros(F.unix_micros(_col(c)))


def _floor_micros(c: str | Column, unit: int) -> Column:
    micros = epoch_micros(c)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(unit)))


def hour_start(c: str | Column) -> Column:
    """Truncate to the hour, keeping timestamp_ntz."""
    return _floor_micros(c, MICROS_PER_HOUR)


def month_start(c: str | Column) -> Column:
    """First instant of the calendar month, as timestamp_ntz."""
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_first_day(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from start to end (negative if end is earlier).

    Both times are floored to the minute first, so 10:00:59 to 10:01:00 is 1.
    """
    s = epoch_micros(start)
    e = epoch_micros(end)
    fs = (s - F.pmod(s, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)
    fe = (e - F.pmod(e, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)
    return (fe - fs).cast("bigint")


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds elapsed from start to end (negative if end is earlier), zone-free."""
    diff = epoch_micros(end) - epoch_micros(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(F.ceil(diff / F.lit(1_000_000))).cast("bigint")


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed seconds from start to end divided by 3600."""
    return duration_seconds(start, end).cast("double") / F.lit(3600.0)


def month_range(month: str) -> tuple[str, str]:
    """``'2024-11'`` -> (``'2024-11-01 00:00:00'``, ``'2024-12-01 00:00:00'``)."""
    year, mon = (int(p) for p in month.split("-"))
    nyear, nmon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01 00:00:00", f"{nyear:04d}-{nmon:02d}-01 00:00:00"


def ntz_literal(text: str) -> Column:
    """A wall-clock timestamp literal from ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    return F.lit(text).cast("timestamp_ntz")


WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_wall_clock(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to timestamp_ntz.

    Text of another shape, or an impossible date, gives NULL instead of
    failing the job; parsing does not depend on the session zone.
    """
    col = _col(c)
    return F.when(col.rlike(WALL_CLOCK_TEXT), col.try_cast("timestamp_ntz"))


def format_wall_clock(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock timestamp, the same in every session zone."""
    return F.substring(_col(c).cast("string"), 1, 19)


def date_parts(c: str | Column) -> list[Column]:
    """Year, month and a ``yyyy-MM`` label of a wall-clock timestamp."""
    col = _col(c)
    return [
        F.year(col).alias("year"),
        F.month(col).alias("month"),
        F.format_string("%04d-%02d", F.year(col), F.month(col)).alias("year_month"),
    ]
