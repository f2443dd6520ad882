"""Time column expressions over zone-free (timestamp_ntz) wall-clock times.

Differences and offsets are computed by calendar arithmetic (days times
86400 plus seconds of the day), so no time zone takes part and a session
zone with daylight-saving changes never shifts a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), _epoch_date()).cast("bigint")
    return days * F.lit(86400) + F.hour(t) * F.lit(3600) + F.minute(t) * F.lit(60) + F.second(t)


def from_epoch_seconds(secs) -> Column:
    """Wall-clock time `secs` seconds after 1970-01-01 00:00 (timestamp_ntz)."""
    s = _col(secs).cast("bigint")
    days = F.floor(s / F.lit(86400)).cast("bigint")
    rem = s - days * F.lit(86400)
    d = F.date_add(_epoch_date(), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        F.floor(rem / F.lit(3600)).cast("int"),
        F.floor((rem % F.lit(3600)) / F.lit(60)).cast("int"),
        (rem % F.lit(60)).cast("int"),
    )


def seconds_between(start, end) -> Column:
    """Whole seconds from `start` to `end` (negative when end is earlier)."""
    return epoch_seconds(end) - epoch_seconds(start)


def _whole_units(secs: Column, unit: int) -> Column:
    """Count of whole units in `secs`, truncated toward zero."""
    return (F.signum(secs) * F.floor(F.abs(secs) / F.lit(unit))).cast("bigint")


def whole_hours(start, end) -> Column:
    """Whole hours from `start` to `end`, truncated toward zero."""
    return _whole_units(seconds_between(start, end), 3600)


def whole_minutes(start, end) -> Column:
    """Whole minutes from `start` to `end`, truncated toward zero."""
    return _whole_units(seconds_between(start, end), 60)


def hour_start(ts) -> Column:
    """The wall-clock time truncated to the hour, still zone-free (timestamp_ntz)."""
    return from_epoch_seconds(F.floor(epoch_seconds(ts) / F.lit(3600)) * F.lit(3600))


def year_of(ts) -> Column:
    """Calendar year as bigint."""
    return F.year(_col(ts)).cast("bigint")


def month_start(ts) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def _wall_clock_pattern(date_sep: str) -> str:
    sep = "/" if date_sep == "/" else "-"
    return rf"^\d{{4}}{sep}\d{{1,2}}{sep}\d{{1,2}}\s+\d{{1,2}}:\d{{1,2}}:\d{{1,2}}$"


def wall_clock_parts(text, date_sep: str = "-") -> Column:
    """The six numeric fields of a 'yyyy-M-d H:m:s' text, split once."""
    sep = "/" if date_sep == "/" else "-"
    return F.split(_col(text), rf"[{sep}:\s]+")


def wall_clock_from_parts(text, parts, date_sep: str = "-") -> Column:
    """Wall-clock time from a text and its `wall_clock_parts`; NULL if invalid.

    Parsed without any time zone, so no daylight-saving gap can shift a
    value. The year has four digits; month, day, hour, minute and second one
    or two; date and time are separated by white space. Calendar and clock
    ranges are checked: Feb 30, 25:61 and second 60 all give NULL.
    """
    t, p = _col(text), _col(parts)

    def part(i):
        return F.get(p, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), part(5))
    return F.when(t.rlike(_wall_clock_pattern(date_sep)) & (part(5) <= 59), ts)


def wall_clock_from_text(text) -> Column:
    """`wall_clock_from_parts` for 'yyyy-M-d H:m:s' texts with a single space, in one pass over the text."""
    t = _col(text)
    return F.when(t.rlike(_wall_clock_pattern("-").replace(r"\s+", " ")), t.try_cast("timestamp_ntz"))


def parse_wall_clock(text, date_sep: str = "-") -> Column:
    """`wall_clock_from_parts` for a plain column (the split is repeated per field)."""
    return wall_clock_from_parts(text, wall_clock_parts(text, date_sep), date_sep)
