"""Column expressions for logger time text and UTC calendar fields.

Logger time text reads ``dd MM yyyy HH:mm``, sometimes with a leading space,
without zero padding, with seconds, with a missing time or with junk after it.
Only the leading day-month-year (and hour:minute) prefix is read; whatever
follows is ignored, so a bad time keeps its date: date and time are checked
independently.  Every result is NULL, never an error, when the prefix is
missing or does not name a real calendar date and clock time.

All expressions are zone independent: timestamps are read and split in UTC,
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading day, month and four-digit year after optional spaces, then
# optionally one space, hour, colon and minute.  One match serves both the
# date and the time: the time part is only taken when the date part matched.
TIME_PREFIX = r"^ *[0-9]{1,2} [0-9]{1,2} [0-9]{4}( [0-9]{1,2}:[0-9]{1,2})?"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _time_parts(text: Column) -> Column:
    """``[day, month, year]`` or ``[day, month, year, hour, minute]`` as text; ``['']`` without a match.

    Every caller builds the same expression, so Spark evaluates the match
    once per row even when date and time are both read.
    """
    return F.split(F.trim(F.regexp_extract(text, TIME_PREFIX, 0)), "[ :]")


def _part(parts: Column, index: int) -> Column:
    return F.get(parts, index).try_cast("int")


def _year(parts: Column) -> Column:
    # There is no year 0 in the calendar the logger writes; it names no date.
    year = _part(parts, 2)
    return F.when(year > 0, year)


def signal_date(text: Column | str) -> Column:
    """Calendar date named by the leading ``d M yyyy`` of ``text``, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    parts = _time_parts(text)
    midnight = F.try_make_timestamp(_year(parts), _part(parts, 1), _part(parts, 0),
                                    F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return utc_date(midnight)


def signal_ts(text: Column | str) -> Column:
    """UTC minute named by the leading ``d M yyyy H:m`` of ``text``, else NULL.

    Hours run 0-23 and minutes 0-59; seconds and anything after the minute
    are ignored.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = _time_parts(text)
    return F.try_make_timestamp(_year(parts), _part(parts, 1), _part(parts, 0),
                                _part(parts, 3), _part(parts, 4), F.lit(0), F.lit("UTC"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, of a timestamp in UTC; NULL for NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC; NULL for NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """The readings' hour key: the UTC hour of ``signal_ts``."""
    return utc_hour(ts)
