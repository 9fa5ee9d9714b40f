"""Wall-clock timestamp helpers that are independent of the session time zone.

Spark's `date_trunc`, `unix_timestamp` and `timestamp_diff` first convert to the session time zone,
which shifts timestamps in a daylight saving gap, so they are avoided throughout the library.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    weekday,
    when,
)

from deskfunnel.config import DateWindow

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_time(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp; malformed or invalid values become null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_literal(moment: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal for timestamp arithmetic."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def to_utc(moment: Column) -> Column:
    """Convert an instant to its UTC wall-clock time."""
    return timestamp_literal(date(1970, 1, 1)) + make_dt_interval(
        secs=moment.cast("decimal(18, 6)")
    )


def day_start(moment: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return moment.cast("date").cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(moment) + make_dt_interval(hours=hour(moment))


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = moment.cast("date")
    return date_sub(day, weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def time_bucket_index(moment: Column, bucket_width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(
        seconds_between(timestamp_literal(date(1970, 1, 1)), moment)
        / bucket_width.total_seconds()
    )


def in_fetch_window(moment: Column, window: DateWindow) -> Column:
    """Check whether a timestamp is in the load window, including both midnight bounds."""
    return moment.between(
        timestamp_literal(window.start), timestamp_literal(window.end)
    )


def in_update_window(moment: Column, window: DateWindow) -> Column:
    """Check whether a timestamp is in the attribution update window, excluding the end midnight."""
    return (moment >= timestamp_literal(window.start)) & (
        moment < timestamp_literal(window.end)
    )
