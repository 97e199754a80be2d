"""Time buckets and local calendar labels, all independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, to_column

LOCAL_TIMEZONE = "Europe/Paris"

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
POLL_INTERVAL = 5 * MINUTE

# Inclusive local hour ranges for each period of the day.
MORNING_RUSH = (7, 9)
EVENING_RUSH = (17, 19)
DAYTIME = (7, 21)

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_MAX_EPOCH_SECONDS = (2**63 - 1) // SECOND


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert Unix seconds to a timestamp, or null if the value is out of range."""
    seconds = to_column(seconds)
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from Unix microseconds, which are unambiguous across DST changes."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def add_micros(ts: ColumnOrName, duration: Column | int) -> Column:
    """Add `duration` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + duration)


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(ts: ColumnOrName, step: Column | int) -> Column:
    """Round a timestamp down to a multiple of `step` microseconds."""
    return add_micros(ts, -F.pmod(F.unix_micros(ts), F.lit(step)))


def ceil_time(ts: ColumnOrName, step: int) -> Column:
    """Round a timestamp up to a multiple of `step` microseconds."""
    return add_micros(ts, F.pmod(-F.unix_micros(ts), F.lit(step)))


def _local_epoch_seconds(ts: ColumnOrName, tz: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(ts, tz))


def local_date(ts: ColumnOrName, tz: str = LOCAL_TIMEZONE) -> Column:
    """Return the date of a timestamp in time zone `tz`."""
    epoch_days = F.floor(_local_epoch_seconds(ts, tz) / (DAY // SECOND))
    return F.date_from_unix_date(epoch_days.cast("int"))


def hour_of_day(ts: ColumnOrName, tz: str = LOCAL_TIMEZONE) -> Column:
    """Return the hour (0 to 23) of a timestamp in time zone `tz`."""
    seconds_since_midnight = F.pmod(_local_epoch_seconds(ts, tz), F.lit(DAY // SECOND))
    return (seconds_since_midnight / (HOUR // SECOND)).cast("int")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def day_name(day: ColumnOrName) -> Column:
    """Return the English weekday name, right-padded to nine characters to match the longest."""
    return F.lit([name.ljust(9) for name in DAY_NAMES])[day_of_week(day)]


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return day_of_week(day).isin(0, 6)


def day_type(day: ColumnOrName) -> Column:
    """Label a date as `Weekend` or `Weekday`."""
    return F.when(is_weekend(day), "Weekend").otherwise("Weekday")


def is_rush_hour(hour: ColumnOrName) -> Column:
    """Check whether a local hour falls in the morning or evening rush."""
    hour = to_column(hour)
    return hour.between(*MORNING_RUSH) | hour.between(*EVENING_RUSH)


def time_period(hour: ColumnOrName, night: bool = False) -> Column:
    """Label a local hour by period. Night hours are `Night` if `night` is set, else `Off-Peak`."""
    hour = to_column(hour)
    period = F.when(hour.between(*MORNING_RUSH), "Morning Rush")
    period = period.when(hour.between(*EVENING_RUSH), "Evening Rush")
    if night:
        period = period.when(~hour.between(*DAYTIME), "Night")
    return period.otherwise("Off-Peak")


def is_since_yesterday(
    ts: ColumnOrName, now: Column, tz: str = LOCAL_TIMEZONE
) -> Column:
    """Check whether `ts` falls on or after the local day before `now`.

    The looser predicate on the raw column can be pushed down, so the scan can skip older files.
    """
    is_recent = to_column(ts) >= add_micros(now, -3 * DAY)
    return is_recent & (local_date(ts, tz) >= F.date_sub(local_date(now, tz), 1))


def with_day_date(
    df: DataFrame, ts: str = "extracted_at", tz: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Add the local `day_date`, the partition column of the large tables."""
    return df.withColumn("day_date", local_date(ts, tz))


def with_calendar_columns(
    df: DataFrame, ts: ColumnOrName, tz: str = LOCAL_TIMEZONE, night: bool = False
) -> DataFrame:
    """Add `day_date`, `hour_of_day`, `day_of_week`, `day_name`, `day_type` and `time_period`."""
    local_df = df.withColumns(
        {"day_date": local_date(ts, tz), "hour_of_day": hour_of_day(ts, tz)}
    )
    return local_df.withColumns(
        {
            "day_of_week": day_of_week("day_date"),
            "day_name": day_name("day_date"),
            "day_type": day_type("day_date"),
            "time_period": time_period("hour_of_day", night),
        }
    )
