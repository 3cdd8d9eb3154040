"""Date and time expressions and labels, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import string_array_literal

# Weekday and hour-of-day labels, in chronological order.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
HOURS = tuple(f"{hour % 12 or 12} {'AM' if hour < 12 else 'PM'}" for hour in range(24))

PACIFIC_TIMEZONE = "America/Los_Angeles"

# Access log timestamp format, e.g. "04/Nov/2015:08:15:00 +0000".
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
_EPOCH_WEEKDAY = WEEKDAYS.index("Thursday")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 digits as epoch seconds. Signed, fractional and millisecond values are null."""
    return F.when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("bigint"))


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY_SECONDS).cast("int"))


def utc_year(epoch_seconds: Column) -> Column:
    return F.year(utc_date(epoch_seconds))


def utc_hour(epoch_seconds: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(epoch_seconds / HOUR_SECONDS), F.lit(24)).cast("int")


def truncate_to_hour(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(HOUR_SECONDS))
    )


def hour_of_week(epoch_seconds: Column, timezone: str = "UTC") -> Column:
    """Return the hour of the week in `timezone`: 0 is Sunday 12 AM and 167 is Saturday 11 PM.

    Reports group by this number and label the 168 groups afterwards, which avoids
    formatting a date for every row.
    """
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), timezone)
    )
    hours = F.floor(local_seconds / HOUR_SECONDS) + 24 * _EPOCH_WEEKDAY
    return F.pmod(hours, F.lit(7 * 24)).cast("int")


def weekday_label(week_hour: Column) -> Column:
    """Return the weekday label for an `hour_of_week` value, such as "Sunday"."""
    return F.get(string_array_literal(WEEKDAYS), (week_hour / 24).cast("int"))


def hour_label(week_hour: Column) -> Column:
    """Return the hour label for an `hour_of_week` value, such as "12 AM"."""
    return F.get(string_array_literal(HOURS), week_hour % 24)


def parse_log_time_sql(text_expr: str) -> str:
    """Build SQL that parses `text_expr` as an access log timestamp, or null if it is invalid.

    Year 0 is rejected explicitly because Spark's parser accepts it.
    """
    timestamp_expr = f"try_to_timestamp({text_expr}, '{LOG_TIME_FORMAT}')"
    return f"CASE WHEN substr({text_expr}, 8, 4) != '0000' THEN {timestamp_expr} END"


def parse_log_time(column: str) -> Column:
    """Parse an access log timestamp, applying its UTC offset."""
    return F.expr(parse_log_time_sql(f"`{column}`"))


def ntz_to_utc_timestamp(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to a timestamp, interpreting its values as UTC."""
    micros = F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', `{column}`)"
    )
    return F.timestamp_micros(micros)
