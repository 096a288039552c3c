"""Date and timestamp expressions, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored timestamps are epoch seconds below this threshold and epoch milliseconds otherwise.
EPOCH_MILLIS_THRESHOLD = 10**11
MAX_EPOCH_SECONDS = 253_402_300_799

MONTH_NAMES = "january february march april may june july august september october november december"
_LONG_DATE_PATTERN = r"\A *([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4}) *\z"


def millis_to_seconds(column: str) -> Column:
    """Convert epoch milliseconds to seconds, rounding down even before 1970."""
    return F.expr(f"{column} div 1000 - if({column} % 1000 < 0, 1, 0)")


def to_epoch_seconds(column: str) -> Column:
    """Normalize a timestamp stored in seconds or milliseconds to epoch seconds."""
    return F.expr(
        f"if({column} >= {EPOCH_MILLIS_THRESHOLD}, {column} div 1000, {column})"
    )


def to_storage_timestamp(column: str) -> Column:
    """Convert to epoch seconds, unless the result is large enough to be misread as milliseconds."""
    seconds = to_epoch_seconds(column)
    return F.when(seconds < EPOCH_MILLIS_THRESHOLD, seconds).otherwise(F.col(column))


def to_year_month(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a yyyyMM integer, or null outside the years 1970 to 9999."""
    local_seconds = seconds
    if time_zone != "UTC":
        local_seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone)
        )
    date = F.date_from_unix_date(F.floor(local_seconds / 86_400).cast("int"))
    return F.when(
        seconds.between(0, MAX_EPOCH_SECONDS), F.year(date) * 100 + F.month(date)
    )


def parse_long_date(text: Column | str) -> Column:
    """Parse a date like 'March 4, 2011', ignoring case. Return null if malformed or invalid."""
    month_name, day, year = (
        F.regexp_extract(text, _LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(F.split(F.lit(MONTH_NAMES), " "), F.lower(month_name))
    return F.when(year > "0000", F.concat_ws("-", year, month, day).try_cast("date"))
