"""Calendar features derived from epoch milliseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_millis,
    weekday,
    when,
    year,
)

_HOUR = 3_600_000
_DAY = 24 * _HOUR

# Valid timestamp range: the first millisecond of year 1 through the last of year 9999.
_EARLIEST = -62_135_596_800_000
_LATEST = 253_402_300_799_999


def upload_time_columns(millis: Column) -> list[Column]:
    """Return the timestamp and its UTC weekday (Monday is 0), hour and year, regardless of the session time zone."""
    valid_millis = when(millis.between(_EARLIEST, _LATEST), millis)
    utc_date = date_from_unix_date(floor(valid_millis / _DAY).cast("int"))
    return [
        timestamp_millis(valid_millis).alias("created_time"),
        weekday(utc_date).alias("day_of_week"),
        floor(pmod(valid_millis, lit(_DAY)) / _HOUR).cast("int").alias("hour_of_day"),
        year(utc_date).alias("upload_year"),
    ]
