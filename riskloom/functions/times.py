"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from riskloom.schemas import TRANSACTION_TIME

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_UTC_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_ISO_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?[0-5]\d)?)?)?\z"
)


def parse_instant(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DDThh:mm:ssZ`` timestamp. Return null for any other input.

    The regex rejects the looser formats that a cast would accept, and the cast rejects invalid
    calendar dates.
    """
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast(TimestampType()))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset as a timestamp, or null if invalid.

    The time follows a ``T`` or a space. Seconds are optional, and fractions are truncated to
    microseconds. The offset is ``Z`` or a signed ``hh``, ``hhmm`` or ``hh:mm`` of at most 18 hours.
    The offset defaults to UTC and the time to midnight. The year must be between 1 and 9999, both
    before and after conversion to UTC.
    """
    with_time = regexp_replace(text, r"^.{10}\z", "$0T00:00")
    with_seconds = regexp_replace(with_time, "^.{16}(?!:)", "$0:00")
    timestamp = regexp_replace(with_seconds, r"^.{19}[.\d]*\z", "$0Z").try_cast(
        TimestampType()
    )
    in_range = timestamp.between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    return when(text.rlike(_ISO_TIME_PATTERN) & in_range, timestamp)


def as_timestamp(df: DataFrame, col_name: str = TRANSACTION_TIME) -> Column:
    """Convert a string, timestamp or ``timestamp_ntz`` (assumed UTC) column to a timestamp."""
    column = col(col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return column
    if isinstance(data_type, TimestampNTZType):
        return concat(column.cast("string"), lit("Z")).cast(TimestampType())
    return parse_instant(column)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def _floor_periods(micros: Column, period: int) -> Column:
    return call_function("div", micros - pmod(micros, lit(period)), lit(period))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods, rounded down: a start one hour after the end gives -1."""
    return _floor_periods(unix_micros(end) - unix_micros(start), MICROS_PER_DAY)


def timestamp_literal(dt: datetime) -> Column:
    return timestamp_micros(lit(epoch_micros(dt)))


def utc_date(timestamp: Column) -> Column:
    days = _floor_periods(unix_micros(timestamp), MICROS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = _floor_periods(unix_micros(timestamp), MICROS_PER_HOUR)
    return timestamp_micros(hours * MICROS_PER_HOUR)


def utc_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the UTC hour, day of month and month, keyed by name."""
    hours = _floor_periods(unix_micros(timestamp), MICROS_PER_HOUR)
    date = utc_date(timestamp)
    return {
        "hour": pmod(hours, lit(24)).cast("int"),
        "day": dayofmonth(date),
        "month": month(date),
    }
