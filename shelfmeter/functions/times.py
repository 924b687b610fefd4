"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the fractional seconds between two timestamp columns; negative if `end_col` is earlier."""
    return micros_between(F.col(start_col), F.col(end_col)) / MICROS_PER_SECOND


def epoch_micros(time_col: str) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), F.col(time_col))


def epoch_seconds(time_col: str) -> Column:
    """Return the fractional seconds since the Unix epoch."""
    return epoch_micros(time_col) / MICROS_PER_SECOND


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, using epoch-aligned buckets of `bucket_seconds`."""
    micros = epoch_micros(time_col)
    width = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(_EPOCH) + time_bucket(time_col, SECONDS_PER_HOUR) * F.expr(
        "INTERVAL 1 HOUR"
    )


def date_of(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time_col).cast("date")


def date_parts(time_col: str) -> dict[str, Column]:
    """Extract the year, month and day period columns from a timestamp or date column."""
    date = date_of(time_col)
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def partition_date() -> Column:
    """Build a date from the year, month and day partition columns."""
    return F.make_date("year", "month", "day")


def partition_month() -> Column:
    """Return the first day of the month given by the year and month partition columns."""
    return F.make_date("year", "month", F.lit(1))


def month_index() -> Column:
    """Combine the year and month columns into an index that increases by 1 each month."""
    return F.col("year") * 12 + F.col("month") - 1


def month_parts(index_col: str) -> dict[str, Column]:
    """Convert a `month_index` column back into year and month columns."""
    return {
        "year": F.floor(F.col(index_col) / 12).cast("int"),
        "month": F.pmod(index_col, F.lit(12)) + 1,
    }


def days_in_month(year: Column, month: Column) -> Column:
    """Return the number of days in a month. Uses the 400-year Gregorian cycle to support any year."""
    return F.dayofmonth(
        F.last_day(F.make_date(F.pmod(year, F.lit(400)) + 2000, month, F.lit(1)))
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
