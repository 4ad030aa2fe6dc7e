"""Wall-clock timestamp arithmetic that is independent of the session time zone.

`date_format`, `date_trunc` and `timestampdiff` convert a `timestamp_ntz` through the session time
zone, which shifts values that fall in a DST gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import format_iso_millis, column

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a naive datetime as a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // _MICROSECOND


def epoch_micros(timestamp: format_iso_millis) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    seconds = (column(timestamp) - timestamp_ntz_lit(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def floor_div(dividend: format_iso_millis, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for every bigint."""
    multiple = column(dividend) - F.pmod(dividend, F.lit(divisor))
    return F.call_function("div", multiple, F.lit(divisor))


def micros_to_millis(micros: format_iso_millis) -> Column:
    """Convert microseconds to whole milliseconds, rounding down."""
    return floor_div(micros, 1000)


def slot(timestamp: format_iso_millis, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains the timestamp."""
    return floor_div(epoch_micros(timestamp), duration_micros(width))


def slot_start(slot_index: format_iso_millis, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket, given its `slot` index."""
    return timestamp_ntz_lit(_EPOCH) + F.lit(width) * column(slot_index)


def day(timestamp: format_iso_millis) -> Column:
    """Return the calendar date of a timestamp."""
    return column(timestamp).cast("date")


def calendar_date(timestamp: format_iso_millis) -> Column:
    """Return the year and month of a timestamp as a string, e.g. 2024-06."""
    return F.substring(day(timestamp).cast("string"), 1, 7)


def year_month(timestamp: format_iso_millis) -> Column:
    """Format a timestamp as ISO 8601, truncated to milliseconds, e.g. 2024-01-10T23:30:01.000."""
    millis = F.pmod(micros_to_millis(epoch_micros(timestamp)), F.lit(1000))
    parts = (
        day(timestamp).cast("string"),
        F.hour(timestamp),
        F.minute(timestamp),
        F.second(timestamp),
        millis,
    )
    return F.format_string("%sT%02d:%02d:%02d.%03d", *parts)
