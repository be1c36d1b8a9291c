"""Timestamp arithmetic, UTC windows, parsing and formatting, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_LOCAL = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ATOM_DATE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
_RSS_DATE = (
    r"^[A-Za-z]{3}, \d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d (?:GMT|[+-]\d{4})\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def gap_exceeds(start: Column | str, end: Column | str, duration: timedelta) -> Column:
    """Return whether ``end`` is more than ``duration`` after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > to_micros(duration)


def floor_to_window(timestamp: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned tumbling window."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def to_window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window containing the timestamp."""
    return F.call_function(
        "div",
        F.unix_micros(floor_to_window(timestamp, duration)),
        F.lit(to_micros(duration)),
    )


def window_index_to_start(window_index: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp for a window index from :func:`to_window_index`."""
    index_col = F.col(window_index) if isinstance(window_index, str) else window_index
    return F.timestamp_micros(index_col.cast("long") * to_micros(duration))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(to_window_index(timestamp, DAY).cast("int"))


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with microseconds, e.g. 2025-03-16T06:16:50.140000+00:00."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    with_offset = F.when(text.rlike(rf"{_ISO_LOCAL}{_ISO_OFFSET}\z"), text).when(
        text.rlike(rf"{_ISO_LOCAL}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_feed_date(text: Column) -> Column:
    """Parse an RSS or Atom publication date. Return null for invalid input."""
    without_weekday = F.replace(F.substr(text, F.lit(6)), F.lit("GMT"), F.lit("+0000"))
    return F.when(
        text.rlike(_RSS_DATE),
        F.try_to_timestamp(without_weekday, F.lit("d MMM yyyy HH:mm:ss xx")),
    ).when(text.rlike(_ATOM_DATE), text.try_cast("timestamp"))
