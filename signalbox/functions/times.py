"""Date and timestamp parsing, formatting and time zone conversion.

Local times use ``timestamp_ntz`` and instants use ``timestamp``. This module never casts between
the two, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.columns import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Published times are local time minus two hours, regardless of daylight saving time (DST).
FEED_ZONE = "+02:00"
FEED_OFFSET = 2 * HOUR
# The railway's actual time zone.
RAILWAY_ZONE = "Europe/Rome"

_FEED_TIME = r"^\d\d?+/\d\d?+/(?!0000)\d\d\d\d (?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d\z"
_ISO_TIME = r"^(?!0000)\d\d\d\d-\d\d-\d\dT(?:2[0-3]|[01]\d):[0-5]\d:[0-5]\d\.\d\d\dZ\z"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy H:m:s`` as a local time, returning null for an invalid date or time."""
    text = as_column(text)
    reordered = F.concat_ws(
        " ", _to_year_first_date(text), F.substring_index(text, " ", -1)
    )
    return F.when(text.rlike(_FEED_TIME), reordered.try_cast("timestamp_ntz"))


def feed_day(text: ColumnOrName) -> Column:
    """Extract the date from a feed time string, returning null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_FEED_TIME), _to_year_first_date(text).try_cast("date"))


def _to_year_first_date(text: Column) -> Column:
    """Reformat a feed date as ``yyyy-M-d``. Casting it is twice as fast as parsing by pattern."""
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.concat_ws("-", year, month, F.substring_index(text, "/", 1))


def parse_iso_time(text: ColumnOrName) -> Column:
    """The instant written exactly like ``2024-11-17T09:13:00.000Z``, or null."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))


def to_utc(local_time: ColumnOrName, zone: str = FEED_ZONE) -> Column:
    """Convert a local time in ``zone`` to a UTC timestamp, with second precision."""
    seconds = (as_column(local_time) - F.expr(_EPOCH_NTZ)).cast("bigint")
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def to_local_time(timestamp: ColumnOrName, offset: timedelta = timedelta()) -> Column:
    """Convert a timestamp to local time at a fixed UTC ``offset``, with second precision."""
    seconds = F.unix_seconds(timestamp) + int(offset.total_seconds())
    return F.expr(_EPOCH_NTZ) + F.expr("INTERVAL '1' SECOND") * seconds


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, with milliseconds."""
    iso_seconds = F.translate(to_local_time(timestamp).cast("string"), " ", "T")
    millis = F.lpad(F.pmod(F.unix_millis(timestamp), 1000).cast("string"), 3, "0")
    return F.concat(iso_seconds, F.lit("."), millis, F.lit("Z"))


def shift(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration. Adding an interval instead would depend on the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``duration``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_local_time(timestamp).cast("date")


def service_day(published_time: ColumnOrName) -> Column:
    """Return the local date of a published departure time."""
    return to_local_time(published_time, FEED_OFFSET).cast("date")


def snapshot_day(day: ColumnOrName) -> Column:
    """Format a date as the ``dd_MM_yyyy`` storage key for that day's feed."""
    return F.date_format(day, "dd_MM_yyyy")


def true_instant(published_time: ColumnOrName, zone: str = RAILWAY_ZONE) -> Column:
    """Undo a published time's fixed offset and convert the local time from ``zone`` to UTC.

    Ambiguous times in the autumn overlap resolve to DST; times in the spring gap use standard time.
    """
    return F.to_utc_timestamp(shift(published_time, FEED_OFFSET), zone)
