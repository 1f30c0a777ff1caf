"""Time helpers. Days and hours are in UTC, the session time zone set by ``sillon.configure``."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
_ISO_WITH_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not local time."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string, such as ``2025-08-16T07:28:46.679257+00:00``."""
    return F.date_format(instant, ISO_MICROSECONDS)


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a UTC offset, returning null for any other input."""
    return F.regexp_extract(text, _ISO_WITH_OFFSET, 0).try_cast("timestamp")


def time_bucket_start(instant: Column | str, bucket_width: timedelta) -> Column:
    """Return the start of the fixed-width, epoch-aligned time bucket containing ``instant``."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(bucket_width)))
    )
