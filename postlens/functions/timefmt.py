"""Time parsing and formatting that never depends on the session time zone.

Post times are UTC instants written ``yyyy-MM-ddTHH:mm:ss.SSSZ``.  Buckets
are computed with epoch arithmetic, so a session in any zone gives the same
hours and days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of a post time.
POST_TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z$"
POST_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
# Layout of times shown on post cards.
CARD_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_post_time(s: Column) -> Column:
    """The instant of a post time string, or null when it is null, has
    another layout, or names an impossible date such as February 30."""
    return F.when(
        s.rlike(POST_TIME_SHAPE), F.try_to_timestamp(s, F.lit(POST_TIME_PATTERN))
    )


def hour_bucket(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def day_bucket(ts: Column) -> Column:
    """The UTC date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_instant(value: str) -> Column:
    """A literal instant from text such as ``2024-03-31T00:00:00.000Z``."""
    return F.try_to_timestamp(F.lit(value), F.lit(POST_TIME_PATTERN))


def format_utc(ts: Column) -> Column:
    """``ts`` as UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    wall = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")
    )
    return F.date_format(wall, CARD_TIME_PATTERN)
