"""Event-time buckets as UTC text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 300
SECONDS_PER_DAY = 86400
#: First and last second that ``yyyy-MM-dd`` can name.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def bucket_start(msec: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the bucket in epoch seconds.

    ``msec`` holds fractional epoch seconds. It is truncated toward zero to
    whole seconds, then to a multiple of ``seconds`` with the remainder taking
    the sign of the dividend, so -1.5 falls in the bucket starting at 0.
    Times outside the years 1 to 9999, such as milliseconds sent as seconds,
    count as missing and also fall in the bucket starting at 0.
    """
    known = msec.between(F.lit(FIRST_SECOND), F.lit(LAST_SECOND))
    sec = F.when(known, msec).when(msec.isNotNull(), F.lit(0.0)).cast("bigint")
    return sec - sec % F.lit(seconds)


def utc_text(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Built from integer arithmetic and a DATE value, so the result never
    depends on ``spark.sql.session.timeZone``.
    """
    days = F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY))
    second_of_day = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
    day = F.date_from_unix_date(days.try_cast("int")).cast("string")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        day,
        F.lit(" "),
        two(F.floor(second_of_day / 3600)),
        F.lit(":"),
        two(F.floor(second_of_day % 3600 / 60)),
        F.lit(":"),
        two(second_of_day % 60),
    )


def hour_start(bucket: Column) -> Column:
    """Start of the UTC hour holding a bucket, in epoch seconds."""
    return bucket - F.pmod(bucket, F.lit(3600))


def day_start(bucket: Column) -> Column:
    """Start of the UTC day holding a bucket, in epoch seconds."""
    return bucket - F.pmod(bucket, F.lit(SECONDS_PER_DAY))


def date_text(epoch_seconds: Column) -> Column:
    """The UTC date of epoch seconds as ``yyyy-MM-dd``."""
    return F.substring(utc_text(epoch_seconds), 1, 10)


def record_time(msec: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """The bucket of an event time as UTC text, e.g. ``2024-01-01 00:05:00``."""
    return utc_text(bucket_start(msec, seconds))


def record_date(record_time_text: Column) -> Column:
    """Calendar date of a bucket: the first ten characters of its text."""
    return F.substring(record_time_text, 1, 10)


def hour_of(record_time_text: Column) -> Column:
    """The hour a bucket belongs to, as ``yyyy-MM-dd HH:00:00``."""
    return F.concat(F.substring(record_time_text, 1, 13), F.lit(":00:00"))

