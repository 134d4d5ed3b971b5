"""UTC time expressions, independent of the session time zone and the wall clock."""

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
POLL_INTERVAL = 5 * MINUTE

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_OFFSET_PATTERN = (
    rf"^({_DATE_PATTERN}(?:[T ][\d:.]+)?)((?:[+-]\d\d(?::?\d\d)?)?)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def fit_bucket_width(duration: timedelta, width: timedelta) -> timedelta:
    """Reduce `width` if needed so that it divides `duration` into two or more equal buckets."""
    return timedelta(
        microseconds=math.gcd(
            to_micros(duration), to_micros(duration / 2), to_micros(width)
        )
    )


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add exactly `offset` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(ts: Column | str, width: timedelta) -> Column:
    """Round `ts` down to the start of its epoch-aligned UTC period of length `width`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def period_number(ts: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods of length `width` from the Unix epoch to `ts`."""
    return F.call_function(
        "div", F.unix_micros(floor_time(ts, width)), F.lit(to_micros(width))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of `ts`."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format `ts` like 2024-03-02T07:05:09.000120+00:00, omitting the fraction when it is zero."""
    fraction = F.pmod(F.unix_micros(ts), F.lit(to_micros(SECOND)))
    return F.concat(
        utc_date(ts).cast("string"),
        F.format_string(
            "T%02d:%02d:%02d",
            F.pmod(period_number(ts, HOUR), F.lit(24)),
            F.pmod(period_number(ts, MINUTE), F.lit(60)),
            F.pmod(period_number(ts, SECOND), F.lit(60)),
        ),
        F.when(fraction == 0, "").otherwise(F.format_string(".%06d", fraction)),
        F.lit("+00:00"),
    )


def hour_partition(ts: Column | str) -> dict[str, Column]:
    """Derive partition columns `ingest_date` (yyyy-MM-dd) and two-digit `ingest_hour` from `ts`."""
    hour = F.pmod(period_number(ts, HOUR), F.lit(24))
    return {
        "ingest_date": utc_date(ts).cast("string"),
        "ingest_hour": F.lpad(hour.cast("string"), 2, "0"),
    }


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null if it is invalid.

    Date and time may be separated by `T` or a space, a missing offset means UTC, and any `Z` is
    ignored. A full date is required: a plain cast would give a time-only value today's date.
    """
    is_canonical = text.endswith("+00:00") & (F.substring(text, 11, 1) == "T")
    cleaned = F.replace(F.trim(text), F.lit("Z"), F.lit(""))
    local_ts = (
        F.regexp_extract(cleaned, _DATETIME_OFFSET_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .cast("string")
    )
    normalized = F.concat(
        local_ts, F.lit("UTC"), F.regexp_extract(cleaned, _DATETIME_OFFSET_PATTERN, 2)
    )
    return F.coalesce(
        F.when(is_canonical, text.try_cast("timestamp")),
        normalized.try_cast("timestamp"),
    )


def valid_date(text: Column) -> Column:
    """Parse `text` as a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def partition_start(date: Column, hour: Column) -> Column:
    """Return a partition's UTC start time; null unless the date is valid and the hour is 0-23."""
    hours = F.when(hour.rlike(r"^([01]?\d|2[0-3])\z"), hour.try_cast("long"))
    epoch_days = F.unix_date(valid_date(date)).cast("long")
    return F.timestamp_micros(epoch_days * to_micros(DAY) + hours * to_micros(HOUR))
