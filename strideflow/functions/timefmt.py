"""Event-time parsing and UTC calendar helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text form of a risk event's riskDate: yyyy-MM-ddTHH:mm:ss.SSSZ.
ISO_MILLIS_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

_MICROS_PER_DAY = 86_400_000_000


def iso_millis_instant(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss.SSSZ as a UTC instant; null for any other form."""
    return F.when(text.rlike(ISO_MILLIS_PATTERN),
                  F.try_to_timestamp(text, F.lit(ISO_MILLIS_FORMAT)))


def lenient_instant(text: Column) -> Column:
    """As :func:`iso_millis_instant`, and also yyyy-MM-dd HH:mm:ss.SSS in UTC and 13 digits of epoch milliseconds."""
    spaced = F.when(text.rlike(r"\A\S+ \S+\z"), F.concat(F.translate(text, " ", "T"), F.lit("Z")))
    millis = F.when(text.rlike(r"\A[0-9]{13}\z"), F.timestamp_millis(text.try_cast("long")))
    return F.coalesce(iso_millis_instant(text), iso_millis_instant(spaced), millis)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_week(ts: Column) -> Column:
    """The Monday of an instant's UTC calendar week."""
    return F.trunc(utc_date(ts), "week")


def utc_year(ts: Column) -> Column:
    """The UTC calendar year of an instant."""
    return F.year(utc_date(ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0


def day_bucket(ts: Column) -> Column:
    """Calendar day number of a timestamp; a coarse split key that never decreases with time."""
    return F.unix_date(F.to_date(ts))


def hour_bucket(ts: Column) -> Column:
    """Hour number of a timestamp (day * 24 + hour): a split key that never decreases with time.

    Used to spread one key's ordered scan over many tasks: even a key with a
    third of all rows holds only an hour's worth in one task.
    """
    return day_bucket(ts) * 24 + F.hour(ts)
