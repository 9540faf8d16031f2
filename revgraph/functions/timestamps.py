"""Parsing landed ISO-8601 times and deriving UTC calendar values from instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as landed: 'Z' or a numeric offset, optional fraction.
ISO_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XX",
)


def parse_iso_instant(col: Column) -> Column:
    """Read an ISO-8601 instant honouring its offset; NULL when unusable.

    NULL for a null, empty or blank value, an impossible date (month 13,
    February 30) and year 0, which is not a calendar year.
    """
    parsed = F.coalesce(*[F.try_to_timestamp(col, F.lit(p)) for p in ISO_PATTERNS])
    return F.when(F.substring(col, 1, 4) != "0000", parsed)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")
