"""Trade-time parsing and calendar features, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: T or one space between, seconds with up to nine
# fraction digits, then Z, a +HH:MM / -HH:MM offset, or nothing (UTC).
TRADE_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_trade_time(text: Column) -> Column:
    """Timestamp from trade-time text, NULL when it is not a valid time.

    Text without an offset is read as UTC whatever the session time zone;
    fractions beyond microseconds are cut; impossible dates give NULL.
    """
    in_utc = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TRADE_TIME_PATTERN), F.try_to_timestamp(in_utc))


def _micros_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.floor(_micros_of_day(ts) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_day_of_week(ts: Column) -> Column:
    """Day of week in UTC: 1 Sunday, 2 Monday, ... 7 Saturday."""
    micros = F.unix_micros(ts)
    days = ((micros - _micros_of_day(ts)) / F.lit(_MICROS_PER_DAY)).cast("long")
    # 1970-01-01 was a Thursday (5).
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")
