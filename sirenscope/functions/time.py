"""UTC calendar buckets computed from epoch arithmetic.

All buckets are derived from the instant itself, so they are the same
whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC; the fraction of a second is dropped."""
    return F.unix_seconds(_col(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole epoch seconds, each side truncated first."""
    return epoch_seconds(end) - epoch_seconds(start)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    day = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_HOUR)), F.lit(24)).cast("int")


def hour_index(ts: str | Column) -> Column:
    """Hours since the epoch: one value per UTC (date, hour) pair, a compact join key."""
    return F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_HOUR))


def hour_start(ts: str | Column) -> Column:
    """Timestamp of the start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(hour_index(ts) * F.lit(SECONDS_PER_HOUR))


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the aligned ``seconds``-long UTC window holding ``ts``."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def utc_weekday(ts: str | Column) -> Column:
    """UTC day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(utc_date(ts)) + F.lit(1)).cast("int")


def with_date_hour(df: DataFrame, ts: str = "time_utc") -> DataFrame:
    """Append ``date`` and ``hour``, the UTC calendar date and hour of ``ts``."""
    return df.withColumns({"date": utc_date(ts), "hour": utc_hour(ts)})


def midnight_epoch(date: str | Column) -> Column:
    """Epoch seconds at 00:00 UTC of a date."""
    return F.unix_date(_col(date)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def date_label(value: str | Column, epoch: bool = False) -> Column:
    """A date, or with ``epoch`` the UTC date of epoch seconds, written ``yyyy-MM-dd``."""
    v = _col(value)
    if epoch:
        v = F.date_from_unix_date(F.floor(v / F.lit(SECONDS_PER_DAY)).cast("int"))
    return F.date_format(v, "yyyy-MM-dd")


def shift_days(date: str | Column, n: int) -> Column:
    """The date ``n`` calendar days later (earlier when negative)."""
    return F.date_add(_col(date), n)


def day_literal(text: str) -> Column:
    """An ISO ``yyyy-MM-dd`` string as a DATE literal."""
    return F.to_date(F.lit(text))
