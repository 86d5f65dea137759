"""Calendar fields of epoch-second event times, in UTC.

Hours and dates are computed with integer arithmetic on the epoch value and
Spark's date functions, which do not depend on the session time zone, so a job
gives the same answer whatever zone the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_timestamp(c: Column | str) -> Column:
    """The instant ``c`` seconds after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(_col(c))


def epoch_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    days = F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_hour(c: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return F.pmod(F.floor(_col(c) / F.lit(SECONDS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """ISO day of week of epoch seconds in UTC, '1' (Monday) to '7' (Sunday)."""
    return (F.weekday(epoch_date(c)) + 1).cast("string")


def period_label(c: Column | str, pattern: str = "yyyy-MM") -> Column:
    """UTC date-time label of epoch seconds in a datetime pattern.

    The default gives year and month such as '2026-03'.  Any other pattern is
    applied to the UTC wall-clock time, so 'yyyy-mm' gives year and *minute*.
    """
    if pattern == "yyyy-MM":
        return F.date_format(epoch_date(c), pattern)
    utc_wall_clock = F.to_utc_timestamp(epoch_timestamp(c), F.current_timezone())
    return F.date_format(utc_wall_clock, pattern)


def calendar_parts(df: DataFrame, epoch_col: str) -> DataFrame:
    """Adds ``event_ts``, ``year``, ``month``, ``hour``, ``event_date``,
    ``iso_weekday`` and ``year_month`` of an epoch-seconds column."""
    date = epoch_date(epoch_col)
    return df.withColumns(
        {
            "event_ts": epoch_timestamp(epoch_col),
            "year": F.year(date),
            "month": F.month(date),
            "hour": epoch_hour(epoch_col),
            "event_date": date,
            "iso_weekday": iso_weekday(epoch_col),
            "year_month": period_label(epoch_col),
        }
    )
