"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date``, ``hour`` and friends follow ``spark.sql.session.timeZone``.
These work from the epoch second instead, so a job gives the same calendar
days on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import col_of

_SECONDS_PER_DAY = 86400


def _epoch_seconds(c: str | Column) -> Column:
    return F.unix_seconds(col_of(c))


def utc_day_number(c: str | Column) -> Column:
    """Days since 1970-01-01 in UTC."""
    return F.floor(_epoch_seconds(c) / F.lit(float(_SECONDS_PER_DAY)))


def utc_date(c: str | Column) -> Column:
    """UTC calendar day as a DATE."""
    return F.date_from_unix_date(utc_day_number(c).cast("int"))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC calendar month as a DATE."""
    return F.trunc(utc_date(c), "month")


def utc_year(c: str | Column) -> Column:
    return F.year(utc_date(c))


def utc_hour(c: str | Column) -> Column:
    """UTC hour of the day, 0 to 23."""
    return F.floor(F.pmod(_epoch_seconds(c), F.lit(_SECONDS_PER_DAY)) / F.lit(3600.0)).cast("int")


def utc_weekday(c: str | Column) -> Column:
    """ISO day of the week in UTC: 1 for Monday to 7 for Sunday."""
    # 1970-01-01 was a Thursday (ISO day 4).
    return (F.pmod(utc_day_number(c) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
