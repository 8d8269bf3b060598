"""Time keys. All expressions assume the session time zone is UTC (see ``session.use_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlake.config import CLOSE_LAG_DAYS, LOCAL_TIME_ZONE, PROGRESS_LAG_HOURS


def local_date(instant: Column, time_zone: str = LOCAL_TIME_ZONE) -> Column:
    """Calendar date of a UTC instant in ``time_zone``."""
    return F.to_date(F.from_utc_timestamp(instant, time_zone))


def month_key(date: Column) -> Column:
    """yyyyMM text of a date."""
    return F.date_format(date, "yyyyMM")


def progress_month(as_of: Column, time_zone: str = LOCAL_TIME_ZONE, lag_hours: int = PROGRESS_LAG_HOURS) -> Column:
    """Month the daily refresh works on: local time of ``as_of`` minus the lag, as yyyyMM."""
    return F.date_format(F.from_utc_timestamp(as_of, time_zone) - F.expr(f"INTERVAL {int(lag_hours)} HOURS"), "yyyyMM")


def close_month(as_of: Column, lag_days: int = CLOSE_LAG_DAYS) -> Column:
    """Month the month close works on: UTC ``as_of`` minus the lag, as yyyyMM."""
    return F.date_format(as_of - F.expr(f"INTERVAL {int(lag_days)} DAYS"), "yyyyMM")


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """An ISO-8601 instant (``2026-03-01T05:00:00Z``) as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def instant_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    moment = parse_instant(value).astimezone(dt.timezone.utc)
    micros = int((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def progress_month_of(value: str | dt.datetime, time_zone: str = LOCAL_TIME_ZONE,
                      lag_hours: int = PROGRESS_LAG_HOURS) -> str:
    """Driver-side twin of ``progress_month`` for a single job parameter."""
    from zoneinfo import ZoneInfo

    local = parse_instant(value).astimezone(ZoneInfo(time_zone)) - dt.timedelta(hours=lag_hours)
    return local.strftime("%Y%m")


def close_month_of(value: str | dt.datetime, lag_days: int = CLOSE_LAG_DAYS) -> str:
    """Driver-side twin of ``close_month`` for a single job parameter."""
    return (parse_instant(value).astimezone(dt.timezone.utc) - dt.timedelta(days=lag_days)).strftime("%Y%m")


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of a yyyyMM month and first day of the next one (for range filters that prune)."""
    year, mon = int(month[:4]), int(month[4:6])
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return first, nxt


def in_month(date: Column, month: str) -> Column:
    """``date`` falls in the yyyyMM month; written as a range so Parquet can skip row groups."""
    first, nxt = month_bounds(month)
    return (date >= F.lit(first)) & (date < F.lit(nxt))
