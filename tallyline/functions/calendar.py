"""Business-calendar expressions.

Instants are ``timestamp_ntz`` values in UTC, so the session time zone never affects a result.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(moment: datetime | None = None) -> Column:
    """Return ``moment`` (default: now) as a UTC literal. A naive datetime is treated as UTC."""
    moment = moment or datetime.now(timezone.utc)
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a ``timestamp``, which Spark displays in the session time zone, to a UTC instant."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert a UTC instant to the local time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), instant)


def local_date(instant: Column, time_zone: str) -> Column:
    """Return the date in ``time_zone`` at a UTC instant."""
    return to_local_time(instant, time_zone).cast("date")


def local_iso_weekday(instant: Column, time_zone: str) -> Column:
    """Return the weekday in ``time_zone`` at a UTC instant, from 1 for Monday to 7 for Sunday."""
    return F.weekday(local_date(instant, time_zone)) + 1


def next_scheduled_run(
    instant: Column, weekdays: Collection[int], at: time, time_zone: str
) -> Column:
    """Return the first scheduled run at or after ``instant``, in UTC.

    Runs are scheduled for the local time ``at`` on the given ISO ``weekdays`` in ``time_zone``.
    """

    def get_run_time(day: Column) -> Column:
        local_time = F.concat(day.cast("string"), F.lit(f" {at.isoformat()}")).cast(
            "timestamp_ntz"
        )
        return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_time)

    today = local_date(instant, time_zone)
    earliest_date = F.when(instant <= get_run_time(today), today).otherwise(
        F.date_add(today, 1)
    )
    days_until_run = [
        min((weekday - start) % 7 for weekday in weekdays) for start in range(1, 8)
    ]
    return get_run_time(
        F.date_add(
            earliest_date, F.get(F.lit(days_until_run), F.weekday(earliest_date))
        )
    )
