"""Business-day schedule that determines when the backlog of accepted files is released for loading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import calendar

# Default time zone for determining business days.
TIME_ZONE = "America/Sao_Paulo"


@dataclass(frozen=True)
class ReleaseSchedule:
    """Schedule that allows loads on the given ISO ``weekdays`` (Monday = 1) in time zone ``zone``.

    Each release policy takes accepted files and returns the released ones with a ``loaded_at`` column.
    """

    weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)
    zone: str = TIME_ZONE

    def __post_init__(self) -> None:
        if not self.weekdays or not set(self.weekdays) <= set(range(1, 8)):
            raise ValueError(
                f"Load weekdays must be some of 1 to 7, not {self.weekdays}."
            )

    def is_open(self, timestamp: Column) -> Column:
        """Return whether a UTC timestamp falls on a load day."""
        return calendar.local_iso_weekday(timestamp, self.zone).isin(*self.weekdays)

    def release_on_arrival(self, files_df: DataFrame) -> DataFrame:
        """Release each file that arrives on a load day, along with all earlier pending files."""
        arrived_at = F.col("arrived_at")
        dated_df = files_df.withColumns(
            {
                "_day": calendar.local_date(arrived_at, self.zone),
                "_release": F.when(self.is_open(arrived_at), arrived_at),
            }
        )
        # Aggregating to one row per calendar day keeps the unpartitioned window and the broadcast small.
        daily_df = dated_df.groupBy("_day").agg(F.min("_release").alias("_first"))
        next_release_df = daily_df.select(
            "_day", F.min("_first").over(Window.orderBy(F.desc("_day"))).alias("_next")
        )
        return (
            dated_df.join(F.broadcast(next_release_df), "_day")
            .select(
                *files_df.columns, F.coalesce("_release", "_next").alias("loaded_at")
            )
            .filter("loaded_at IS NOT NULL")
        )

    def release_at(
        self, files_df: DataFrame, clock: datetime | None = None
    ) -> DataFrame:
        """Release all files received by ``clock`` (default: now), provided that time falls on a load day."""
        now = calendar.utc_instant(clock)
        return files_df.filter(
            self.is_open(now) & (F.col("arrived_at") <= now)
        ).withColumn("loaded_at", now)

    def release_on_schedule(
        self, files_df: DataFrame, at: time, until: datetime | None = None
    ) -> DataFrame:
        """Release each file at the next flush (local time ``at`` on a load day), optionally up to ``until``."""
        next_flush = calendar.next_scheduled_run(
            F.col("arrived_at"), self.weekdays, at, self.zone
        )
        released_df = files_df.withColumn("loaded_at", next_flush)
        return (
            released_df
            if until is None
            else released_df.filter(F.col("loaded_at") <= calendar.utc_instant(until))
        )

    def ledger(
        self,
        classified_df: DataFrame,
        loaded_df: DataFrame | None = None,
        join_keys: Sequence[str] = ("file_id",),
    ) -> DataFrame:
        """Add each file's ``iso_weekday``, ``loaded_at`` and ``file_status``.

        An accepted file is ``archived`` if it matches ``loaded_df`` on ``join_keys``, and ``pending`` otherwise.
        ``loaded_df`` defaults to the files released by :meth:`release_on_arrival`.
        """
        if loaded_df is None:
            loaded_df = self.release_on_arrival(
                classified_df.filter("intake = 'accepted'")
            )
        status = (
            F.when(F.col("intake") != "accepted", F.col("intake"))
            .when(F.isnull("loaded_at"), "pending")
            .otherwise("archived")
        )
        return classified_df.join(
            loaded_df.select(*join_keys, "loaded_at"), list(join_keys), "left"
        ).withColumns(
            {
                "iso_weekday": calendar.local_iso_weekday(
                    F.col("arrived_at"), self.zone
                ),
                "file_status": status,
            }
        )
