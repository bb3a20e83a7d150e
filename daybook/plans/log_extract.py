"""Log extract: land each local day's activity events as three CSV tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import before, day_range
from daybook.operators.frames import stack_tables
from daybook.session import run_concurrently
from daybook.sources.landing import Landing
from daybook.sources.logs import (
    EVENT_FIELDS,
    EVENT_TABLES,
    SHOP_LOG_FORMAT,
    LogFormat,
    activity_events,
    to_event_table_rows,
    filter_by_local_days,
)
from daybook.specs import SHOP_TABLES
from daybook.storage import Stage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The days a backfill published and the number of entries with unparseable timestamps."""

    days: list[date]
    unreadable_entries: int


@dataclass(frozen=True)
class LogExtract:
    """Publishes log events by day. Publishing a day overwrites only that day's files."""

    entries: DataFrame
    landing: Landing
    log: LogFormat = SHOP_LOG_FORMAT
    parsed: DataFrame | None = None

    def parsed_once(self, stage: Stage) -> Self:
        """Return a copy with all events materialized, so multiple jobs parse the log only once."""
        return replace(self, parsed=stage.keep(self._events(), ["action"]))

    def days_with_events(self) -> list[date]:
        return _collect_event_days(self._events())

    def run(self, first: date, last: date) -> None:
        """Publish the local days `first` through `last`."""
        self.publish(day_range(first, last))

    def backfill(self) -> BackfillResult:
        """Publish every local day on which the log has an entry."""
        daily_counts = dict(
            self.entries.groupBy(self.log.local_day()).count().collect()
        )
        unreadable = daily_counts.pop(None, 0)
        if unreadable:
            logger.warning(
                "%d log entries have an unreadable time and give no event", unreadable
            )
        days = sorted(daily_counts)
        self.publish(days)
        return BackfillResult(days, unreadable)

    def repair(self, received_since: datetime = datetime.min) -> list[date]:
        """Fully republish and return the days whose midnight run missed late-arriving events.

        Use `received_since` (UTC) to ignore late events already handled by an earlier repair.
        """
        recent_events = self._events().filter(~before("received_at", received_since))
        days = _collect_event_days(recent_events.filter(self._is_late()))
        self.publish(days)
        return days

    def lateness(self) -> DataFrame:
        """Count events received before and after the end of their day, per local day and action."""
        return (
            self._events()
            .groupBy("local_day", "action")
            .agg(
                F.count_if(~self._is_late()).alias("on_time_events"),
                F.count_if(self._is_late()).alias("late_events"),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def publish(self, days: Sequence[date], on_time_only: bool = False) -> None:
        """Publish `days`, parsing the log once and optionally excluding late-arriving events."""
        if not days:
            return
        events = self._events(days)
        if on_time_only:
            events = events.filter(~self._is_late())

        def publish_table(action: str) -> None:
            df = to_event_table_rows(events, action, "local_day")
            self.landing.publish(EVENT_TABLES[action], df, "local_day", days)

        with Stage.temporary(self.landing.spark) as stage:
            if self.parsed is None:
                events = stage.keep(
                    events.select("local_day", *EVENT_FIELDS, "action"), ["action"]
                )
            run_concurrently(self.landing.spark, publish_table, EVENT_TABLES)

    def published(self, days: Sequence[date]) -> DataFrame:
        """Read the published events for `days`, with `table_name`, `landing_day` and `action`."""

        def read_table(action: str) -> tuple[str, DataFrame]:
            table = EVENT_TABLES[action]
            df = self.landing.read(table, SHOP_TABLES[table].schema, days)
            events = df.toDF(*EVENT_FIELDS, "landing_day")
            return table, events.withColumn("action", F.lit(action))

        return stack_tables(
            dict(run_concurrently(self.landing.spark, read_table, EVENT_TABLES))
        )

    def _events(self, days: Sequence[date] = ()) -> DataFrame:
        """Return all events if already parsed; otherwise parse only `days` (all by default)."""
        if self.parsed is not None:
            return self.parsed
        entries = (
            filter_by_local_days(self.entries, days, self.log) if days else self.entries
        )
        return activity_events(entries, self.log)

    def _is_late(self) -> Column:
        return F.col("received_at") >= self.log.utc_day_end(F.col("local_day"))


def _collect_event_days(events: DataFrame) -> list[date]:
    return sorted(day for (day,) in events.select("local_day").distinct().collect())
