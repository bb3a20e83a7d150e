"""Incremental database extract: read, profile, clean and land each day's changed rows."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from daybook.functions.times import month_of
from daybook.operators.changes import ExtractWindow
from daybook.operators.cleaning import standardize
from daybook.operators.frames import local_frame
from daybook.operators.profiling import COPY_COUNT, count_copies, profile
from daybook.operators.sieve import split_candidate_duplicate_rows
from daybook.plans.bookmark import Bookmark
from daybook.session import run_concurrently
from daybook.sources.landing import Landing
from daybook.storage import HIGH_COMPRESSION_CODEC, Stage
from daybook.warehouse.table import Table

logger = logging.getLogger(__name__)

_PROFILE_SCHEMA = (
    "table_name string, run_day date, column_name string, row_count bigint,"
    " duplicate_rows bigint, null_count bigint"
)


class TableSource(Protocol):
    """A source of tables to extract, such as a `Database` or a `Dataset`."""

    def table_names(self) -> list[str]: ...

    def changes(self, table: str, window: ExtractWindow) -> DataFrame: ...


class DatabaseExtract:
    """Publishes the given source `tables` (all by default) as `<day>/<table>.csv`.

    The initial extract is a full snapshot, including that day's changes. Each later day contains
    the rows created or updated on that day.

    Attributes:
        bookmark: The published days. Advances only after every table is written.
        profile: Row, duplicate and null counts before cleaning, per day, table and column.
    """

    def __init__(
        self,
        source: TableSource,
        landing: Landing,
        state_folder: str,
        tables: Sequence[str] = (),
    ):
        self.spark = landing.spark
        self.source = source
        self.landing = landing
        self.tables = tables
        self.bookmark = Bookmark(self.spark, f"{state_folder}/database_bookmark")
        self.profile = Table(
            self.spark,
            f"{state_folder}/extract_profile",
            _PROFILE_SCHEMA,
            {"month": month_of("run_day")},
        )

    def catch_up(self, first: date, last: date) -> None:
        """Publish all days after the bookmark through `last`, starting at `first` if it is unset.

        Each table is read once, regardless of how many days are pending.
        """
        start = self.bookmark.next_day(first)
        if start <= last:
            self._publish(
                ExtractWindow(start, last, snapshot=self.bookmark.last_day is None)
            )
            self.bookmark.advance(start, last)

    def run_day(self, day: date) -> None:
        """Publish `day` and any missed days before it, or republish it if already complete."""
        if day >= self.bookmark.next_day(day):
            self.catch_up(day, day)
        else:
            self._publish(
                ExtractWindow(day, day, snapshot=day <= self.bookmark.first_day)
            )

    def published(self, first: date, last: date) -> dict[str, DataFrame]:
        """Read each table's published rows for `first` through `last`, with their `landing_day`."""
        window = ExtractWindow(first, last)

        def read_table(table: str) -> tuple[str, DataFrame]:
            schema = standardize(self.source.changes(table, window), table).schema
            return table, self.landing.read(table, schema, window.days)

        return dict(run_concurrently(self.spark, read_table, self._table_names()))

    def _table_names(self) -> list[str]:
        if names := self.tables or self.source.table_names():
            return list(names)
        raise LookupError("the source has no tables")

    def _publish(self, window: ExtractWindow) -> None:
        profiles = run_concurrently(
            self.spark,
            lambda table: self._publish_table(table, window),
            self._table_names(),
        )
        partitions = {f"month={day:%Y-%m}" for day in window.days}
        retained = self.profile.read(partitions).filter(
            ~F.col("run_day").between(window.first, window.last)
        )
        updates = local_frame(
            self.spark, chain.from_iterable(profiles), _PROFILE_SCHEMA
        )
        self.profile.replace(retained.union(updates), partitions)

    def _publish_table(self, table: str, window: ExtractWindow) -> list[tuple]:
        """Publish a table's files and return its profile, reading the source only once."""
        changes = self.source.changes(table, window)
        with Stage.temporary(self.spark, HIGH_COMPRESSION_CODEC) as stage:
            candidates, unique_rows = split_candidate_duplicate_rows(
                stage.keep(changes)
            )
            counted = count_copies(candidates).union(
                unique_rows.withColumn(COPY_COUNT, F.lit(1))
            )
            extracted = window.assign(counted, "run_day")
            cleaned = standardize(extracted.drop(COPY_COUNT), table)
            publish = partial(
                self.landing.publish, table, cleaned, "run_day", window.days
            )
            jobs = [profile(extracted, by=["run_day"]).collect, publish]
            profile_rows, _ = run_concurrently(self.spark, lambda job: job(), jobs)
        _log_profile(table, profile_rows)
        return [(table, *row) for row in profile_rows]


def _log_profile(table: str, profile_rows: Sequence[Row]) -> None:
    daily_counts = {row.run_day: row for row in profile_rows}.values()
    logger.info(
        "extracted %s: %d rows, %d duplicates, %d nulls",
        table,
        sum(row.row_count for row in daily_counts),
        sum(row.duplicate_rows for row in daily_counts),
        sum(row.null_count for row in profile_rows),
    )
