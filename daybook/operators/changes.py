"""Row filters for snapshot and incremental extracts of source tables.

Only `created_at` and `updated_at` are checked, so a soft delete alone is not captured. Predicates
compare plain columns with literals, so they can be pushed down to the database.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import any_of
from daybook.functions.times import (
    ONE_DAY,
    before,
    day_of,
    day_range,
    in_date_range,
    timestamp_literal,
)

CHANGE_TIME_COLUMNS = ("created_at", "updated_at")


def snapshot_at(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows created or updated at or before `cutoff`."""
    return df.filter(
        any_of(
            F.col(time_column) <= timestamp_literal(cutoff)
            for time_column in CHANGE_TIME_COLUMNS
        )
    )


@dataclass(frozen=True)
class ExtractWindow:
    """An inclusive date range. With `snapshot`, the first day also includes all earlier rows."""

    first: date
    last: date
    snapshot: bool = False

    @property
    def days(self) -> list[date]:
        return day_range(self.first, self.last)

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows created or updated within the window."""
        return df.filter(
            any_of(self._covers(time_column) for time_column in CHANGE_TIME_COLUMNS)
        )

    def assign(self, df: DataFrame, day_column: str) -> DataFrame:
        """Emit each row once per distinct creation or update day within the window."""
        days = [
            F.when(
                self._covers(time_column),
                F.greatest(day_of(time_column), F.lit(self.first)),
            )
            for time_column in CHANGE_TIME_COLUMNS
        ]
        assigned = df.withColumn(
            day_column, F.explode(F.array_distinct(F.array(*days)))
        )
        return assigned.filter(F.col(day_column).isNotNull())

    def _covers(self, time_column: str) -> Column:
        if self.snapshot:
            return before(time_column, self.last + ONE_DAY)
        return in_date_range(time_column, self.first, self.last)
