"""Progress tracking for daily jobs."""

from datetime import date

from pyspark.sql import SparkSession

from daybook.functions.times import ONE_DAY
from daybook.storage import FileSystem


class Bookmark:
    """Tracks the contiguous range of days that a job has completed.

    Each advance creates an empty marker file named `<first day>_<last day>`. Creation is atomic
    and markers are never rewritten, so the bookmark stays valid if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = FileSystem(spark, folder)

    @property
    def first_day(self) -> date | None:
        return min(self._bounds(), default=None)

    @property
    def last_day(self) -> date | None:
        return max(self._bounds(), default=None)

    def next_day(self, default: date) -> date:
        """Return the next day to process, or `default` if the bookmark is unset."""
        last = self.last_day
        return last + ONE_DAY if last else default

    def advance(self, first: date, last: date) -> None:
        """Mark `first` through `last` as complete. The range must directly follow the bookmark."""
        if first != self.next_day(first) or last < first:
            raise ValueError(
                f"cannot advance from {self.last_day} over {first} to {last}"
            )
        self._files.create(f"{self._folder}/{first}_{last}")

    def _bounds(self) -> list[date]:
        markers = self._files.names(self._folder)
        return [
            date.fromisoformat(day) for marker in markers for day in marker.split("_")
        ]
