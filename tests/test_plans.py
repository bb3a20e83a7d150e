"""Tests for batch job bookmarks, reruns, failures and recovery."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from daybook.operators.changes import ExtractWindow
from daybook.plans.bookmark import Bookmark
from tests.builders import activity, at, log_entries, make_source_table
from tests.support import data_files

FIRST, SECOND, THIRD = (date(2024, 6, day) for day in (15, 16, 17))

ON_TIME_EVENTS = [
    activity(1, "2024-06-15 23:59:59", "u OPEN-PRODUCT first"),
    activity(2, "2024-06-16 00:00:00", "u OPEN-PRODUCT second"),
]
LATE_EVENT = activity(
    3, "2024-06-16 12:00", "u OPEN-PRODUCT late", received="2024-06-17 00:00"
)


class FakeDatabase:
    """Fake two-table source database. Set `is_broken` to fail reads of the empty products table."""

    def __init__(self, spark):
        self.is_broken = False
        users = [
            {
                "id": "old",
                "created_at": at("2024-01-01"),
                "updated_at": at("2024-06-17 09:00"),
            },
            *[{"id": "new", "created_at": at("2024-06-16 10:00:00.5")}] * 2,
        ]
        self.tables = {
            "users": make_source_table(spark, "users", users),
            "products": make_source_table(spark, "products", []),
        }

    def table_names(self) -> list[str]:
        return list(self.tables)

    def changes(self, table: str, window: ExtractWindow) -> DataFrame:
        if self.is_broken and table == "products":
            raise ConnectionError(table)
        return window.select(self.tables[table])


def test_bookmark_rejects_date_gaps(spark, tmp_path):
    bookmark = Bookmark(spark, f"{tmp_path}/bookmark")
    assert (bookmark.last_day, bookmark.next_day(FIRST)) == (None, FIRST)
    bookmark.advance(FIRST, FIRST)
    with pytest.raises(ValueError):
        bookmark.advance(THIRD, THIRD)
    bookmark.advance(SECOND, THIRD)
    assert (bookmark.first_day, bookmark.last_day) == (FIRST, THIRD)
