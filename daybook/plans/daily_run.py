"""End-to-end daily pipeline: extract, land, load and rebuild the fact tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import day_range
from daybook.operators.merge import get_latest_records
from daybook.plans.bookmark import Bookmark
from daybook.plans.database_extract import DatabaseExtract, TableSource
from daybook.plans.log_extract import LogExtract
from daybook.session import run_concurrently
from daybook.sources.landing import Landing
from daybook.sources.logs import SHOP_LOG_FORMAT, LogFormat
from daybook.warehouse.facts import refresh_facts
from daybook.warehouse.loading import UNSOUND, load_pending
from daybook.warehouse.store import Warehouse


class InvalidExtractError(ValueError):
    """An extracted file does not match its table's schema, usually due to source schema drift."""


def run_days(
    first: date,
    last: date,
    *,
    database: TableSource,
    log_entries: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    state_folder: str,
    log: LogFormat = SHOP_LOG_FORMAT,
) -> None:
    """Update the landing folder and the warehouse through the end of `last`.

    The initial run takes a snapshot on `first`; later runs resume from the bookmarks in
    `state_folder`. They also load any file for `first` through `last` that has since been
    republished, for example by a log repair. A failing stage raises without advancing its
    bookmark, so the call is safe to retry.
    """
    if last < first:
        raise ValueError(f"the last day {last} is before the first day {first}")
    spark = landing.spark
    log_bookmark = Bookmark(spark, f"{state_folder}/log_bookmark")
    run_bookmark = Bookmark(spark, f"{state_folder}/run_bookmark")
    extract = DatabaseExtract(database, landing, state_folder)

    def extract_database() -> None:
        extract.catch_up(first, last)

    def extract_log() -> None:
        start = log_bookmark.next_day(first)
        if start <= last:
            LogExtract(log_entries, landing, log).run(start, last)
            log_bookmark.advance(start, last)

    run_concurrently(spark, lambda job: job(), [extract_database, extract_log])

    start = run_bookmark.next_day(extract.bookmark.first_day)
    earliest = min(first, start)
    load_pending(warehouse, landing, [str(day) for day in day_range(earliest, last)])
    _require_valid_extracts(warehouse, earliest, last)
    refresh_facts(warehouse)
    if start <= last:
        run_bookmark.advance(start, last)


def _require_valid_extracts(warehouse: Warehouse, first: date, last: date) -> None:
    """Raise if the load skipped an invalid file, so the run cannot advance past missing data."""
    report = warehouse.load_report().read()
    in_range = report.filter(F.col("folder_day").between(str(first), str(last)))
    invalid = get_latest_records(in_range, ["file_path"], ["arrived_at"]).filter(
        F.col("outcome") == UNSOUND
    )
    if example := invalid.first():
        raise InvalidExtractError(
            f"{example.file_path} does not fit its table; see the load report"
        )
