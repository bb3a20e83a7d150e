"""Helpers for building small test inputs. All data is synthetic."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.frames import local_frame
from daybook.sources.dataset import source_schema
from daybook.sources.deliveries import RECORD_SCHEMA
from daybook.sources.logs import ENTRY_SCHEMA, SHOP_LOG_FORMAT

at = datetime.fromisoformat


def make_source_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a source table. Omitted columns are null, and `id` defaults to the row index."""
    schema = source_schema(name)
    rows_with_ids = [{"id": str(index), **row} for index, row in enumerate(rows)]
    values = [[row.get(column) for column in schema.names] for row in rows_with_ids]
    return local_frame(spark, values, schema.toDDL())


def make_log_entry(
    entry_id: int, log_time: str | None, payload: str | None, received: datetime
) -> tuple:
    resource = {"type": SHOP_LOG_FORMAT.resource_type, "revision": "r1"}
    return entry_id, log_time, received, resource, None, payload


def activity(
    entry_id: int, local_time: str, message: str, received: str | None = None
) -> tuple:
    """Build a well-formed activity log entry. Both timestamp arguments are in local time."""
    logged, received = (
        at(t) - SHOP_LOG_FORMAT.zone for t in (local_time, received or local_time)
    )
    payload = f"{SHOP_LOG_FORMAT.start_marker} {message} {SHOP_LOG_FORMAT.end_marker}"
    return make_log_entry(entry_id, f"{logged.isoformat()}Z", payload, received)


def log_entries(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    return local_frame(spark, entries, ENTRY_SCHEMA)


def make_landed_records(
    spark: SparkSession, *deliveries: tuple[str, int, Sequence[str]]
) -> DataFrame:
    """Build landed records from one (path, arrival hour, data records) tuple per delivery."""
    records = [
        (path, datetime(2024, 9, 1, hour), record_no, text)
        for path, hour, lines in deliveries
        for record_no, text in enumerate(["header", *lines])
    ]
    return local_frame(spark, records, RECORD_SCHEMA)
