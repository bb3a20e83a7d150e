"""Compact the small files left in event tables by daily appends, with a verification report."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.operators.frames import local_frame, stack_tables
from daybook.operators.joins import lookup
from daybook.session import run_concurrently
from daybook.sources.logs import EVENT_FIELDS
from daybook.specs import SHOP_TABLES
from daybook.warehouse.table import TARGET_FILE_BYTES, Table

_MONTH_KEYS = ["table_name", "event_month"]
_FILE_COUNT_SCHEMA = (
    "table_name string, event_month string, files_before bigint, files_after bigint"
)


def compact_events(
    tables: Mapping[str, Table], target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact event tables partitioned by `month` and return statistics per table and month."""
    spark = next(iter(tables.values())).spark

    def compact_table(name: str) -> list[tuple]:
        files_before = _count_files_by_month(tables[name])
        tables[name].compact(target_file_bytes)
        files_after = _count_files_by_month(tables[name])
        return [
            (name, month, files_before[month], files_after[month])
            for month in files_before
        ]

    def read_events(name: str) -> DataFrame:
        columns = alias_columns(
            event_month="month", **dict(zip(EVENT_FIELDS, SHOP_TABLES[name].columns))
        )
        return tables[name].scan().select(*columns)

    file_counts = [
        row for rows in run_concurrently(spark, compact_table, tables) for row in rows
    ]
    monthly_stats_df = (
        stack_tables({name: read_events(name) for name in tables})
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(F.struct(*EVENT_FIELDS)).alias("different_rows"),
            *alias_columns(
                first_time=F.min("event_time"), last_time=F.max("event_time")
            ),
        )
    )
    return lookup(
        monthly_stats_df,
        local_frame(spark, file_counts, _FILE_COUNT_SCHEMA),
        _MONTH_KEYS,
    )


def _count_files_by_month(table: Table) -> Counter:
    file_counts = Counter()
    for partition, sizes in table.data_files().items():
        file_counts[partition.partition("/")[0].removeprefix("month=")] += len(sizes)
    return file_counts
