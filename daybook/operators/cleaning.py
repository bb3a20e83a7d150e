"""Deduplication and standardization of extracted rows for the warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName
from daybook.functions.times import floor_second, parse_time

# Columns treated as timestamps in any table that has them.
TIME_COLUMNS = (
    "date_start",
    "date_end",
    "date_upload",
    "created_at",
    "updated_at",
    "deleted_at",
)


def deduplicate_by_id(
    df: DataFrame, *columns: ColumnOrName, id_as: str = "id"
) -> DataFrame:
    """Select the id and the given columns from a source table and drop duplicates.

    Rows that share an id are exact duplicates, so only these columns need shuffling and comparing.
    """
    return df.select("id", *columns).distinct().withColumnRenamed("id", id_as)


def rename_id_column(df: DataFrame, table: str) -> DataFrame:
    """Rename `id`, if present, to `<table>_id`."""
    return df.withColumnRenamed("id", f"{table}_id")


def truncate_to_seconds(
    df: DataFrame, time_columns: Collection[str] = TIME_COLUMNS
) -> DataFrame:
    """Truncate timestamp columns to whole seconds, parsing string columns first."""
    timestamps = {
        name: (
            parse_time(name) if dtype == "string" else F.col(name).cast("timestamp_ntz")
        )
        for name, dtype in df.dtypes
        if name in time_columns
    }
    return df.withColumns(
        {name: floor_second(timestamp) for name, timestamp in timestamps.items()}
    )


def standardize(
    df: DataFrame, table: str, time_columns: Collection[str] = TIME_COLUMNS
) -> DataFrame:
    """Rename the id column and truncate timestamps in already deduplicated data."""
    return truncate_to_seconds(rename_id_column(df, table), time_columns)


def clean(
    df: DataFrame, table: str, time_columns: Collection[str] = TIME_COLUMNS
) -> DataFrame:
    """Drop exact duplicates, rename `id` to `<table>_id` and truncate timestamps to seconds.

    Deduplication runs first, so two rows that differ by a fraction of a second are both kept.
    """
    return standardize(df.distinct(), table, time_columns)
