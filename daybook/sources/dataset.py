"""Read database tables, application logs and landed records from a folder of Parquet exports."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from daybook.operators.changes import ExtractWindow
from daybook.sources.deliveries import RECORD_SCHEMA
from daybook.sources.logs import ENTRY_SCHEMA, activity_events, extract_action_events
from daybook.specs import SHOP_TABLES
from daybook.storage import FileSystem

# Default dates for the built-in queries: the first extract run and the database snapshots.
FIRST_RUN_DAY = date(2024, 6, 15)
LAST_EXPORTED_DAY = date(2024, 8, 25)
LATER_COPY_DAY = date(2024, 9, 3)

_TABLE_FILE_PATTERN = re.compile(r"db_(\w+)\.parquet")


def source_schema(table: str) -> StructType:
    """Return a shop table's schema in the source database, where the primary key is named `id`."""
    key_field, *other_fields = SHOP_TABLES[table].file_schema
    return StructType([StructField("id", key_field.dataType), *other_fields])


class Dataset:
    """`db_<table>.parquet`, `app_logs.parquet` and `landed_records.parquet` under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table_names(self) -> list[str]:
        files = FileSystem(self.spark, self.folder).names(self.folder)
        return [
            match[1] for file in files if (match := _TABLE_FILE_PATTERN.fullmatch(file))
        ]

    def table(self, name: str) -> DataFrame:
        """Read a database table. Known tables use an explicit schema to avoid an inference job."""
        reader = self.spark.read
        if name in SHOP_TABLES:
            reader = reader.schema(source_schema(name))
        return reader.parquet(self._path(name))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named database tables, or all tables if no names are given."""
        return {name: self.table(name) for name in names or self.table_names()}

    def changes(self, table: str, window: ExtractWindow) -> DataFrame:
        """Read the rows in an extract window, using the table's current schema."""
        return window.select(self.spark.read.parquet(self._path(table)))

    def log_entries(self) -> DataFrame:
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(
            f"{self.folder}/app_logs.parquet"
        )

    def events(self, action: str | None = None) -> DataFrame:
        """Return the log's activity events, optionally filtered to one action."""
        entries = self.log_entries()
        return (
            extract_action_events(entries, action)
            if action
            else activity_events(entries)
        )

    def landed_records(self, name: str = "landed_records") -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def later_tables(self) -> dict[str, DataFrame]:
        """Read a later snapshot of each database table by splitting `later_rows` on `table_name`."""
        later_df = self.spark.read.parquet(f"{self.folder}/later_rows.parquet")
        tables = {
            name: later_df.filter(later_df.table_name == name)
            for name in self.table_names()
        }
        return {
            name: df.select(source_schema(name).names) for name, df in tables.items()
        }

    def past_prices(self) -> DataFrame:
        """Read the price history: `product_id`, `price` and the `set_at` timestamp."""
        schema = "product_id string, set_at timestamp_ntz, price double"
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/past_prices.parquet"
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/db_{table}.parquet"
