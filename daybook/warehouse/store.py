"""Warehouse storage: a root directory with one table per spec."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from daybook.functions.times import day_of, month_of
from daybook.operators.cleaning import clean, standardize
from daybook.operators.sieve import split_candidate_duplicate_rows
from daybook.session import run_concurrently
from daybook.sources.logs import EVENT_FIELDS, EVENT_TABLES, to_event_table_rows
from daybook.specs import SHOP_TABLES, LoadMode, Specs
from daybook.storage import FileSystem, Stage
from daybook.warehouse.table import Table

# Lineage columns that identify the landed record each row came from. Null for seeded rows.
ORIGIN_FIELDS = [
    StructField("folder_day", StringType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("file_path", StringType()),
    StructField("record_no", LongType()),
]

_LOAD_REPORT_SCHEMA = (
    "file_path string, arrived_at timestamp_ntz, folder_day string, table_name string,"
    " outcome string, data_records bigint, misshapen_records bigint, mistyped_records bigint,"
    " first_bad_record_no bigint"
)


def with_null_origin(df: DataFrame) -> DataFrame:
    """Add null lineage columns so the rows rank as older than any landed record."""
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in ORIGIN_FIELDS})


class Warehouse:
    """A collection of tables, each created on first write and read as empty until then."""

    def __init__(self, spark: SparkSession, root: str, specs: Specs = SHOP_TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs
        self.files = FileSystem(spark, root)

    def table(self, name: str, first_rows: int = 0) -> Table:
        """Return a declared table, partitioned by `month` if it has a month field.

        An entity table is also partitioned by `day` if its initial row count, `first_rows`, is
        large enough. This choice is fixed at creation. Event tables are also partitioned by
        `folder_day`, so replacing one file's rows does not rewrite the whole month.
        """
        spec = self.specs[name]
        path = f"{self.root}/{name}"
        partition_exprs = (
            {"month": month_of(spec.month_field)} if spec.month_field else {}
        )
        if spec.mode is LoadMode.APPEND:
            partition_exprs["folder_day"] = F.col("folder_day")
        elif partition_exprs and self._has_days(
            path, if_new=first_rows >= spec.by_day_from
        ):
            partition_exprs["day"] = day_of(spec.month_field)
        return Table(
            self.spark,
            path,
            StructType([*spec.schema, *ORIGIN_FIELDS]),
            partition_exprs,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns."""
        return self.table(name).scan().to(self.specs[name].schema)

    def load_report(self) -> Table:
        """Return the audit table, with one row per processed delivery and its outcome."""
        partition_exprs = {"month": F.substring("folder_day", 1, 7)}
        return Table(
            self.spark, f"{self.root}/load_report", _LOAD_REPORT_SCHEMA, partition_exprs
        )

    def seed(self, source_tables: Mapping[str, DataFrame]) -> None:
        """Initialize tables from a cleaned database snapshot."""

        def seed_table(name: str) -> None:
            source_df = source_tables[name]
            candidate_duplicates, unique_df = split_candidate_duplicate_rows(source_df)
            cleaned_df = clean(candidate_duplicates, name).union(
                standardize(unique_df, name)
            )
            self.table(name, source_df.count()).replace(with_null_origin(cleaned_df))

        run_concurrently(self.spark, seed_table, source_tables)

    def seed_events(self, events: DataFrame) -> None:
        """Initialize the event tables from a log's activity events."""

        def seed_event_table(action: str) -> None:
            action_df = with_null_origin(to_event_table_rows(staged_df, action))
            self.table(EVENT_TABLES[action]).replace(action_df)

        with Stage.temporary(self.spark) as stage:
            staged_df = stage.keep(events.select(*EVENT_FIELDS, "action"), ["action"])
            run_concurrently(self.spark, seed_event_table, EVENT_TABLES)

    def _has_days(self, path: str, if_new: bool) -> bool:
        month_dirs = [
            name for name in self.files.names(path) if name.startswith("month=")
        ]
        if not month_dirs:
            return if_new
        return any(
            name.startswith("day=")
            for name in self.files.names(f"{path}/{month_dirs[0]}")
        )
