"""Streaming jobs for log entries. Each entry counts exactly once, even if duplicated or late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from daybook.functions.columns import alias_columns
from daybook.functions.times import day_of, floor_hour, month_of
from daybook.operators.frames import stack_tables
from daybook.operators.joins import semi_join, anti_join
from daybook.session import run_concurrently
from daybook.sources.logs import (
    EVENT_FIELDS,
    EVENT_TABLES,
    SHOP_LOG_FORMAT,
    LogFormat,
    activity_events,
    to_event_table_rows,
)
from daybook.specs import SHOP_TABLES
from daybook.storage import Stage
from daybook.warehouse.table import Table

_EVENT_SCHEMA = "entry_id string, action string, event_time timestamp_ntz, user_id string, argument string"
_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, action string, event_count bigint, user_count bigint"
)


class EventTables:
    """Appends each activity event to the event table for its action.

    Also stores `entry_id` for deduplication, and `utc_time` because local times repeat when
    daylight saving time ends.
    """

    def __init__(
        self, spark: SparkSession, root: str, log: LogFormat = SHOP_LOG_FORMAT
    ):
        self.spark = spark
        self.log = log
        partitioning = {"month": month_of("timestamp"), "day": day_of("timestamp")}
        self.tables = {}
        for name in EVENT_TABLES.values():
            schema = SHOP_TABLES[name].schema.add("entry_id", StringType())
            schema.add("utc_time", TimestampNTZType())
            self.tables[name] = Table(spark, f"{root}/{name}", schema, partitioning)

    def __call__(self, entries: DataFrame) -> None:
        def append_events(action: str) -> None:
            action_df = to_event_table_rows(events_df, action, "entry_id", "utc_time")
            self.tables[EVENT_TABLES[action]].append_unseen(action_df, "entry_id")

        with Stage.temporary(self.spark) as stage:
            events_df = stage.keep(
                extract_distinct_events(entries, self.log), ["action"]
            )
            run_concurrently(self.spark, append_events, EVENT_TABLES)

    def read(self) -> DataFrame:
        """Return the union of all three event tables with a common schema."""
        columns = [*EVENT_FIELDS, "entry_id", "utc_time"]
        events_by_table = {
            name: table.read().toDF(*columns) for name, table in self.tables.items()
        }
        return stack_tables(events_by_table).select(
            "entry_id", "table_name", "utc_time", *EVENT_FIELDS
        )


class HourlyActivity:
    """Maintains the `hours` table of exact event and user counts per local hour and action.

    Each hour that appears in a micro-batch is recomputed from the stored events.
    """

    def __init__(
        self, spark: SparkSession, root: str, log: LogFormat = SHOP_LOG_FORMAT
    ):
        self.spark = spark
        self.log = log
        self.events = event_store(spark, root)
        self.hours = Table(
            spark, f"{root}/hours", _HOURLY_SCHEMA, {"month": month_of("hour_start")}
        )

    def __call__(self, entries: DataFrame) -> None:
        def with_hour_start(events_df: DataFrame) -> DataFrame:
            return events_df.withColumn("hour_start", floor_hour("event_time"))

        with Stage.temporary(self.spark) as stage:
            batch_df = with_hour_start(
                stage.keep(extract_distinct_events(entries, self.log))
            )
            day_partitions = self.events.append_unseen(batch_df, "entry_id")
            recomputed_df = (
                semi_join(
                    with_hour_start(self.events.read(day_partitions)),
                    batch_df,
                    "hour_start",
                )
                .groupBy("hour_start", "action")
                .agg(
                    *alias_columns(
                        event_count=F.count("*"), user_count=F.count_distinct("user_id")
                    )
                )
            )
            month_partitions = self.hours.partitions_of(batch_df)
            unaffected_df = anti_join(
                self.hours.read(month_partitions), batch_df, "hour_start"
            )
            self.hours.replace(
                unaffected_df.unionByName(recomputed_df), month_partitions
            )


def extract_distinct_events(entries: DataFrame, log: LogFormat) -> DataFrame:
    """Return deduplicated events, treating `entry_id` as an opaque string regardless of its type."""
    events_df = activity_events(entries, log).withColumn(
        "entry_id", F.col("entry_id").cast("string")
    )
    return events_df.select("entry_id", *EVENT_FIELDS, "utc_time", "action").distinct()


def event_store(spark: SparkSession, root: str) -> Table:
    """Return a job's state table of processed events, partitioned by day."""
    return Table(spark, f"{root}/events", _EVENT_SCHEMA, {"day": day_of("event_time")})
