"""Read application logs and parse activity events from the marked entries.

The app logs `[LOG_DE_START] <user id> <ACTION> <argument> [LOG_DE_END]` alongside its other output.
Parsing is stateless and needs no shuffle, so it works on both batch and streaming DataFrames.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from daybook.functions.columns import any_of
from daybook.functions.text import (
    extract_between_tags,
    extract_marked_section,
    split_on_whitespace,
)
from daybook.functions.times import (
    ONE_DAY,
    Zone,
    day_of,
    floor_second,
    parse_utc,
    to_local,
    to_utc,
    timestamp_literal,
)
from daybook.operators.frames import with_columns_computed_once
from daybook.specs import SHOP_TABLES

_RESOURCE_TYPE = "struct<type: string, revision: string>"
ENTRY_SCHEMA = (
    f"entry_id bigint, log_time string, received_at timestamp_ntz, resource {_RESOURCE_TYPE},"
    " instance_id string, text_payload string"
)
_EXPORT_SCHEMA = (
    f"insertId string, timestamp string, receiveTimestamp string, resource {_RESOURCE_TYPE},"
    " labels struct<instanceId: string>, textPayload string"
)

# The actions that the app logs, and the target event table for each.
OPEN_CATEGORY = "OPEN-CATEGORY"
OPEN_PRODUCT = "OPEN-PRODUCT"
SEARCH_PRODUCT = "SEARCH-PRODUCT"
EVENT_TABLES = {
    OPEN_CATEGORY: "transformed_open_category",
    OPEN_PRODUCT: "transformed_open_product",
    SEARCH_PRODUCT: "transformed_search_product",
}
EVENT_FIELDS = ("event_time", "user_id", "argument")
_ENTRY_FIELDS = ("entry_id", "received_at", "utc_time")


@dataclass(frozen=True)
class LogFormat:
    """Parsing settings for the app's activity messages. `zone` defaults to UTC+7 (Jakarta)."""

    resource_type: str = "cloud_run_revision"
    start_marker: str = "[LOG_DE_START]"
    end_marker: str = "[LOG_DE_END]"
    zone: Zone = timedelta(hours=7)
    shortest_keyword: int = 3

    def from_app(self) -> Column:
        return F.col("resource.type") == self.resource_type

    def has_marker(self) -> Column:
        return F.col("text_payload").contains(self.start_marker)

    def has_keyword(self) -> Column:
        return F.length("argument") >= self.shortest_keyword

    def local_day(self) -> Column:
        return day_of(to_local(parse_utc("log_time"), self.zone))

    def utc_day_end(self, local_day: Column) -> Column:
        """Return the exclusive end of a local day as a UTC timestamp."""
        return to_utc(local_day.cast("timestamp_ntz") + ONE_DAY, self.zone)


SHOP_LOG_FORMAT = LogFormat()


def read_json_export(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the log service's JSON Lines export using `spark.read` or `spark.readStream`.

    The service's IDs are opaque, so `entry_id` is a string.
    """
    return (
        reader.schema(_EXPORT_SCHEMA)
        .json(path, mode="FAILFAST")
        .select(
            F.col("insertId").alias("entry_id"),
            F.col("timestamp").alias("log_time"),
            parse_utc("receiveTimestamp").alias("received_at"),
            "resource",
            F.col("labels.instanceId").alias("instance_id"),
            F.col("textPayload").alias("text_payload"),
        )
    )


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Select each entry's ID, UTC time (null if unparseable), resource type and non-null payload."""
    return entries.select(
        "entry_id",
        parse_utc("log_time").alias("utc_time"),
        F.col("resource.type").alias("resource_type"),
        F.coalesce("text_payload", F.lit("")).alias("payload"),
    )


def filter_by_local_days(
    entries: DataFrame, days: Collection[date], log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Filter entries to the given local days.

    Valid timestamps sort lexicographically, so consecutive days become a range predicate on the raw
    column. The predicates are pushed down to the scan, which skips the row groups of other days.
    """

    def format_day_start(day: date) -> Column:
        return F.translate(
            to_utc(timestamp_literal(day), log_format.zone).cast("string"), " ", "T"
        )

    days, log_time = set(days), F.col("log_time")
    bounds = [
        format_day_start(day) for day in sorted(days ^ {day + ONE_DAY for day in days})
    ]
    predicates = (
        (log_time >= start) & (log_time < end)
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return entries.filter(any_of(predicates) & parse_utc(log_time).isNotNull())


def filter_marked_entries(
    entries: DataFrame, log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Return the app's entries that contain the start marker."""
    return entries.filter(log_format.from_app() & log_format.has_marker())


def parse_entries(
    entries: DataFrame, log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Add `event_time`, `local_day`, `message`, its `body`, `user_id`, `action` and `argument`.

    `event_time` is in local time and `utc_time` is its UTC equivalent, both truncated to seconds.
    Unparseable timestamps and missing message fields are null.
    """
    message = extract_marked_section(
        "text_payload", log_format.start_marker, log_format.end_marker
    )
    parsed_df = with_columns_computed_once(
        entries.withColumn("message", message).withColumn(
            "body", extract_between_tags("message")
        ),
        _utc=parse_utc("log_time"),
        _pieces=split_on_whitespace("body", 3),
    )
    return parsed_df.withColumns(
        {
            "utc_time": floor_second("_utc"),
            "event_time": floor_second(to_local("_utc", log_format.zone)),
            "local_day": day_of(to_local("_utc", log_format.zone)),
            "user_id": F.get("_pieces", 0),
            "action": F.get("_pieces", 1),
            "argument": F.get("_pieces", 2),
        }
    ).drop("_utc", "_pieces")


def parse_marked_messages(
    entries: DataFrame, log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Parse all marked entries that have a valid timestamp, regardless of action."""
    return parse_entries(filter_marked_entries(entries, log_format), log_format).filter(
        F.col("local_day").isNotNull()
    )


def activity_events(
    entries: DataFrame, log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Extract category views, product views and searches that meet the minimum keyword length.

    IDs are not validated, and duplicate log entries produce duplicate events.
    """
    is_event = (
        has_action(OPEN_CATEGORY)
        | has_action(OPEN_PRODUCT)
        | (has_action(SEARCH_PRODUCT) & log_format.has_keyword())
    )
    events = parse_marked_messages(entries, log_format).filter(is_event)
    return events.select(*_ENTRY_FIELDS, "local_day", "action", *EVENT_FIELDS)


def extract_action_events(
    entries: DataFrame, action: str, log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Extract one action's events, prefiltering on the payload to avoid parsing other entries."""
    candidates_df = entries.filter(F.col("text_payload").contains(action))
    return activity_events(candidates_df, log_format).filter(has_action(action))


def has_action(action: str) -> Column:
    return F.col("action") == action


def to_event_table_rows(
    events: DataFrame, action: str, *extra_columns: str
) -> DataFrame:
    """Map one action's events to the columns of its event table, followed by `extra_columns`."""
    columns = SHOP_TABLES[EVENT_TABLES[action]].columns
    return (
        events.filter(has_action(action))
        .select(*EVENT_FIELDS, *extra_columns)
        .toDF(*columns, *extra_columns)
    )
