"""Pipeline steps that parse raw log entries into event table rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.text import null_if_any, trim_whitespace
from daybook.functions.times import ONE_DAY
from daybook.sources import logs
from daybook.sources.dataset import Dataset
from daybook.sources.logs import (
    EVENT_TABLES,
    OPEN_CATEGORY,
    OPEN_PRODUCT,
    SEARCH_PRODUCT,
    SHOP_LOG_FORMAT,
)

# Values the app logs for a search without a keyword. Both also fail the minimum keyword length.
KEYWORD_PLACEHOLDERS = ("0", "")


def typed_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC timestamp, resource type and text payload of each log entry."""
    return logs.normalize_entries(Dataset(spark, folder).log_entries())


def entries_with_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Return the app's log entries that contain the start marker."""
    marked_df = logs.filter_marked_entries(Dataset(spark, folder).log_entries())
    return marked_df.select("entry_id", "text_payload")


def entries_of_day(
    spark: SparkSession, folder: str, day: date = date(2024, 6, 19)
) -> DataFrame:
    """Return the entries for one local day with their UTC timestamps."""
    entries_df = logs.filter_by_local_days(Dataset(spark, folder).log_entries(), [day])
    return logs.normalize_entries(entries_df).select("entry_id", "utc_time")


def entry_local_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's local timestamp at second precision, or null if it cannot be parsed."""
    return logs.parse_entries(Dataset(spark, folder).log_entries()).select(
        "entry_id", "event_time"
    )


def entries_per_local_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entry count and UTC bounds of each local day."""
    entries_df = Dataset(spark, folder).log_entries()
    daily_df = entries_df.groupBy(
        *alias_columns(local_day=SHOP_LOG_FORMAT.local_day())
    ).agg(*alias_columns(entries=F.count("*")))
    utc_end = SHOP_LOG_FORMAT.utc_day_end(F.col("local_day"))
    return daily_df.withColumns({"utc_start": utc_end - ONE_DAY, "utc_end": utc_end})


def cut_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the message from each marked entry, including its start and end markers."""
    return _read_parsed_entries(spark, folder).select("entry_id", "message")


def message_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message with its tags stripped."""
    return _read_parsed_entries(spark, folder).select("entry_id", "body")


def trimmed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message body without leading or trailing whitespace."""
    return message_bodies(spark, folder).withColumn("body", trim_whitespace("body"))


def body_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user ID, action and argument parsed from each message."""
    return _read_parsed_entries(spark, folder).select(
        "entry_id", "user_id", "action", "argument"
    )


def messages_by_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target event table for each message, dropping unmapped actions."""
    table_name = F.coalesce(
        *[
            F.when(logs.has_action(action), name)
            for action, name in EVENT_TABLES.items()
        ]
    )
    return (
        _read_parsed_entries(spark, folder)
        .select("entry_id", table_name.alias("table_name"))
        .dropna()
    )


def search_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all search messages, unfiltered, in the schema of their event table."""
    messages_df = logs.parse_marked_messages(Dataset(spark, folder).log_entries())
    return logs.to_event_table_rows(messages_df, SEARCH_PRODUCT)


def searches_without_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all search messages with placeholder keywords replaced by null."""
    return search_messages(spark, folder).withColumn(
        "keyword", null_if_any("keyword", *KEYWORD_PLACEHOLDERS)
    )


def searches_with_any_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search messages that have a keyword of any length."""
    return searches_without_placeholders(spark, folder).dropna(subset="keyword")


def long_enough_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Count the searches for each keyword that meets the minimum length."""
    searches_df = _read_parsed_entries(spark, folder).filter(
        logs.has_action(SEARCH_PRODUCT) & SHOP_LOG_FORMAT.has_keyword()
    )
    return searches_df.groupBy(*alias_columns(keyword="argument")).agg(
        *alias_columns(searches=F.count("*"))
    )


def category_open_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category-open event table from the full log."""
    return logs.to_event_table_rows(
        Dataset(spark, folder).events(OPEN_CATEGORY), OPEN_CATEGORY
    )


def product_open_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product-open event table from the full log."""
    return logs.to_event_table_rows(
        Dataset(spark, folder).events(OPEN_PRODUCT), OPEN_PRODUCT
    )


def product_search_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product-search event table from the full log."""
    return logs.to_event_table_rows(
        Dataset(spark, folder).events(SEARCH_PRODUCT), SEARCH_PRODUCT
    )


def _read_parsed_entries(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_entries(
        logs.filter_marked_entries(Dataset(spark, folder).log_entries())
    )
