"""Data quality checks for the application log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.times import seconds_between
from daybook.operators.frames import union_all
from daybook.sources.logs import (
    EVENT_TABLES,
    OPEN_CATEGORY,
    OPEN_PRODUCT,
    SEARCH_PRODUCT,
    SHOP_LOG_FORMAT,
    LogFormat,
    has_action,
    parse_entries,
)


def count_parse_outcomes(
    entries: DataFrame, log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Count entries by local day, revision and outcome (`event` or the first failed check)."""
    checks = {
        "other_resource": log_format.from_app(),
        "no_marker": log_format.has_marker(),
        "bad_time": F.col("local_day").isNotNull(),
        "no_action": F.col("action").isNotNull(),
        "other_action": F.col("action").isin(*EVENT_TABLES),
        "short_keyword": ~has_action(SEARCH_PRODUCT) | log_format.has_keyword(),
    }
    failures = [
        F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items()
    ]
    keys = alias_columns(
        revision="resource.revision", outcome=F.coalesce(*failures, F.lit("event"))
    )
    parsed = parse_entries(entries, log_format)
    return parsed.groupBy("local_day", *keys).agg(F.count("*").alias("entries"))


def completeness_by_wait(
    events: DataFrame, log_format: LogFormat = SHOP_LOG_FORMAT
) -> DataFrame:
    """Compute the cumulative share of events received by each whole hour after their day ends.

    Only hours that add events get a row. Use the result to schedule runs and repairs.
    """
    delay_seconds = seconds_between(
        log_format.utc_day_end(F.col("local_day")), "received_at"
    )
    wait_hours = F.greatest(F.floor(delay_seconds / 3600) + 1, F.lit(0))
    hourly_counts = (
        events.dropna(subset="received_at")
        .groupBy(wait_hours.alias("wait_hours"))
        .agg(F.count("*").alias("gained_events"))
    )
    event_count = F.sum("gained_events")
    share = event_count.over(Window.orderBy("wait_hours")) / event_count.over(
        Window.partitionBy()
    )
    return hourly_counts.withColumn("seen_share", share)


def find_unknown_references(
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    impact_categories: DataFrame,
) -> DataFrame:
    """Find users, products and categories referenced by events but missing from the database.

    Events are loaded without validation, so an inner join to the entity tables would drop these.
    """
    kind = F.when(has_action(OPEN_PRODUCT), "product").when(
        has_action(OPEN_CATEGORY), "category"
    )
    references = F.array(
        F.struct(*alias_columns(kind=F.lit("user"), name="user_id")),
        F.struct(*alias_columns(kind=kind, name="argument")),
    )
    known_entities = [
        df.select(*alias_columns(kind=F.lit(label), name=column, known=F.lit(True)))
        for label, df, column in (
            ("user", users, "id"),
            ("product", products, "id"),
            ("category", impact_categories, "name"),
        )
    ]
    return (
        union_all(
            [
                events.select("event_time", F.inline(references)).dropna(),
                *known_entities,
            ]
        )
        .groupBy("kind", "name")
        .agg(
            F.count("event_time").alias("events"),
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
            F.some("known").alias("known"),
        )
        .filter(F.col("known").isNull())
        .drop("known")
    )
