"""Incrementally sessionize user activity from a stream of log entries."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.analytics.activity import SESSION_GAP
from daybook.functions.columns import alias_columns
from daybook.functions.times import ONE_DAY, day_of
from daybook.operators.intervals import range_join, sessions
from daybook.operators.joins import join, semi_join, anti_join
from daybook.sources.logs import OPEN_PRODUCT, SHOP_LOG_FORMAT, LogFormat, has_action
from daybook.storage import Stage
from daybook.streaming.activity import extract_distinct_events, event_store
from daybook.warehouse.table import Table

_SESSION_KEYS = ["user_id", "session_start", "session_end"]
_BOUNDS_SCHEMA = (
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz"
)
_SESSION_SCHEMA = f"{_BOUNDS_SCHEMA}, event_count bigint, products_opened bigint"
_PART_SCHEMA = f"{_BOUNDS_SCHEMA}, since timestamp_ntz, until timestamp_ntz, events bigint, product_id string"


class LiveSessions:
    """Maintains the `sessions` table of all user sessions, including open ones.

    The `parts` table holds partial aggregates for each session: one row per day with its time range
    and event count, and one row per opened product. A micro-batch reads stored events only for the
    affected days and rebuilds the rest of each nearby session from its parts. Even a session that
    never ends, such as a kiosk's, therefore does not force a rescan of historical events.

    Both tables are partitioned by session start and end date, so a late event causes only the
    sessions overlapping its own day or an adjacent one to be read and rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, log: LogFormat = SHOP_LOG_FORMAT
    ):
        self.spark = spark
        self.log = log
        self.events = event_store(spark, root)
        partitioning = {
            "days": F.concat_ws("_", day_of("session_start"), day_of("session_end"))
        }
        self.parts = Table(spark, f"{root}/parts", _PART_SCHEMA, partitioning)
        self.sessions = Table(spark, f"{root}/sessions", _SESSION_SCHEMA, partitioning)

    def __call__(self, entries: DataFrame) -> None:
        with Stage.temporary(self.spark) as stage:
            batch_df = stage.keep(extract_distinct_events(entries, self.log))
            day_partitions = self.events.append_unseen(batch_df, "entry_id")
            if not day_partitions:
                return
            user_days_df, batch_metrics = stage.keep_and_measure(
                batch_df.select(
                    "user_id", day_of("event_time").alias("day")
                ).distinct(),
                days=F.collect_set("day"),
            )
            candidate_parts_df = self.parts.read(
                _find_overlapping_partitions(
                    self.parts.partitions(), batch_metrics["days"]
                )
            )
            partition_set = self.parts.partition_set()
            stale_parts_df, stale_metrics = stage.keep_and_measure(
                _find_affected_session_parts(candidate_parts_df, user_days_df),
                spans=partition_set,
            )
            inputs_df = stage.keep(
                _build_session_inputs(
                    stale_parts_df, self.events.read(day_partitions), user_days_df
                )
            )
            new_parts_df, new_metrics = stage.keep_and_measure(
                _resessionize(inputs_df), spans=partition_set
            )

            partitions = {*stale_metrics["spans"], *new_metrics["spans"]}
            unaffected_df = anti_join(
                self.parts.read(partitions), stale_parts_df, _SESSION_KEYS
            )
            self._store(new_parts_df.unionByName(unaffected_df), partitions)

    def _store(self, parts_df: DataFrame, partitions: set[str]) -> None:
        """Overwrite the given partitions of `sessions` and `parts`.

        Sessions are written first: once parts are overwritten, a replay cannot determine which
        partitions they previously belonged to.
        """
        aggregates = alias_columns(
            event_count=F.sum("events"), products_opened=F.count("product_id")
        )
        self.sessions.replace(
            parts_df.groupBy(*_SESSION_KEYS).agg(*aggregates), partitions
        )
        self.parts.replace(parts_df, partitions)


def _find_overlapping_partitions(
    partitions: Iterable[str], days: Collection[date]
) -> list[str]:
    """Return the partitions whose date range overlaps any of `days`, plus or minus one day."""
    candidate_days = {
        str(day + offset * ONE_DAY) for day in days for offset in (-1, 0, 1)
    }
    date_ranges = {name: name.removeprefix("days=").split("_") for name in partitions}
    return [
        name
        for name, (start, end) in date_ranges.items()
        if any(start <= d <= end for d in candidate_days)
    ]


def _find_affected_session_parts(
    parts_df: DataFrame, user_days_df: DataFrame
) -> DataFrame:
    """Return the parts of sessions within `SESSION_GAP` of an affected day for the same user."""
    start = F.col("session_start") - SESSION_GAP
    end = F.col("session_end") + SESSION_GAP
    covered_day = F.explode(F.sequence(day_of(start), day_of(end))).alias("day")
    session_days_df = (
        parts_df.select(*_SESSION_KEYS).distinct().select("*", covered_day)
    )
    return semi_join(
        parts_df,
        join(session_days_df, user_days_df, ["user_id", "day"], "left_semi"),
        _SESSION_KEYS,
    )


def _build_session_inputs(
    stale_parts_df: DataFrame, events_df: DataFrame, user_days_df: DataFrame
) -> DataFrame:
    """Union one part per event on each user's affected days with the stale parts of other days."""
    join_keys = ["user_id", "day"]
    events_df = join(
        events_df.withColumn("day", day_of("event_time")),
        user_days_df,
        join_keys,
        "left_semi",
    )
    product_id = F.when(has_action(OPEN_PRODUCT), F.col("argument"))
    event_parts_df = events_df.select(
        "user_id",
        *alias_columns(
            since="event_time",
            until="event_time",
            events=F.lit(1),
            product_id=product_id,
        ),
    )
    reused_parts_df = join(
        stale_parts_df.withColumn("day", day_of("since")),
        user_days_df,
        join_keys,
        "left_anti",
    )
    return reused_parts_df.select(*event_parts_df.columns).union(event_parts_df)


def _resessionize(inputs_df: DataFrame) -> DataFrame:
    """Sessionize the inputs and aggregate each session to one part per day and one per product."""
    sessions_df = sessions(inputs_df, "user_id", "since", SESSION_GAP, until="until")
    bounds = ("session_start", "session_end")
    sessionized_df = range_join(
        inputs_df, sessions_df, ["user_id"], "since", bounds, SESSION_GAP
    )
    day_keys = [*_SESSION_KEYS, "day"]
    product_keys = [*_SESSION_KEYS, "product_id"]
    is_day_part = F.col("day").isNotNull()
    return (
        sessionized_df.withColumn("day", day_of("since"))
        .groupingSets([day_keys, product_keys], *day_keys, "product_id")
        .agg(
            *alias_columns(
                since=F.min("since"), until=F.max("until"), events=F.sum("events")
            )
        )
        .filter(is_day_part | F.col("product_id").isNotNull())
        .withColumn(
            "until", F.when(is_day_part, F.col("until")).otherwise(F.col("since"))
        )
        .withColumn("events", F.when(is_day_part, F.col("events")).otherwise(0))
        .drop("day")
    )
