"""Sessionization and time-range operators. Time bucketing spreads a hot key across tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column, alias_columns
from daybook.functions.times import ceil_second, floor_second, time_bucket
from daybook.operators.frames import union_all
from daybook.operators.joins import join, lookup


def sessions(
    events: DataFrame,
    key: str,
    time: str,
    gap: timedelta,
    /,
    until: str = "",
    **count_conditions: Column,
) -> DataFrame:
    """Sessionize each key's events, starting a new session after more than `gap` of inactivity.

    An event is instantaneous, or lasts from `time` to the `until` column. Each result row has the
    key, `session_start`, `session_end`, and a count of matching events per `count_conditions` entry.

    A bucket as wide as the gap cannot contain a session break, so events are pre-aggregated by
    bucket. The window per key is then bounded by the time range rather than the event count.
    """
    buckets = events.groupBy(key, time_bucket(time, gap).alias("_slot")).agg(
        F.min(time).alias("_first"),
        F.max(until or time).alias("_last"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max("_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_break", F.col("_first") > previous_end + gap)
        .withColumn("_session", F.count_if("_break").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
        .drop("_session")
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time: str,
    bounds: tuple[ColumnOrName, ColumnOrName],
    bucket_width: timedelta,
) -> DataFrame:
    """Join each point to the ranges with the same key that contain its `time`, bounds inclusive.

    Each range is replicated to every time bucket it overlaps and joined only to the points in those
    buckets. Choose a `bucket_width` close to the typical range length.
    """
    start, end = map(as_column, bounds)
    overlapping_buckets = F.explode(
        F.sequence(time_bucket(start, bucket_width), time_bucket(end, bucket_width))
    )
    joined = join(
        points.withColumn("_slot", time_bucket(time, bucket_width)),
        ranges.withColumn("_slot", overlapping_buckets),
        [*keys, "_slot"],
    )
    return joined.filter(F.col(time).between(start, end)).drop("_slot")


def aggregate_trailing_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    lookback: timedelta,
) -> DataFrame:
    """Add `event_count`, `first_event` and `last_event` over each probe's `lookback` window.

    Both bounds are inclusive. Probe rows must be distinct and event times must be whole seconds.

    With buckets as wide as the lookback, a probe's window is the tail of one bucket and the head of
    the next. Running aggregates within each bucket compute both from at most one row per second,
    which avoids joining probes to individual events.
    """
    start, end = F.col(time) - lookback, F.col(time)
    bounds = F.array(
        F.struct(
            *alias_columns(
                _tail=F.lit(True),
                _slot=time_bucket(start, lookback),
                _at=ceil_second(start),
            )
        ),
        F.struct(
            *alias_columns(
                _tail=F.lit(False),
                _slot=time_bucket(end, lookback),
                _at=floor_second(end),
            )
        ),
    )
    probe_bounds = probes.select("*", F.inline(bounds))

    join_keys = [*keys, "_slot", "_at"]
    bucketed_events = events.select(
        *keys, *alias_columns(_slot=time_bucket(time, lookback), _at=time, _event=time)
    )
    per_second = (
        union_all([bucketed_events, probe_bounds.select(*join_keys, "_tail")])
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                _count=F.count("_event"),
                _event=F.min("_event"),
                _edges=F.count("_tail"),
            )
        )
    )

    def build_running_aggregates(order: Column) -> Column:
        window = Window.partitionBy(*keys, "_slot").orderBy(order)
        aggregates = {
            "count": F.sum("_count"),
            "first": F.min("_event"),
            "last": F.max("_event"),
        }
        return F.struct(
            *[value.over(window).alias(name) for name, value in aggregates.items()]
        )

    cumulative = per_second.withColumns(
        {
            "_until": build_running_aggregates(F.asc("_at")),
            "_since": build_running_aggregates(F.desc("_at")),
        }
    ).filter("_edges > 0 AND _until.count + _since.count > 0")
    partial_aggregates = F.when(F.col("_tail"), F.col("_since")).otherwise(
        F.col("_until")
    )
    return (
        lookup(probe_bounds, cumulative, join_keys)
        .groupBy(*probes.columns)
        .agg(
            F.zeroifnull(F.sum(partial_aggregates["count"])).alias("event_count"),
            F.min(partial_aggregates["first"]).alias("first_event"),
            F.max(partial_aggregates["last"]).alias("last_event"),
        )
    )
