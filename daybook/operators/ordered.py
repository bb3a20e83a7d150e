"""Running aggregates, as-of lookups and ranks that avoid sorting a whole key in one task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import time_bucket
from daybook.operators.frames import union_all
from daybook.operators.joins import lookup

# Maps column names to aggregates that can merge their own partial results: sum, min or max.
Aggregators = Mapping[str, Callable[[str], Column]]

_TIME_CHUNK = timedelta(minutes=1)
_VALUE_CHUNK_BITS = 20


def with_running_aggregates(
    df: DataFrame,
    aggs: Aggregators,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    *,
    descending: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each column in `aggs` with its running aggregate per key, sorted by `order`.

    `chunk` splits a key's rows into ranges and must be non-decreasing in `order`. Each chunk is
    its own window partition, seeded with a carry-over row that aggregates all preceding chunks.
    The only window over a whole key processes one row per chunk. `df` is read twice, so
    materialize it first if it is expensive to compute.

    If `inclusive` is false, the current row is excluded and each key's first row gets null.
    """
    direction = F.desc if descending else F.asc
    df = df.withColumn("_chunk", chunk)

    prior_chunks = Window.partitionBy(*keys).orderBy(direction("_chunk"))
    prior_chunks = prior_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = (
        df.groupBy(*keys, "_chunk")
        .agg(*[agg(name).alias(name) for name, agg in aggs.items()])
        .withColumns({name: agg(name).over(prior_chunks) for name, agg in aggs.items()})
        .dropna(how="all", subset=list(aggs))
        .withColumn("_carried", F.lit(True))
    )

    window = Window.partitionBy(*keys, "_chunk").orderBy(
        F.desc("_carried"), *map(direction, order)
    )
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return (
        union_all([df, carry_over])
        .withColumns({name: agg(name).over(window) for name, agg in aggs.items()})
        .filter(F.col("_carried").isNull())
        .drop("_chunk", "_carried")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column
) -> DataFrame:
    """Add `previous`, a struct of the key's prior row in `order`; see `with_running_aggregates`."""
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    packed = df.withColumn("previous", F.struct(*order, *value_columns))
    return with_running_aggregates(
        packed, {"previous": F.max}, keys, order, chunk, inclusive=False
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    aggs: Aggregators,
    keys: Sequence[str],
    time_column: str,
    *,
    looking_ahead: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add to each probe row the aggregates of its key's events as of its timestamp.

    With `looking_ahead`, aggregate the events from that timestamp onward instead.

    Probes and events are unioned into one timeline to avoid a range join, so the cost scales with
    the sum of their sizes. A probe with a null key or timestamp, or no matching event, gets nulls.
    """
    join_keys = [*keys, time_column]
    timeline = (
        union_all([events, probes.select(*join_keys)])
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(*[agg(name).alias(name) for name, agg in aggs.items()])
    )
    chunk = time_bucket(time_column, _TIME_CHUNK)
    running = with_running_aggregates(
        timeline,
        aggs,
        keys,
        [time_column],
        chunk,
        descending=looking_ahead,
        inclusive=inclusive,
    )
    return lookup(probes, running, join_keys)


def count_preceding_rows(
    df: DataFrame, column: str, alias: str, *, descending: bool = False
) -> DataFrame:
    """For each distinct integer in `column`, count the rows that sort strictly before it.

    This gives exact global ranks from a histogram, with at most 2**20 values per window partition.
    """
    histogram = df.groupBy(column).agg(F.count("*").alias(alias))
    chunk = F.shiftright(column, _VALUE_CHUNK_BITS)
    preceding_counts = with_running_aggregates(
        histogram,
        {alias: F.sum},
        [],
        [column],
        chunk,
        descending=descending,
        inclusive=False,
    )
    return preceding_counts.fillna({alias: 0})


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    For limits under 1,000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
