"""Test ordered and interval operators against brute force on events with many tied timestamps."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from daybook.operators.frames import fill_missing_days, local_frame
from daybook.operators.intervals import range_join, sessions, aggregate_trailing_events
from daybook.operators.ordered import (
    aggregate_as_of,
    count_preceding_rows,
    top_per_group,
    with_previous_row,
)
from tests.builders import at
from tests.support import bag, get_executed_plan

EVENTS_SCHEMA = "id bigint, key string, time timestamp_ntz"
WINDOW_DURATION = timedelta(seconds=90)


def generate_random_events(seed: int, count: int, fractions=(0,)) -> list[tuple]:
    choice = random.Random(seed).choice
    times = [
        at("2024-03-10 01:50") + timedelta(seconds=30 * step) for step in range(70)
    ]
    return [
        (
            event_id,
            choice("aab"),
            choice(times) + timedelta(seconds=choice([0, 0, 1]) + choice(fractions)),
        )
        for event_id in range(count)
    ]


EVENTS = generate_random_events(1, 90)
PROBES = generate_random_events(2, 80, fractions=(0, 0, 1e-6, -1e-6)) + [
    (-1, None, EVENTS[0][2]),
    (-2, "a", None),
    (-3, "unknown", EVENTS[0][2]),
]


def find_matching_events(probe: tuple, is_in_window) -> list[tuple]:
    _, key, time = probe
    return [
        event
        for event in EVENTS
        if time and event[1] == key and is_in_window(event[2] - time)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("looking_ahead", [True, False])
def test_aggregate_as_of(spark, looking_ahead, inclusive):
    def is_in_window(offset: timedelta) -> bool:
        return inclusive if not offset else (offset > timedelta()) == looking_ahead

    events = local_frame(spark, EVENTS, EVENTS_SCHEMA).selectExpr(
        "key", "time", "id AS a", "id AS b"
    )
    result = aggregate_as_of(
        local_frame(spark, PROBES, EVENTS_SCHEMA),
        events,
        {"a": F.sum, "b": F.min},
        ["key"],
        "time",
        looking_ahead=looking_ahead,
        inclusive=inclusive,
    )
    ids_by_probe = {
        probe: [event[0] for event in find_matching_events(probe, is_in_window)]
        for probe in PROBES
    }
    assert bag(result) == bag(
        (*probe, sum(ids) if ids else None, min(ids, default=None))
        for probe, ids in ids_by_probe.items()
    )


def test_aggregate_trailing_events(spark):
    probes, events = (
        local_frame(spark, rows, EVENTS_SCHEMA) for rows in (PROBES, EVENTS)
    )
    expected = []
    for probe in PROBES:
        times = [
            event[2]
            for event in find_matching_events(
                probe, lambda offset: -WINDOW_DURATION <= offset <= timedelta()
            )
        ]
        expected.append(
            (*probe, len(times), min(times, default=None), max(times, default=None))
        )
    assert bag(
        aggregate_trailing_events(probes, events, ["key"], "time", WINDOW_DURATION)
    ) == bag(expected)


def test_range_join(spark):
    ranges = local_frame(spark, PROBES, EVENTS_SCHEMA).toDF("range_id", "key", "start")
    bounds = ("start", F.col("start") + WINDOW_DURATION)
    points = local_frame(spark, EVENTS, EVENTS_SCHEMA)
    joined_df = range_join(
        points, ranges, ["key"], "time", bounds, timedelta(seconds=40)
    )
    assert bag(joined_df, "range_id", "id") == bag(
        (probe[0], event[0])
        for probe in PROBES
        for event in find_matching_events(
            probe, lambda offset: timedelta() <= offset <= WINDOW_DURATION
        )
    )


def test_sessions(spark):
    expected = []
    for key, time in sorted(event[1:] for event in EVENTS):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= WINDOW_DURATION
        ):
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([key, time, time, 1])
    result = sessions(
        local_frame(spark, EVENTS, EVENTS_SCHEMA),
        "key",
        "time",
        WINDOW_DURATION,
        events=F.lit(True),
    )
    assert bag(result) == bag(expected)


def test_with_previous_row_crosses_chunk_boundaries(spark):
    df = local_frame(spark, EVENTS, EVENTS_SCHEMA)
    result = with_previous_row(df, ["key"], ["id"], chunk=F.floor(F.col("id") / 4))
    assert bag(result, "id", "previous.id") == bag(
        (event_id, max((n for n, k, _ in EVENTS[:event_id] if k == key), default=None))
        for event_id, key, _ in EVENTS
    )


@pytest.mark.parametrize("descending", [True, False])
def test_count_preceding_rows(spark, descending):
    values = [0, 0, -1, 5, 5, 2**20, 2**20 - 1, -(2**63), 2**63 - 1, 2**40, 2**40]
    df = local_frame(spark, [[value] for value in values], "value bigint")
    assert dict(
        count_preceding_rows(df, "value", "earlier", descending=descending).collect()
    ) == {
        value: sum(other > value if descending else other < value for other in values)
        for value in values
    }


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = top_per_group(df, ["group"], [F.desc("id")], 2)
    assert bag(top_df, "id", "place") == bag([(99, 1), (97, 2), (98, 1), (96, 2)])
    assert "2, Partial" in get_executed_plan(top_df)


def test_fill_missing_days(spark):
    first, second, third = (at(f"2024-02-{day}").date() for day in (27, 28, 29))
    series = local_frame(spark, [(first, 4), (third, 6)], "day date, orders bigint")
    assert bag(fill_missing_days(series, "day")) == bag(
        [(first, 4), (second, 0), (third, 6)]
    )
