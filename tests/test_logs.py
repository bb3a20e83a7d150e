import json
from datetime import date, timedelta

from daybook.sources.dataset import Dataset
from daybook.sources.logs import (
    LogFormat,
    activity_events,
    filter_by_local_days,
    read_json_export,
)
from tests.builders import at, make_log_entry, log_entries
from tests.support import bag, get_executed_plan

DAY = date(2024, 6, 19)

# Synthetic payloads, many deliberately malformed, mapped to the expected event (None if dropped).
PAYLOADS = {
    "[INFO] <S> u1 OPEN-PRODUCT p1 <E> [x]": ("OPEN-PRODUCT", "p1"),
    "<S>u1 OPEN-CATEGORY Save  Water<E>": ("OPEN-CATEGORY", "Save  Water"),
    "🌱 <S>\tu1　OPEN-PRODUCT\np1 <E>": ("OPEN-PRODUCT", "p1"),
    "<S> u1 OPEN-CATEGORY <E>": ("OPEN-CATEGORY", None),
    "<S> u1 OPEN-PRODUCT 0 <E>": ("OPEN-PRODUCT", "0"),
    "<S> u1 SEARCH-PRODUCT a b <E>": ("SEARCH-PRODUCT", "a b"),
    "<S> u1 SEARCH-PRODUCT bag [xl] <E>": ("SEARCH-PRODUCT", "bag [xl]"),
    "<S> u1 SEARCH-PRODUCT bag [xl]": ("SEARCH-PRODUCT", "bag"),
    "<S> u1 OPEN-PRODUCT p1 <E> <S> u2 OPEN-PRODUCT p2 <E>": ("OPEN-PRODUCT", "p1"),
    "<E> u1 OPEN-PRODUCT p1 <S>": ("OPEN-PRODUCT", "p1"),
    "<S> u1 SEARCH-PRODUCT 🌱🌱 <E>": None,
    "<S> u1 SEARCH-PRODUCT 0 <E>": None,
    "<S> u1 SEARCH-PRODUCT <E>": None,
    "<S> u1 OPEN-PRODUCT p1": None,
    "<E> <S> u1 OPEN-PRODUCT p1": None,
    "<S> <S> u1 OPEN-PRODUCT p1 <E>": None,
    "<S> u1 open-product p1 <E>": None,
    "[x] u1 OPEN-PRODUCT p1 <E>": None,
    "<S><E>": None,
}


def test_parses_payloads_into_expected_events(spark):
    payloads = [
        p.replace("<S>", "[LOG_DE_START]").replace("<E>", "[LOG_DE_END]")
        for p in PAYLOADS
    ]
    entries = [
        make_log_entry(entry_id, "2024-06-18T17:00:00.9Z", payload, at("2024-06-19"))
        for entry_id, payload in enumerate(payloads)
    ]
    events = activity_events(log_entries(spark, entries))
    assert bag(
        events, "entry_id", "event_time", "user_id", "action", "argument"
    ) == bag(
        (entry_id, at("2024-06-19"), "u1", *event)
        for entry_id, event in enumerate(PAYLOADS.values())
        if event
    )


def test_markers_and_utc_offset_are_configurable(spark):
    log_format = LogFormat(
        start_marker="[GO]", end_marker="[STOP]", zone=timedelta(hours=-3)
    )
    entry = make_log_entry(
        1, "2024-06-19T02:00:00Z", "[GO] u OPEN-PRODUCT p [STOP]", at("2024-06-19")
    )
    events = activity_events(log_entries(spark, [entry]), log_format)
    assert bag(events, "event_time", "argument") == bag([(at("2024-06-18 23:00"), "p")])


def test_default_local_day_starts_and_ends_at_17_utc(spark):
    in_range = [
        "2024-06-18T17:00:00Z",
        "2024-06-18T17:00:00.000Z",
        "2024-06-19T16:59:59.999999999Z",
    ]
    out_of_range = [
        "2024-06-18T16:59:59.9Z",
        "2024-06-19T17:00:00Z",
        "2024-06-18T99:00:00Z",
        None,
    ]
    entries = log_entries(
        spark,
        [make_log_entry(1, t, "", at("2024-06-19")) for t in in_range + out_of_range],
    )
    assert bag(filter_by_local_days(entries, [DAY]), "log_time") == bag(
        [time] for time in in_range
    )


def test_local_days_in_named_time_zone_handle_dst(spark):
    """DST transitions in Berlin made 31 March 2024 a 23-hour day and 27 October a 25-hour day."""
    local_times = {
        "2024-03-30T22:59:59Z": None,
        "2024-03-30T23:00:00Z": at("2024-03-31 00:00"),
        "2024-03-31T21:59:59Z": at("2024-03-31 23:59:59"),
        "2024-03-31T22:00:00Z": None,
        "2024-06-19T12:00:00Z": None,
        "2024-10-27T00:30:00Z": at("2024-10-27 02:30"),
        "2024-10-27T01:30:00Z": at("2024-10-27 02:30"),
        "2024-10-27T23:00:00Z": None,
    }
    log_format = LogFormat(zone="Europe/Berlin")
    payload = "[LOG_DE_START] u OPEN-PRODUCT p [LOG_DE_END]"
    entries = log_entries(
        spark,
        [make_log_entry(1, time, payload, at("2024-11-01")) for time in local_times],
    )
    events = activity_events(
        filter_by_local_days(
            entries, [date(2024, 3, 31), date(2024, 10, 27)], log_format
        ),
        log_format,
    )
    assert bag(events, "event_time") == bag(
        [time] for time in local_times.values() if time
    )


def test_daily_events_plan_pushes_down_filters_and_parses_once(spark, awkward_folder):
    entries = Dataset(spark, awkward_folder).log_entries()
    plan = get_executed_plan(activity_events(filter_by_local_days(entries, [DAY])))
    assert "GreaterThanOrEqual(log_time,2024-06-18T17:00:00)" in plan
    assert "EqualTo(resource.type,cloud_run_revision)" in plan
    assert "instance_id" not in plan and "Exchange" not in plan
    assert plan.count("RLIKE(") == 1


def test_reads_json_export_as_log_entries(spark, tmp_path):
    full_entry = {
        "insertId": "66725f1a000b",
        "timestamp": "2024-06-18T17:00:00Z",
        "receiveTimestamp": "2024-06-18T17:00:01.5Z",
        "resource": {"type": "job", "revision": "r1"},
        "labels": {"instanceId": "m1"},
        "textPayload": 'two\n"lines"',
    }
    (tmp_path / "export.json").write_text(
        f'{json.dumps(full_entry)}\n{{"insertId": 8}}\n'
    )
    received_at = at("2024-06-18 17:00:01.5")
    assert bag(read_json_export(spark.read, str(tmp_path))) == bag(
        [
            (
                "66725f1a000b",
                full_entry["timestamp"],
                received_at,
                ("job", "r1"),
                "m1",
                'two\n"lines"',
            ),
            ("8", *[None] * 5),
        ]
    )
