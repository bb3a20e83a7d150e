from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daybook.functions import fields, text, times
from daybook.operators.frames import local_frame
from tests.builders import at
from tests.support import session_settings


def evaluate(spark, function, values, data_type="string") -> dict:
    df = local_frame(spark, [[value] for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, zone):
    new_york_dst_gap = times.timestamp_literal(at("2024-03-10 02:30:15.999999"))
    functions = [times.floor_second, times.ceil_second, times.floor_hour, times.week_of]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.range(1).select(
            *[function(new_york_dst_gap) for function in functions],
            times.month_of(times.timestamp_literal(at("2024-03-31 23:59:59.999999"))),
            times.seconds_between(
                times.timestamp_literal(date(2024, 3, 10)), new_york_dst_gap
            ),
        )
        assert tuple(df.first()) == (
            at("2024-03-10 02:30:15"),
            at("2024-03-10 02:30:16"),
            at("2024-03-10 02:00"),
            date(2024, 3, 4),
            "2024-03",
            9015.999999,
        )


def test_pre_epoch_timestamps_round_down(spark):
    pre_epoch = at("1969-12-31 23:59:59.5")
    floored = evaluate(spark, times.floor_second, [pre_epoch], "timestamp_ntz")
    assert floored == {pre_epoch: at("1969-12-31 23:59:59")}

    def to_minute_bucket(timestamp):
        return times.time_bucket(timestamp, timedelta(minutes=1))

    buckets = evaluate(
        spark, to_minute_bucket, [pre_epoch, at("1970-01-01")], "timestamp_ntz"
    )
    assert buckets[at("1970-01-01")] == buckets[pre_epoch] + 1


def test_parse_utc_accepts_only_valid_utc_timestamps(spark):
    expected = {
        "2024-06-18T17:00:00Z": at("2024-06-18 17:00"),
        "2024-06-18T17:00:00.1Z": at("2024-06-18 17:00:00.1"),
        "2024-06-18T17:00:00.999999999Z": at("2024-06-18 17:00:00.999999"),
        "2024-06-18T17:00:00.9999999999Z": None,
        "2024-06-18T17:00:00Z\n": None,
        "2024-06-18 17:00:00Z": None,
        "2024-06-18T17:00:00": None,
        "2024-06-18T24:00:00Z": None,
        "2024-06-18T23:59:60Z": None,
        "2023-02-29T00:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        None: None,
    }
    assert evaluate(spark, times.parse_utc, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_raises_on_invalid_input(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, times.parse_time, [None]) == {None: None}
        with pytest.raises(Exception, match="not an ISO 8601 time: soon"):
            evaluate(spark, times.parse_time, ["soon"])


def test_timestamp_parsing_requires_iso_8601_format(spark):
    expected = {
        "2024-03-10": at("2024-03-10"),
        "2024-03-10T02:30": at("2024-03-10 02:30"),
        "2024-03-10 02:30:01.123456789+07:00": at("2024-03-10 02:30:01.123456"),
        **dict.fromkeys(
            ["12345", "2024-6-5 1:2", "2024-06", " 2024-06-05", "2024-06-05T", "epoch"]
        ),
    }
    assert evaluate(spark, times.try_parse_time, expected) == expected
    with pytest.raises(Exception, match="not an ISO 8601 time: 12345"):
        evaluate(spark, times.parse_time, ["12345"])


def test_text_is_split_on_unicode_whitespace(spark):
    expected = {
        "　a\tb c  d \n": ["a", "b", "c  d"],
        "a": ["a"],
        "a\x1fb": ["a\x1fb"],
        "  ": None,
        None: None,
    }
    assert (
        evaluate(spark, lambda value: text.split_on_whitespace(value, 3), expected)
        == expected
    )


def test_keywords_and_tokens_use_unicode_lowercasing(spark):
    phrase = "CAFÉ\t ΟΔΟΣ, café-2 🌱"
    assert evaluate(spark, text.normal_keyword, [phrase]) == {
        phrase: "café οδος, café-2 🌱"
    }
    assert evaluate(spark, text.words_of, [phrase]) == {phrase: ["café", "οδος", "2"]}


def test_split_record_enforces_strict_csv_quoting(spark):
    long_field = 'x"' * 50_000
    # Records that map to None are intentionally malformed.
    expected = {
        "a,,b,": ["a", None, "b", None],
        '"a,b","say ""hi""","","x\ny", z ': ["a,b", 'say "hi"', None, "x\ny", " z "],
        '""""': ['"'],
        "": [None],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        'a"b': None,
        '"open,b': None,
        '"a" ,b': None,
        '"a"\n': None,
    }
    assert evaluate(spark, fields.split_record, expected) == expected


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "bigint",
            ["007", "-9223372036854775808"],
            ["5.0", "+5", " 5", "5\n", "٥", "9" * 19],
        ),
        (
            "double",
            ["5", "-0.5", "1.5E7", "1e-3"],
            [".5", "5.", "1e999", "NaN", "1d", "0x1p3"],
        ),
        (
            "ts",
            ["2024-02-29 23:59:59", "2024-06-15T10:00:00.123456"],
            ["2024-06-15", "2024-02-30 00:00:00", "2024-06-15 10:00:00.1234567"],
        ),
    ],
)
def test_field_format_validators(spark, kind, good, bad):
    actual = evaluate(spark, fields.FORMAT_VALIDATORS[kind], good + bad)
    assert actual == dict.fromkeys(good, True) | dict.fromkeys(bad, False)
