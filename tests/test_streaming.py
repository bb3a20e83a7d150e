"""Tests for the streaming jobs: late data, restarts and replays."""

import time
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daybook.sources.dataset import Dataset
from daybook.sql_checks import load_statement
from daybook.streaming.activity import EventTables, HourlyActivity
from daybook.streaming.arrivals import RecordLoader
from daybook.streaming.challenges import ProofMatcher, union_attempt_steps
from daybook.streaming.orders import OrderTotals
from daybook.streaming.runner import catch_up
from daybook.streaming.visits import LiveSessions
from daybook.warehouse.facts import (
    ACCEPTED,
    CHALLENGE_FACT,
    TRANSACTION_FACT,
    StoredFact,
)
from daybook.warehouse.queries import create_warehouse
from daybook.warehouse.store import Warehouse
from tests.builders import (
    activity,
    at,
    make_landed_records,
    log_entries,
    make_source_table,
)
from tests.support import assert_matches_sql, bag, data_files

EARLY_EVENTS = [
    activity(1, "2024-06-16 23:30", "u OPEN-PRODUCT p1"),
    activity(2, "2024-06-17 00:30", "u OPEN-PRODUCT p1"),
    activity(3, "2024-06-17 01:00:01", "u OPEN-PRODUCT"),
    activity(4, "2024-06-17 00:30", "v SEARCH-PRODUCT bag"),
]
LATE_EVENTS = [
    activity(5, "2024-06-17 00:00", "u OPEN-PRODUCT p2", received="2024-08-01"),
    EARLY_EVENTS[1],
]


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to a stream and restart a job on it. With `crash`, the batch is applied twice."""

    def append_and_run(job, df, crash=False):
        df.write.parquet(f"{tmp_path}/inbox", "append")
        stream = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
        if crash:
            with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                catch_up(
                    stream, lambda batch: job(batch) or 1 / 0, f"{tmp_path}/progress"
                )
        catch_up(stream, job, f"{tmp_path}/progress")

    return append_and_run


def test_restart_resumes_from_checkpoint(spark, feed):
    batch_sizes = []
    for row_count in (3, 2):
        feed(lambda batch: batch_sizes.append(batch.count()), spark.range(row_count))
    assert batch_sizes == [3, 2]


def test_log_entries_are_written_exactly_once(spark, feed, tmp_path):
    job = EventTables(spark, f"{tmp_path}/tables")
    feed(job, log_entries(spark, EARLY_EVENTS * 2))
    feed(job, log_entries(spark, LATE_EVENTS), crash=True)
    assert sorted(row.entry_id for row in job.read().collect()) == list("12345")
    assert job.tables["transformed_search_product"].partitions() == [
        "month=2024-06/day=2024-06-17"
    ]


def test_late_event_updates_hourly_aggregate(spark, feed, tmp_path):
    job = HourlyActivity(spark, f"{tmp_path}/tables")
    feed(job, log_entries(spark, EARLY_EVENTS))
    feed(job, log_entries(spark, LATE_EVENTS), crash=True)
    assert bag(job.hours.read()) == bag(
        [
            (at("2024-06-16 23:00"), "OPEN-PRODUCT", 1, 1),
            (at("2024-06-17 00:00"), "OPEN-PRODUCT", 2, 1),
            (at("2024-06-17 00:00"), "SEARCH-PRODUCT", 1, 1),
            (at("2024-06-17 01:00"), "OPEN-PRODUCT", 1, 1),
        ]
    )


def test_late_event_merges_sessions_across_week_boundary(spark, feed, tmp_path):
    job = LiveSessions(spark, f"{tmp_path}/tables")
    job(log_entries(spark, []))
    feed(job, log_entries(spark, EARLY_EVENTS))
    assert job.sessions.read().count() == 4
    feed(job, log_entries(spark, LATE_EVENTS), crash=True)
    assert bag(job.sessions.read()) == bag(
        [
            ("u", at("2024-06-16 23:30"), at("2024-06-17 00:30"), 3, 2),
            ("u", at("2024-06-17 01:00:01"), at("2024-06-17 01:00:01"), 1, 0),
            ("v", at("2024-06-17 00:30"), at("2024-06-17 00:30"), 1, 0),
        ]
    )


def test_long_running_session_extends_without_reading_old_event_partitions(
    spark, tmp_path
):
    def make_daily_entries(day: int):
        times = [
            at("2024-06-14") + timedelta(days=day, minutes=30 * step)
            for step in range(48)
        ]
        messages = [f"kiosk OPEN-PRODUCT p{day + step % 2}" for step in range(48)]
        return log_entries(
            spark, map(activity, count(48 * day), map(str, times), messages)
        )

    job = LiveSessions(spark, str(tmp_path))
    job(make_daily_entries(0).union(make_daily_entries(1)).union(make_daily_entries(3)))
    # Corrupt the existing event partitions so that rereading any of them fails.
    for file in tmp_path.glob("events/*/*.parquet"):
        file.write_bytes(b"unreadable")
    job(make_daily_entries(2))
    expected = ("kiosk", at("2024-06-14"), at("2024-06-17 23:30"), 4 * 48, 5)
    assert bag(job.sessions.read()) == bag([expected])


def test_late_event_rewrites_only_nearby_session_partitions(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    events = [
        activity(day, f"2024-06-{day} 12:00", "u OPEN-PRODUCT p")
        for day in (17, 19, 21, 28)
    ]
    job(log_entries(spark, events))
    unaffected_files = {
        name: mtime
        for name, mtime in data_files(job.sessions.path).items()
        if "-19/" not in name
    }
    # Corrupt the partial sessions of all other days so that reading them fails.
    for file in tmp_path.glob("parts/*[!9]/*.parquet"):
        file.write_bytes(b"unreadable")
    job(log_entries(spark, [activity(1, "2024-06-19 12:10", "u OPEN-PRODUCT q")]))
    assert bag(job.sessions.read(), "event_count") == {(1,): 3, (2,): 1}
    assert (
        len(unaffected_files) == 3
        and unaffected_files.items() < data_files(job.sessions.path).items()
    )


def test_sessions_are_independent_of_batch_boundaries(spark, awkward_folder, tmp_path):
    entries = Dataset(spark, awkward_folder).log_entries()
    job = LiveSessions(spark, str(tmp_path))
    for batch_index in range(3):
        job(entries.filter(F.col("entry_id") % 3 == batch_index))
    expected_sql = f"""
        SELECT user_id, session_start, max(event_time) AS session_end,
            count(DISTINCT entry_id) AS event_count,
            count(DISTINCT argument) FILTER (action = 'OPEN-PRODUCT') AS products_opened
        FROM ({load_statement("session_events")}) GROUP BY ALL
    """
    assert_matches_sql(job.sessions.read(), awkward_folder, expected_sql)


def test_proofs_match_acceptances_regardless_of_arrival_order(spark, feed, tmp_path):
    start = at("2024-06-15 12:00:00.5")

    def make_attempt_steps(acceptances: dict, proofs: dict):
        tables = [
            [
                {
                    "id": row_id,
                    "user_id": row_id[0],
                    "challenge_id": "c",
                    "status": ACCEPTED,
                }
                | {"created_at": start + offset}
                for row_id, offset in offsets_by_id.items()
            ]
            for offsets_by_id in (acceptances, proofs)
        ]
        names = ("challenge_logs", "challenge_confirmations")
        return union_attempt_steps(
            *[make_source_table(spark, *table) for table in zip(names, tables)]
        )

    no_delay = timedelta()
    max_delay = timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    job = ProofMatcher(spark, f"{tmp_path}/tables")
    id_columns = ("challenge_logs_id", "confirmation_id")
    feed(
        job, make_attempt_steps({"u": no_delay, "w": no_delay}, {"v at once": no_delay})
    )
    assert bag(job.matches.read(), *id_columns) == bag([("u", None), ("w", None)])

    proofs = {
        "u at limit": max_delay,
        "w too late": max_delay + epsilon,
        "w too early": -epsilon,
    }
    feed(
        job,
        make_attempt_steps({"v": no_delay}, proofs | {"v at once": no_delay}),
        crash=True,
    )
    expected = [("u", "u at limit"), ("v", "v at once"), ("w", None)]
    assert bag(job.matches.read(), *id_columns) == bag(expected)


def test_updated_order_moves_between_aggregate_groups(spark, feed, tmp_path):
    def make_order_updates(day: str, month: str, status: str):
        records = [
            f"{key},{month}-01 00:00:00,,,,,,7.5,{status},,," for key in ("moves", "")
        ]
        return make_landed_records(spark, (f"{day}/transactions.csv", 0, records))

    job = OrderTotals(spark, f"{tmp_path}/tables")
    orders = [
        {"id": "moves", "created_at": at("2024-05-01"), "total": 5.0},
        {"id": "stays"},
    ] * 2
    job.seed(make_source_table(spark, "transactions", orders))
    assert bag(job.totals.read()) == bag(
        [("2024-05", None, 1, 5.0), (None, None, 1, 0.0)]
    )
    feed(job, make_order_updates("2024-08-27", "2024-06", "paid"), crash=True)
    feed(job, make_order_updates("2024-08-26", "2024-07", "outdated"))
    assert bag(job.totals.read()) == bag(
        [("2024-06", "paid", 1, 7.5), (None, None, 1, 0.0)]
    )


@pytest.mark.parametrize(
    ("fact", "sql"),
    [
        (TRANSACTION_FACT, "latest_transaction_fact"),
        (CHALLENGE_FACT, "latest_challenge_fact"),
    ],
)
def test_fact_table_is_correct_when_batches_arrive_out_of_order(
    spark, awkward_folder, tmp_path, fact, sql
):
    dataset = Dataset(spark, awkward_folder)
    records = dataset.landed_records()
    job = RecordLoader(create_warehouse(dataset, fact.inputs), fact.inputs, [fact])
    for hour in (12, 0):
        records.filter(F.hour("arrived_at") == hour).write.parquet(
            f"{tmp_path}/inbox", "append"
        )
        stream = spark.readStream.schema(records.schema).parquet(f"{tmp_path}/inbox")
        job.catch_up(stream, f"{tmp_path}/progress")
    assert_matches_sql(
        StoredFact(job.warehouse, fact).all_rows(), awkward_folder, load_statement(sql)
    )


def test_multiple_batches_trigger_one_rebuild_per_fact_after_crash(
    spark, tmp_path, monkeypatch
):
    csv_by_table = {
        "transactions": "t,,,,,u,,,,,,",
        "transaction_items": "i,,,,t,p,2",
        "carts": "x",
    }
    csv_by_table |= {"products": "p,,,,,,1.5,,", "transformed_open_product": ",u,p"}
    for name, record in csv_by_table.items():
        records = make_landed_records(spark, (f"2024-08-26/{name}.csv", 0, [record]))
        records.coalesce(1).write.parquet(f"{tmp_path}/inbox", "append")
    reader = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 2)
    job = RecordLoader(Warehouse(spark, f"{tmp_path}/warehouse"))

    def run_job(mock_rebuild) -> None:
        monkeypatch.setattr(StoredFact, "rebuild", mock_rebuild)
        job.catch_up(reader.parquet(f"{tmp_path}/inbox"), f"{tmp_path}/progress")

    original_rebuild = StoredFact.rebuild
    rebuilt_tables = []
    with pytest.raises(ZeroDivisionError):
        run_job(lambda table: 1 / 0)
    for _ in range(2):
        run_job(
            lambda table: rebuilt_tables.append(table.fact.spec.name)
            or original_rebuild(table)
        )
    assert sorted(rebuilt_tables) == ["challenge_fact_table", "transaction_fact_table"]
    published_df = StoredFact(job.warehouse, TRANSACTION_FACT).published()
    assert bag(published_df) == bag([("t", "u", None, "p", None, 1.5, 2, 3.0)])
    assert bag(job.warehouse.load_report().read(), "outcome") == {
        ("loaded",): 4,
        ("no_table",): 1,
    }
