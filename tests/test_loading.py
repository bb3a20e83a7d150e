from dataclasses import replace
from pathlib import Path

import pytest

from daybook.sources.deliveries import validate_records
from daybook.specs import SHOP_TABLES, LoadMode, TableSpec, parse_columns
from daybook.steps import storing
from daybook.warehouse import loading, queries
from daybook.warehouse.loading import load_as_delivered, load_latest
from daybook.warehouse.store import Warehouse
from tests.brute_force import table_after_deliveries
from tests.builders import make_landed_records
from tests.support import bag, data_files

SPECS = {
    "notes": TableSpec(
        "notes",
        parse_columns("notes_id, at ts, text, pin"),
        month_field="at",
        withheld=("pin",),
    ),
    "clicks": TableSpec("clicks", parse_columns("at ts, text"), LoadMode.APPEND, "at"),
}
MAY = "2024-05-01 00:00:00"
JUNE = "2024-06-01 00:00:00"

# The PINs are dummy test values, and the deliveries at hour 5 are intentionally malformed.
DELIVERIES = [
    ("2024-08-27/notes.csv", 1, [f"a,{MAY},second day,1", f"b,{JUNE},other month,2"]),
    ("2024-08-26/notes.csv", 2, [f"a,{MAY},first day but late,3"]),
    ("2024-08-28/notes.csv", 5, [f"a,{MAY},unsound,4", "cut"]),
    ("2024-08-26/clicks.csv", 1, [f"{MAY},x", f"{MAY},x"]),
    ("2024-08-26/clicks_0001.csv", 1, [f"{MAY},sibling"]),
    ("2024-08-26/clicks.csv", 3, [f"{JUNE},corrected"]),
    ("2024-08-26/clicks.csv", 5, ["noon,unsound"]),
    ("2024-08-27/clicks.csv", 1, [",withdrawn"]),
    ("2024-08-27/clicks.csv", 4, []),
    ("2024-08-26/carts.csv", 1, ["x"]),
    ("notes.csv", 1, ["x"]),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), SPECS)


def load(policy, warehouse, deliveries):
    return policy(
        warehouse,
        validate_records(
            make_landed_records(warehouse.spark, *deliveries), specs=SPECS
        ),
    )


def texts(warehouse, table) -> list[str]:
    return sorted(row.text for row in warehouse.read(table).collect())


def test_load_as_delivered_upserts_in_arrival_order_and_appends_events(
    spark, warehouse
):
    assert load(load_as_delivered, warehouse, DELIVERIES) == {"notes", "clicks"}
    assert texts(warehouse, "notes") == ["first day but late", "other month"]
    assert texts(warehouse, "clicks") == ["corrected", "sibling", "withdrawn", "x", "x"]
    outcomes = dict(warehouse.load_report().read().groupBy("outcome").count().collect())
    assert outcomes == {"loaded": 7, "unsound": 2, "no_table": 1, "bad_path": 1}
    assert "pin" not in spark.read.parquet(f"{warehouse.root}/notes").columns
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("_staging*"))


def test_rejected_delivery_is_reported_and_rewrites_no_partitions(warehouse):
    load(load_as_delivered, warehouse, DELIVERIES[:1])
    june_files = data_files(f"{warehouse.root}/notes/month=2024-06")
    ambiguous = (
        "2024-08-28/notes.csv",
        6,
        [f"b,{JUNE},one,", f"b,{JUNE},two,", f"c,{JUNE},new,"],
    )
    load(load_as_delivered, warehouse, [DELIVERIES[1], ambiguous])
    assert texts(warehouse, "notes") == ["first day but late", "other month"]
    assert data_files(f"{warehouse.root}/notes/month=2024-06") == june_files
    assert (ambiguous[0], "refused") in bag(
        warehouse.load_report().read(), "file_path", "outcome"
    )


def test_retry_is_idempotent_when_load_fails_before_reporting(warehouse, monkeypatch):
    bad_keys = (
        "2024-08-25/notes.csv",
        0,
        [",,no key,", f"c,{MAY},twin,", f"c,{MAY},twin,"],
    )
    ambiguous = ("2024-08-28/notes.csv", 1, [f"c,{MAY},one,", f"c,{MAY},two,"])
    deliveries = [*DELIVERIES, bad_keys, ambiguous]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading._DeliveryBatch, "report", lambda batch: 1 / 0)
        load(load_as_delivered, warehouse, deliveries)
    for _ in range(2):
        load(load_as_delivered, warehouse, deliveries)
    expected_notes = ["first day but late", "no key", "other month", "twin", "twin"]
    assert texts(warehouse, "notes") == expected_notes
    assert texts(warehouse, "clicks") == ["corrected", "sibling", "withdrawn", "x", "x"]
    outcomes = dict(warehouse.load_report().read().groupBy("outcome").count().collect())
    assert outcomes == {
        "loaded": 8,
        "refused": 1,
        "unsound": 2,
        "no_table": 1,
        "bad_path": 1,
    }


@pytest.mark.parametrize("policy", [load_latest, load_as_delivered])
def test_upsert_rewrites_only_affected_day_partitions(spark, tmp_path, policy):
    warehouse = Warehouse(
        spark, str(tmp_path), {"notes": replace(SPECS["notes"], by_day_from=3)}
    )
    records = [
        f"{key},2024-05-0{day} 10:00:00,old," for day, key in enumerate("abc", start=1)
    ]
    load(policy, warehouse, [("2024-08-26/notes.csv", 1, records)])
    old_files = data_files(f"{warehouse.root}/notes")
    load(
        policy,
        warehouse,
        [("2024-08-27/notes.csv", 2, [records[1].replace("old", "new")])],
    )
    assert texts(warehouse, "notes") == ["new", "old", "old"]
    (rewritten_file,) = (
        old_files.items() - data_files(f"{warehouse.root}/notes").items()
    )
    assert rewritten_file[0].startswith("month=2024-05/day=2024-05-02/")


@pytest.mark.parametrize("hours", [["12345"], ["1", "2345"], ["2345", "1", "12345"]])
def test_load_latest_is_independent_of_load_order_and_batching(warehouse, hours):
    for batch in hours:
        load(
            load_latest,
            warehouse,
            [delivery for delivery in DELIVERIES if str(delivery[1]) in batch],
        )
    assert texts(warehouse, "notes") == ["other month", "second day"]
    assert texts(warehouse, "clicks") == ["corrected", "sibling"]
    assert warehouse.load_report().read().count() == len(DELIVERIES)


@pytest.mark.parametrize(
    ("query", "table", "changes"),
    [
        (
            queries.upsert_by_key,
            "users",
            {"month_field": None, "withheld": ("password",)},
        ),
        (queries.upsert_month_partitioned, "transactions", {}),
        (storing.products_upserted_by_id, "products", {"month_field": None}),
        (storing.products_upserted_by_month, "products", {}),
    ],
)
def test_upserts_match_one_merge_per_delivery(
    spark, awkward_folder, query, table, changes
):
    spec = replace(SHOP_TABLES[table], **changes)
    actual = query(spark, awkward_folder).drop("created_month")
    assert actual.columns == spec.schema.names
    assert bag(actual) == bag(table_after_deliveries(awkward_folder, spec))
