import pytest
from pyspark.sql import functions as F

from daybook.functions.times import timestamp_literal
from daybook.operators import joins
from daybook.sources.deliveries import validate_records
from daybook.storage import materialize
from daybook.warehouse import fact_delta
from daybook.warehouse.facts import (
    ACCEPTED,
    DECLINED,
    NOT_TAKEN,
    NOT_YET_DONE,
    TRANSACTION_FACT,
    IncompleteFactError,
    StoredFact,
    derive_attempt_states,
)
from daybook.warehouse.store import Warehouse
from tests.builders import at, make_landed_records, make_source_table
from tests.support import bag, data_files
from tests.traffic import (
    PAYLOAD_BYTES,
    generate_payload,
    generate_table,
    measure_shuffle_bytes,
)

ANSWERED = at("2024-06-02")
PROVEN = at("2024-06-01")

SHOP_TABLES = {
    "transactions": [{"id": "t1", "user_id": "u"}, {"id": "no lines", "user_id": "u"}],
    "transaction_items": [
        {"transaction_id": "t1", "product_id": "p", "quantity": 2},
        {
            "transaction_id": "t1",
            "product_id": "p",
            "quantity": 2,
            "deleted_at": PROVEN,
        },
        {"id": "moved", "transaction_id": "t1", "product_id": "unknown", "quantity": 1},
    ],
    "products": [{"id": "p", "price": 1.5}],
    "product_impact_categories": [
        {"id": "a", "product_id": "p"},
        {"id": "b", "product_id": "p", "deleted_at": PROVEN},
        {"id": "c", "product_id": "unknown"},
    ],
}


@pytest.fixture
def stored(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.seed(
        {
            name: make_source_table(spark, name, rows)
            for name, rows in SHOP_TABLES.items()
        }
    )
    fact = StoredFact(warehouse, TRANSACTION_FACT)
    fact.rebuild()
    return fact


def test_rebuild_deduplicates_line_items_and_quarantines_incomplete_rows(stored):
    assert bag(stored.published()) == bag(
        [
            ("t1", "u", None, "p", "a", 1.5, 2, 3.0),
            ("t1", "u", None, "p", "b", 1.5, 2, 3.0),
            ("t1", "u", None, "unknown", None, None, 1, None),
        ]
    )
    assert bag(stored.set_aside()) == bag([("no lines", "u", *[None] * 6)])


def test_strict_rebuild_publishes_all_or_nothing(stored):
    rows_before = bag(stored.published())
    products, orders = map(stored.warehouse.table, ("products", "transactions"))
    products.replace(products.read().withColumn("price", F.lit(9.0)))
    with pytest.raises(IncompleteFactError):
        stored.rebuild(strict=True)
    assert bag(stored.published()) == rows_before

    orders.replace(orders.read().filter("transactions_id = 't1'"))
    stored.rebuild(strict=True)
    assert bag(stored.all_rows(), "price") == {(9.0,): 2, (None,): 1}


def test_incremental_update_can_be_retried_after_post_load_failure(
    spark, stored, monkeypatch
):
    delivery = ("2024-08-26/transaction_items.csv", 0, ["moved,,,,no lines,unknown,1"])
    changes = validate_records(make_landed_records(spark, delivery))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fact_delta, "difference", lambda old, new: 1 / 0)
        fact_delta.update_transaction_fact(stored.warehouse, changes)

    delta = fact_delta.update_transaction_fact(stored.warehouse, changes)
    assert bag(delta, "change_kind", "transactions_id", "product_id") == bag(
        [
            ("removed", "t1", "unknown"),
            ("removed", "no lines", None),
            ("added", "no lines", "unknown"),
        ]
    )
    incremental_result = bag(stored.published()), bag(stored.set_aside())
    stored.rebuild()
    assert incremental_result == (bag(stored.published()), bag(stored.set_aside()))


def test_single_order_update_rewrites_only_one_fact_file(spark, tmp_path):
    orders = [{"user_id": "u"}] * 60
    line_items = [
        {"transaction_id": str(order), "product_id": "p", "quantity": 1}
        for order in range(60)
    ]
    tables = SHOP_TABLES | {"transactions": orders, "transaction_items": line_items}
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.seed(
        {name: make_source_table(spark, name, rows) for name, rows in tables.items()}
    )
    fact = StoredFact(warehouse, TRANSACTION_FACT)
    fact.rebuild()
    old_files = data_files(fact.store.path)

    changed_item = make_landed_records(
        spark, ("2024-08-26/transaction_items.csv", 0, ["7,,,,7,p,5"])
    )
    delta = fact_delta.update_transaction_fact(
        warehouse, validate_records(changed_item)
    )
    assert bag(delta, "change_kind", "quantity") == {("removed", 1): 2, ("added", 5): 2}
    assert (
        bag(fact.published(), "quantity") == {(1,): 118, (5,): 2} and fact.is_current()
    )
    assert (
        len(old_files) > 10
        and len(old_files.items() - data_files(fact.store.path).items()) == 1
    )


def test_derive_attempt_states(spark):
    cases = {
        "declined": (DECLINED, ["1", "2"], [(NOT_TAKEN, ANSWERED)]),
        "waiting": (ACCEPTED, [], [(NOT_YET_DONE, ANSWERED)]),
        "proven": (ACCEPTED, ["3"], [("Pending", PROVEN)]),
        "proof without id": (ACCEPTED, [None], [(NOT_YET_DONE, ANSWERED)]),
        "both kinds": (
            ACCEPTED,
            [None, "4"],
            [(NOT_YET_DONE, ANSWERED), ("Pending", PROVEN)],
        ),
        "undecided": (None, [], [(None, None)]),
        "undecided but proven": ("diterima", [None], [("Pending", PROVEN)]),
        None: (ACCEPTED, ["5"], [(NOT_YET_DONE, ANSWERED)]),
    }
    logs, confirmations, expected = [], [], []
    for user, (status, confirmation_ids, states) in cases.items():
        attempt = {"user_id": user, "challenge_id": "c"}
        logs.append({**attempt, "status": status, "created_at": ANSWERED})
        confirmation = {**attempt, "status": "Pending", "created_at": PROVEN}
        confirmations += [{**confirmation, "id": row_id} for row_id in confirmation_ids]
        expected += [("c", user, *state) for state in states]
    confirmations_df = make_source_table(
        spark, "challenge_confirmations", confirmations
    )
    actual = derive_attempt_states(
        make_source_table(spark, "challenge_logs", logs),
        confirmations_df.withColumnRenamed("id", "challenge_confirmations_id"),
    )
    assert bag(actual) == bag(expected)


def test_attempt_states_avoid_join_explosion_on_hot_key(spark):
    """Joining every log row to every confirmation would produce ten billion rows."""
    events = spark.range(100_000).select(
        F.col("id").cast("string").alias("challenge_confirmations_id"),
        F.lit("c").alias("challenge_id"),
        F.lit("kiosk").alias("user_id"),
        F.lit(ACCEPTED).alias("status"),
        (timestamp_literal(PROVEN) + F.make_dt_interval(secs="id")).alias("created_at"),
    )
    events = materialize(events)
    assert derive_attempt_states(events, events).count() == 100_000


def test_skew_handling_does_not_change_order_or_attempt_facts(
    spark, stored, monkeypatch
):
    events = [
        {
            "user_id": user,
            "challenge_id": "c",
            "status": status,
            "created_at": created_at,
        }
        for user in ("u", "v", None)
        for status in (ACCEPTED, DECLINED, NOT_TAKEN, None)
        for created_at in (ANSWERED, PROVEN, None)
    ]
    logs = make_source_table(spark, "challenge_logs", events * 2)
    confirmations = make_source_table(spark, "challenge_confirmations", events[12:])
    confirmations = confirmations.withColumnRenamed("id", "challenge_confirmations_id")
    expected = bag(derive_attempt_states(logs, confirmations)), bag(stored.all_rows())

    monkeypatch.setattr(joins, "CROWDED_ROWS", 1)
    stored.rebuild()
    assert (
        bag(derive_attempt_states(logs, confirmations)),
        bag(stored.all_rows()),
    ) == expected
    assert max(expected[0].values()) == 1


def test_rebuild_shuffles_line_items_once_by_order_and_once_by_product(spark, tmp_path):
    item_columns = {"transaction_id": F.col("id"), "product_id": generate_payload()}
    tables = {
        name: make_source_table(spark, name, rows) for name, rows in SHOP_TABLES.items()
    } | {
        "transactions": generate_table(spark, "transactions", 2000, user_id=F.lit("u")),
        "transaction_items": generate_table(
            spark, "transaction_items", 2000, **item_columns
        ),
    }
    fact = StoredFact(Warehouse(spark, str(tmp_path)), TRANSACTION_FACT)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fact.replace(TRANSACTION_FACT.rows(tables))
    )
    assert fact.published().count() == 2000
    assert shuffle_bytes < 3 * 2000 * PAYLOAD_BYTES
