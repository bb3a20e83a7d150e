"""Incrementally update the transaction fact by recomputing orders affected by landed changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.frames import union_all
from daybook.operators.merge import ROW_LOCATION
from daybook.operators.sieve import bloom_semi_join
from daybook.sources.deliveries import sound_rows
from daybook.storage import HIGH_COMPRESSION_CODEC, Stage
from daybook.warehouse.facts import TRANSACTION_FACT, StoredFact
from daybook.warehouse.loading import load_latest
from daybook.warehouse.store import Warehouse
from daybook.warehouse.table import Table, publish

ADDED, REMOVED = "added", "removed"

# Order and line item columns used by the fact. The order ID must come first.
_ORDER_COLUMNS = {
    "transactions": ("transactions_id", "user_id", "voucher_id"),
    "transaction_items": ("transaction_id", "product_id", "quantity"),
}


def update_transaction_fact(warehouse: Warehouse, validated_df: DataFrame) -> DataFrame:
    """Load validated records, update the stored fact and return the changed rows.

    Affected order IDs are persisted before the load overwrites the values that reference them,
    and are cleared last, so a run interrupted in between is safe to retry. Only fact partitions
    with changed rows are rewritten.
    """
    spark = warehouse.spark
    root = f"{warehouse.root}/{TRANSACTION_FACT.spec.name}"
    stored_fact = StoredFact(warehouse, TRANSACTION_FACT)
    pending_table = Table(spark, f"{root}_pending", "transactions_id string")
    if not stored_fact.exists():
        stored_fact.rebuild()
    was_current = stored_fact.is_current()

    with Stage.temporary(spark, HIGH_COMPRESSION_CODEC) as stage:
        validated_df = stage.keep(validated_df.drop("csv_record"), ["table_name"])
        changes = {
            name: sound_rows(validated_df, warehouse.specs[name])
            for name in TRANSACTION_FACT.inputs
        }
        pending_table.append(_find_affected_orders(warehouse, changes))
        load_latest(warehouse, validated_df)

        affected_ids = pending_table.read()
        old_df = bloom_semi_join(
            stored_fact.located(), affected_ids, ["transactions_id"], nulls_match=True
        )
        new_df = _build_fact_for_orders(affected_ids, warehouse, stage)
        edit = stored_fact.store.edit(difference(old_df, new_df), stage)
        change_kind = (
            F.when(F.col(ROW_LOCATION).isNull(), ADDED)
            .otherwise(REMOVED)
            .alias("change_kind")
        )
        delta_df = publish(
            edit.edits.select(change_kind, *new_df.columns), f"{root}_delta"
        )
        edit.commit()

    if was_current:
        stored_fact.mark_current()
    pending_table.replace(affected_ids.limit(0))
    return delta_df


def _find_affected_orders(
    warehouse: Warehouse, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return order IDs affected by changes to orders, line items, products or category links."""

    def get_old_and_new_values(name: str, column: str) -> DataFrame:
        key = warehouse.specs[name].key
        old_df = bloom_semi_join(
            warehouse.read(name), changes[name], key, nulls_match=True
        )
        return old_df.select(column).union(changes[name].select(column))

    product_ids = get_old_and_new_values(
        "product_impact_categories", "product_id"
    ).union(changes["products"].select("products_id"))
    line_items = warehouse.read("transaction_items")
    return (
        changes["transactions"]
        .select("transactions_id")
        .union(get_old_and_new_values("transaction_items", "transaction_id"))
        .union(
            bloom_semi_join(line_items, product_ids, ["product_id"]).select(
                "transaction_id"
            )
        )
        .distinct()
    )


def _build_fact_for_orders(
    orders: DataFrame, warehouse: Warehouse, stage: Stage
) -> DataFrame:
    """Build fact rows for `orders`. Orders and line items are read twice, so both are staged."""
    tables = {name: warehouse.read(name) for name in TRANSACTION_FACT.inputs}
    for name, (key, *value_columns) in _ORDER_COLUMNS.items():
        df = tables[name].select(key, *value_columns)
        tables[name] = stage.keep(
            bloom_semi_join(df, orders.toDF(key), [key], nulls_match=True)
        )
    return TRANSACTION_FACT.rows(tables)


def difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts and deletes that turn `old_df` into `new_df`. Both must be deduplicated.

    Map-side aggregation would not reduce either input, so rows are repartitioned before grouping.
    Rows of the same line item are co-located, so their repeated IDs compress well in the shuffle.
    """
    combined = union_all([old_df, new_df]).repartition("transactions_id", "product_id")
    combined = combined.groupBy(*new_df.columns).agg(
        F.max(ROW_LOCATION).alias(ROW_LOCATION), F.count("*")
    )
    return (
        combined.toDF(*new_df.columns, ROW_LOCATION, "_sides")
        .filter("_sides = 1")
        .drop("_sides")
    )
