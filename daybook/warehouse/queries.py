"""Run loads and fact builds on a folder of exports. Each populates and reads a new warehouse."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.columns import alias_columns
from daybook.functions.times import day_of
from daybook.operators.frames import union_all
from daybook.operators.joins import join
from daybook.session import run_concurrently
from daybook.sources.dataset import LAST_EXPORTED_DAY, LATER_COPY_DAY, Dataset
from daybook.sources.deliveries import validate_records, parse_landed_rows
from daybook.sources.logs import EVENT_FIELDS
from daybook.specs import SHOP_TABLES, LoadMode, Specs, get_tables_by_load_mode
from daybook.storage import new_temp_path
from daybook.warehouse.drift import reconcile, resync
from daybook.warehouse.fact_delta import update_transaction_fact
from daybook.warehouse.facts import (
    CHALLENGE_FACT,
    FACTS,
    TRANSACTION_FACT,
    Fact,
    StoredFact,
)
from daybook.warehouse.history import (
    with_historical_prices,
    build_change_feed,
    get_latest_entity_rows,
    build_value_history,
)
from daybook.warehouse.loading import load_as_delivered, load_latest
from daybook.warehouse.store import Warehouse
from daybook.warehouse.views import read_stored_events


def fact_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the transaction fact and return both published and quarantined rows."""
    return _rebuild_and_read_fact(Dataset(spark, folder), TRANSACTION_FACT)


def fact_challenge(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the challenge fact and return both published and quarantined rows."""
    return _rebuild_and_read_fact(Dataset(spark, folder), CHALLENGE_FACT)


def fact_required_check(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each fact only if no required value is null, and return the validation reports."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset)

    def validate_and_publish(fact: Fact) -> DataFrame:
        return StoredFact(warehouse, fact).replace_if_complete(
            fact.rows(dataset.tables(*fact.inputs))
        )

    return union_all(run_concurrently(spark, validate_and_publish, FACTS))


def fact_transaction_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transaction fact, update it from the landed files and return the changed rows."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset, TRANSACTION_FACT.inputs)
    StoredFact(warehouse, TRANSACTION_FACT).rebuild()
    changes = validate_records(dataset.landed_records(), TRANSACTION_FACT.inputs)
    return update_transaction_fact(warehouse, changes)


def month_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write line items partitioned by creation month and return them with their partition month."""
    warehouse = create_warehouse(Dataset(spark, folder), ["transaction_items"])
    return _read_with_month(warehouse, "transaction_items")


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed users by ID alone into a table that excludes passwords."""
    dataset = Dataset(spark, folder)
    users_spec = replace(SHOP_TABLES["users"], month_field=None, withheld=("password",))
    warehouse = create_warehouse(
        dataset, ["users"], {**SHOP_TABLES, "users": users_spec}
    )
    load_as_delivered(warehouse, validate_records(dataset.landed_records(), ["users"]))
    return warehouse.read("users")


def upsert_month_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed orders into a month-partitioned table and return all stored orders."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset, ["transactions"])
    load_as_delivered(
        warehouse, validate_records(dataset.landed_records(), ["transactions"])
    )
    return _read_with_month(warehouse, "transactions")


def load_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append all landed event files and return every stored event with its partition month."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset)
    events = validate_records(
        dataset.landed_records(), get_tables_by_load_mode(LoadMode.APPEND)
    )
    load_as_delivered(warehouse, events)
    return read_stored_events(warehouse).select(
        "table_name", "event_month", *EVENT_FIELDS
    )


def landed_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change type and changed columns for each landed order record."""
    dataset = Dataset(spark, folder)
    landed_df = parse_landed_rows(dataset.landed_records(), "transactions")
    return build_change_feed(
        dataset.table("transactions"), landed_df, SHOP_TABLES["transactions"]
    )


def product_price_history(
    spark: SparkSession, folder: str, snapshot_date: date = LAST_EXPORTED_DAY
) -> DataFrame:
    """Build each product's SCD Type 2 price history from the database snapshot and daily files."""
    dataset = Dataset(spark, folder)
    products = dataset.table("products")
    landed_df = parse_landed_rows(dataset.landed_records(), "products")
    return build_value_history(
        products, snapshot_date, landed_df, SHOP_TABLES["products"], "price"
    )


def sales_at_historical_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line item's amount at both the order-date price and the current price."""
    dataset = Dataset(spark, folder)

    def read_latest_rows(name: str, *columns: str) -> DataFrame:
        landed_df = parse_landed_rows(dataset.landed_records(), name)
        return get_latest_entity_rows(
            dataset.table(name), landed_df, SHOP_TABLES[name], *columns
        )

    line_items = read_latest_rows(
        "transaction_items", "transaction_id", "product_id", "quantity"
    )
    line_items = line_items.withColumnRenamed("transaction_id", "transactions_id")
    orders = read_latest_rows("transactions", "created_at")
    order_dates = orders.select(
        "transactions_id", day_of("created_at").alias("order_date")
    )
    history = product_price_history(spark, folder)
    return with_historical_prices(
        join(line_items, order_dates, "transactions_id"), history, dataset.past_prices()
    )


def warehouse_source_reconciliation(
    spark: SparkSession, folder: str, snapshot_date: date = LATER_COPY_DAY
) -> DataFrame:
    """Load the landed files and return the IDs whose rows differ from a later database snapshot."""
    dataset = Dataset(spark, folder)
    return reconcile(
        _create_loaded_warehouse(dataset), dataset.later_tables(), snapshot_date
    )


def warehouse_resync(
    spark: SparkSession, folder: str, snapshot_date: date = LATER_COPY_DAY
) -> DataFrame:
    """Load the landed files, resync every table from a later snapshot and return repair counts."""
    dataset = Dataset(spark, folder)
    return resync(
        _create_loaded_warehouse(dataset), dataset.later_tables(), snapshot_date
    )


def create_warehouse(
    dataset: Dataset, seed_tables: Collection[str] = (), specs: Specs = SHOP_TABLES
) -> Warehouse:
    """Create a temporary warehouse, seeded with the `seed_tables` that exist in the database."""
    warehouse = Warehouse(
        dataset.spark, new_temp_path(dataset.spark, "warehouse"), specs
    )
    warehouse.seed(
        {
            name: dataset.table(name)
            for name in dataset.table_names()
            if name in seed_tables
        }
    )
    return warehouse


def _create_loaded_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = create_warehouse(dataset, dataset.table_names())
    load_latest(
        warehouse, validate_records(dataset.landed_records(), dataset.table_names())
    )
    return warehouse


def _rebuild_and_read_fact(dataset: Dataset, fact: Fact) -> DataFrame:
    stored_fact = StoredFact(create_warehouse(dataset), fact)
    stored_fact.replace(fact.rows(dataset.tables(*fact.inputs)))
    return stored_fact.all_rows()


def _read_with_month(warehouse: Warehouse, table_name: str) -> DataFrame:
    columns = warehouse.specs[table_name].schema.names
    return (
        warehouse.table(table_name)
        .scan()
        .select(*columns, *alias_columns(created_month="month"))
    )
