"""Pipeline steps that load landed files into warehouse tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.sources.dataset import Dataset
from daybook.sources.deliveries import (
    DELIVERY_KEYS,
    VERSION_COLUMNS,
    validate_records,
    is_data_record,
    parse_landed_rows,
    route_records,
)
from daybook.specs import SHOP_TABLES, Specs
from daybook.warehouse.facts import CHALLENGE_FACT, TRANSACTION_FACT, StoredFact
from daybook.warehouse.loading import load_as_delivered
from daybook.warehouse.queries import create_warehouse


def well_formed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries whose path matches `YYYY-MM-DD/<file>.csv`, with the folder date."""
    deliveries_df = (
        Dataset(spark, folder).landed_records().select(*DELIVERY_KEYS).distinct()
    )
    return route_records(deliveries_df).select(*DELIVERY_KEYS, "folder_day").dropna()


def records_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target table for each data record in a routed file."""
    routed_df = route_records(
        Dataset(spark, folder).landed_records().filter(is_data_record())
    )
    return routed_df.select(*DELIVERY_KEYS, "record_no", "table_name").dropna()


def landed_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid challenge answer files using their declared schema."""
    return parse_landed_rows(
        Dataset(spark, folder).landed_records(), "challenge_logs"
    ).drop(*VERSION_COLUMNS)


def orders_per_stored_month(spark: SparkSession, folder: str) -> DataFrame:
    """Create the orders table and count the rows in each month partition."""
    orders_table = create_warehouse(Dataset(spark, folder), ["transactions"]).table(
        "transactions"
    )
    return (
        orders_table.scan()
        .groupBy("month")
        .agg(*alias_columns(stored_rows=F.count("*")))
    )


def appended_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed search files and return the resulting table."""
    return _load_and_read_table(Dataset(spark, folder), "transformed_search_product")


def overwritten_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the challenge answers with the landed rows and return the resulting table."""
    dataset = Dataset(spark, folder)
    table_name = "challenge_logs"
    warehouse = create_warehouse(dataset, [table_name])
    warehouse.table(table_name).replace(
        parse_landed_rows(dataset.landed_records(), table_name)
    )
    return warehouse.read(table_name)


def products_upserted_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed products into a table without month partitions, keyed on ID only."""
    products_spec = replace(SHOP_TABLES["products"], month_field=None)
    return _load_and_read_table(
        Dataset(spark, folder), "products", {**SHOP_TABLES, "products": products_spec}
    )


def products_upserted_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed products into a month-partitioned table, keyed on ID and creation time."""
    return _load_and_read_table(Dataset(spark, folder), "products")


def incomplete_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction fact rows that are missing a required value."""
    fact = TRANSACTION_FACT
    return fact.rows(Dataset(spark, folder).tables(*fact.inputs)).filter(
        fact.is_incomplete()
    )


def published_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the challenge fact from warehouse tables and return the published table."""
    warehouse = create_warehouse(Dataset(spark, folder), CHALLENGE_FACT.inputs)
    stored_fact = StoredFact(warehouse, CHALLENGE_FACT)
    stored_fact.rebuild()
    return stored_fact.published()


def _load_and_read_table(
    dataset: Dataset, table_name: str, specs: Specs = SHOP_TABLES
) -> DataFrame:
    warehouse = create_warehouse(dataset, [table_name], specs)
    load_as_delivered(
        warehouse, validate_records(dataset.landed_records(), [table_name])
    )
    return warehouse.read(table_name)
