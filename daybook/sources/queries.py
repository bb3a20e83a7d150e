"""Queries that run the readers and writers against a folder of exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import midnight
from daybook.operators.changes import snapshot_at
from daybook.sources import deliveries, logs
from daybook.sources.csv_files import read_csv, write_csv
from daybook.sources.dataset import FIRST_RUN_DAY, Dataset
from daybook.sources.quarantine import read_with_quarantine
from daybook.sources.type_inference import infer_column_types
from daybook.storage import new_temp_path

_FIRST_CUTOFF = midnight(FIRST_RUN_DAY)


def snapshot_at_cutoff(
    spark: SparkSession, folder: str, cutoff: datetime = _FIRST_CUTOFF
) -> DataFrame:
    """Return the raw orders that were created or updated by `cutoff`."""
    return snapshot_at(Dataset(spark, folder).table("transactions"), cutoff)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the product catalog as CSV and read it back with its original schema."""
    products = Dataset(spark, folder).table("products")
    path = f"{new_temp_path(spark, 'export')}/products.csv"
    write_csv(products, path)
    return read_csv(spark, path, products.schema)


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type for each column of each landed file."""
    return infer_column_types(Dataset(spark, folder).landed_records())


def csv_declared_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed order record with its typed values or its quarantine reason."""
    records = Dataset(spark, folder).landed_records()
    return read_with_quarantine(
        records, "transactions", new_temp_path(spark, "quarantine")
    )


def route_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's target table and load mode, or the reason it cannot be routed."""
    records = Dataset(spark, folder).landed_records()
    files = records.groupBy(*deliveries.DELIVERY_KEYS).agg(
        F.count_if(deliveries.is_data_record()).alias("data_records")
    )
    outcome = deliveries.routing_outcome().alias("outcome")
    return deliveries.route_records(files).select(
        *deliveries.DELIVERY_KEYS, "folder_day", "table_name", outcome, "data_records"
    )


def log_marked_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all marked log messages with their local time and fields, regardless of action."""
    messages = logs.parse_marked_messages(Dataset(spark, folder).log_entries())
    return messages.select(
        "entry_id",
        "local_day",
        "event_time",
        "message",
        "user_id",
        "action",
        "argument",
    )
