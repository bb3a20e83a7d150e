"""Views over the warehouse tables, used as input to reports and models."""

from pyspark.sql import DataFrame

from daybook.functions.columns import alias_columns
from daybook.functions.times import day_of
from daybook.operators.frames import stack_tables
from daybook.operators.merge import get_latest_records
from daybook.sources.deliveries import VERSION_COLUMNS, lookup_by_table
from daybook.sources.logs import EVENT_FIELDS, EVENT_TABLES
from daybook.warehouse.store import Warehouse


def read_current_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the current snapshot of an entity table: the latest record for each `id`."""
    key = warehouse.specs[name].id_column
    latest_df = get_latest_records(
        warehouse.table(name).read().dropna(subset=key), [key], VERSION_COLUMNS
    )
    return latest_df.drop(*VERSION_COLUMNS).withColumnRenamed(key, "id")


def read_stored_events(warehouse: Warehouse) -> DataFrame:
    """Union the three event tables into activity events with their source table, month and file.

    The files have no entry ids, so `entry_id` is the event's record number within its file.
    """

    def read_event_table(name: str) -> DataFrame:
        fields = alias_columns(**dict(zip(EVENT_FIELDS, warehouse.specs[name].columns)))
        lineage = alias_columns(
            event_month="month", file_path="file_path", entry_id="record_no"
        )
        return warehouse.table(name).scan().select(*lineage, *fields)

    action_by_table = {table: action for action, table in EVENT_TABLES.items()}
    return stack_tables(
        {name: read_event_table(name) for name in action_by_table}
    ).withColumns(
        {
            "action": lookup_by_table(action_by_table, "string"),
            "local_day": day_of("event_time"),
        }
    )
