"""Quarantine invalid records in landed files so that they do not block the valid ones."""

from pyspark.sql import DataFrame

from daybook.sources.deliveries import (
    DELIVERY_KEYS,
    validate_records,
    cast_declared_columns,
    is_data_record,
)
from daybook.specs import SHOP_TABLES, Specs


def read_with_quarantine(
    records: DataFrame, table: str, quarantine_path: str, specs: Specs = SHOP_TABLES
) -> DataFrame:
    """Return a table's data records, with typed values if valid or a `problem` if invalid.

    Invalid records are also written, with their raw text, to a new Parquet folder at
    `quarantine_path`.
    """
    metadata_columns = [*DELIVERY_KEYS, "record_no", "problem"]
    validated_df = validate_records(records, [table], specs).filter(is_data_record())
    validated_df.dropna(subset="problem").select(
        *metadata_columns, "csv_record"
    ).write.parquet(quarantine_path)
    return validated_df.select(*metadata_columns, *cast_declared_columns(specs[table]))
