"""Infer column types for CSV files that have no declared schema.

Each column gets the first of `bigint`, `double` and `ts` that matches all its values, falling back
to `string` if none matches or the column has no values. Spark's built-in inference would produce
32-bit integers and timestamps that depend on the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import quoted
from daybook.functions.fields import FORMAT_VALIDATORS
from daybook.sources.deliveries import (
    DELIVERY_KEYS,
    is_data_record,
    route_records,
    with_parsed_fields,
)
from daybook.specs import COLUMN_TYPES


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer column types, returning one row per header field of each delivery with a valid path.

    Only records with valid quoting and the same field count as the header are considered. Grouping
    by field count finds them in one pass, without joining each record to its header.
    """
    parsed_df = with_parsed_fields(route_records(records).dropna(subset="folder_day"))
    exploded_df = parsed_df.withColumn("width", F.array_size("fields")).select(
        *DELIVERY_KEYS,
        "record_no",
        "width",
        F.posexplode("fields").alias("position", "field")
    )
    value = F.when(is_data_record(), F.col("field"))
    column_stats = exploded_df.groupBy(*DELIVERY_KEYS, "width", "position").agg(
        F.some(~is_data_record()).alias("in_header"),
        F.max(F.when(~is_data_record(), F.col("field"))).alias("column_name"),
        F.count(value).alias("filled_values"),
        _infer_narrowest_type(value).alias("inferred_type"),
    )
    field_no = (F.col("position") + 1).alias("field_no")
    return column_stats.filter("in_header").select(
        *DELIVERY_KEYS, field_no, "column_name", "filled_values", "inferred_type"
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns, such as those from `read_csv` without a schema, to inferred types."""
    columns = [F.col(quoted(name)) for name in df.columns]
    exploded_df = df.select(F.posexplode(F.array(*columns)).alias("position", "field"))
    type_names = dict(
        exploded_df.groupBy("position")
        .agg(_infer_narrowest_type(F.col("field")))
        .collect()
    )
    dtypes = [
        COLUMN_TYPES[type_names.get(position, "string")]
        for position in range(len(columns))
    ]
    return df.select(*[column.cast(dtype) for column, dtype in zip(columns, dtypes)])


def _infer_narrowest_type(value: Column) -> Column:
    candidate_types = [
        F.when(F.every(F.when(value.isNotNull(), validator(value))), type_name)
        for type_name, validator in FORMAT_VALIDATORS.items()
    ]
    return F.coalesce(*candidate_types, F.lit("string"))
