"""Building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from daybook.functions.columns import alias_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, adding a leading `table_name` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(1).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small config or metadata DataFrame without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into a downstream filter once per reference.
    Spark cannot do that with the output of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def fill_missing_days(series: DataFrame, day_column: str) -> DataFrame:
    """Fill gaps in a daily series with zeros. At one row per day, it fits in a single partition."""
    fill_end = F.coalesce(
        F.date_sub(F.lead(day_column).over(Window.orderBy(day_column)), 1), day_column
    )
    days = series.withColumn("_last", fill_end).withColumn(
        "_day", F.explode(F.sequence(day_column, "_last"))
    )
    measures = [
        F.when(F.col("_day") == F.col(day_column), F.col(name)).otherwise(0).alias(name)
        for name in series.columns
        if name != day_column
    ]
    return days.select(F.col("_day").alias(day_column), *measures)
