"""Table profiling: null and duplicate counts."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import quoted, total

COPY_COUNT = "_copies"


def count_copies(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in `COPY_COUNT`. Nulls compare equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(COPY_COUNT))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary of total, distinct and duplicate row counts."""
    return count_copies(df).agg(
        total(COPY_COUNT).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(F.col(COPY_COUNT) - 1).alias("duplicate_rows"),
        F.zeroifnull(F.max(COPY_COUNT)).alias("max_copies"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count` and `null_count` for every column in a single scan."""
    return profile(df.withColumn(COPY_COUNT, F.lit(1))).drop("duplicate_rows")


def profile(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row, duplicate and null counts per group and column from `count_copies` output.

    This lets a job that already deduplicates build its profile without rereading the source.
    """
    dtypes = {
        name: dtype for name, dtype in counted.dtypes if name not in (*by, COPY_COUNT)
    }
    null_count_exprs = {
        name: f"coalesce(sum(if({_is_missing(name, dtype)}, {COPY_COUNT}, 0)), 0)"
        for name, dtype in dtypes.items()
    }
    totals = counted.groupBy(*by).agg(
        total(COPY_COUNT).alias("row_count"),
        total(F.col(COPY_COUNT) - 1).alias("duplicate_rows"),
        build_aggregate_map(null_count_exprs).alias("nulls"),
    )
    return totals.select(
        "*", F.explode("nulls").alias("column_name", "null_count")
    ).select(*by, "column_name", "row_count", "duplicate_rows", "null_count")


def build_aggregate_map(aggregates: Mapping[str, str]) -> Column:
    """Build a map from each column name to the result of its SQL aggregate expression."""
    names = F.from_json(F.lit(json.dumps(list(aggregates))), "array<string>")
    return F.map_from_arrays(names, F.expr(f"array({', '.join(aggregates.values())})"))


def _is_missing(name: str, dtype: str) -> str:
    """Return a SQL predicate that matches null, or NaN in a floating-point column."""
    column = quoted(name)
    return f"{column} IS NULL" + (
        f" OR isnan({column})" if dtype in ("float", "double") else ""
    )
