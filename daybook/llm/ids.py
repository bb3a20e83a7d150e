"""Shared id handling for operators that compare rows with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName


def deduplicate_by_id(
    df: DataFrame, id_column: str, *order_by: ColumnOrName
) -> DataFrame:
    """Keep the first row for each id according to `order_by`, dropping rows with a null id.

    Spark keeps one row per id in each task before the shuffle, so hot ids do not cause skew.
    """
    row_num = F.row_number().over(Window.partitionBy(id_column).orderBy(*order_by))
    ranked = df.filter(F.col(id_column).isNotNull()).select(
        "*", row_num.alias(unused_column_name(df))
    )
    return ranked.filter(F.col(ranked.columns[-1]) == 1).drop(ranked.columns[-1])


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (max(map(len, df.columns)) + 1)
