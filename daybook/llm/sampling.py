"""Bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName
from daybook.llm.ids import unused_column_name
from daybook.operators.ordered import top_per_group

_PREFILTER_BUCKETS = 1024


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows of each of a few large groups. Order by a hash to get a sample.

    Each task emits its local top rows. To avoid sending them all to a single reducer, rows are
    first ranked within buckets salted by partition id, and only each bucket's top rows are ranked
    again per group.
    """
    salt_col = unused_column_name(df)
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % _PREFILTER_BUCKETS)
    candidates_df = top_per_group(salted_df, [group_col, salt_col], order_by, n).drop(
        salt_col, "place"
    )
    return top_per_group(candidates_df, [group_col], order_by, n).drop("place")
