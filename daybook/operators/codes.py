"""Integer encoding of long ids, for jobs that shuffle the same ids many times."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import join
from daybook.storage import materialize


class OrdinalEncoder:
    """Map the distinct values of a single-column DataFrame to order-preserving integer codes.

    Null has no code, so encoding drops rows with a null value.
    """

    def __init__(
        self, values: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize
    ):
        sorted_values = (
            values.toDF("_value").filter("_value IS NOT NULL").distinct().sort("_value")
        )
        self._entries = keep(
            sorted_values.withColumn("_code", F.monotonically_increasing_id())
        )

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        return self._swap(df, column, "_value", "_code")

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        return self._swap(df, column, "_code", "_value")

    def _swap(
        self, df: DataFrame, column: str, from_column: str, to_column: str
    ) -> DataFrame:
        joined = join(df, self._entries.withColumnRenamed(from_column, column), column)
        return joined.withColumn(column, F.col(to_column)).drop(to_column)
