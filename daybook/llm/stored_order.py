"""Global prefix sums and row numbers, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import quoted
from daybook.llm.ids import unused_column_name
from daybook.operators.ordered import with_running_aggregates
from daybook.storage import Stage, materialize


def exclusive_prefix_sum(
    df: DataFrame, column: str, order_by: Sequence[str]
) -> DataFrame:
    """Replace `column` with its sum over all preceding rows by `order_by`, which must have no ties.

    Rows are range-partitioned and each partition is summed separately. The result is materialised,
    so Spark knows its actual size when choosing a join strategy. Empty input gives empty output.
    """
    partition_col = unused_column_name(df)
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        partition_col, F.spark_partition_id()
    )
    with Stage.temporary(df.sparkSession) as stage:
        partitioned_df = stage.keep(partitioned_df)
        summed_df = with_running_aggregates(
            partitioned_df,
            {column: F.sum},
            [],
            order_by,
            F.col(partition_col),
            inclusive=False,
        )
        return materialize(summed_df.drop(partition_col).fillna({column: 0}))


def with_stored_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number, ordered by Parquet file path and position within the file.

    Spark reads files in its own order, so a downstream job would otherwise lose the sort order. The
    number is null if the source is not Parquet. Rows are joined to their file's starting offset, so
    they are shuffled only if the list of files is too large for Spark to broadcast.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return df.withColumn(output_col, F.lit(None).cast("long"))

    path_col, index_col, offset_col = (
        unused_column_name(df) + suffix for suffix in ("path", "place", "first")
    )
    indexed_df = df.select(
        "*",
        metadata["file_path"].alias(path_col),
        metadata["row_index"].alias(index_col),
    )
    offsets_df = exclusive_prefix_sum(
        indexed_df.groupBy(path_col).agg(F.count("*").alias(offset_col)),
        offset_col,
        [path_col],
    )
    other_cols = [
        quoted(name) for name in df.columns if name.lower() != output_col.lower()
    ]
    row_number = (F.col(offset_col) + F.col(index_col)).alias(output_col)
    return indexed_df.join(offsets_df, path_col).select(*other_cols, row_number)
