"""Read and write UTF-8 CSV with a header row and quotes escaped by doubling.

By default, Spark trims whitespace, escapes quotes with a backslash, ends a record at a quoted line
break and truncates timestamps to milliseconds. The options used here make a round trip lossless,
except that empty strings become null.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files to `path`, overwriting it. An empty DataFrame still produces a header.

    Timestamps are formatted as `YYYY-MM-DD HH:MM:SS`, followed by any fractional seconds.
    """
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    formatted_df = df.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_columns}
    )
    writer = formatted_df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    **options
) -> DataFrame:
    """Read CSV files or folders of part files, failing on any malformed record.

    With a `schema`, fields are matched by position. Without one, column names come from the header
    and all columns are strings, which preserves values such as `0812` and `NA`.
    """
    return spark.read.options(**(_READ_OPTIONS | options)).csv(paths, schema=schema)


def format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()
