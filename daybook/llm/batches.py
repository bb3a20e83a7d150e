"""Helpers for passing text to Python UDFs in batches that fit in task memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybook.functions.columns import ColumnOrName, as_column
from daybook.llm.arrays import lengths_to_offsets, is_run_start

SLICE_BYTES = 1 << 18

Texts = Sequence[str | None]


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(as_column(text).cast("string"))


def slices_by_size(sizes: pa.Array) -> list[slice]:
    """Return contiguous row slices whose total size exceeds `SLICE_BYTES` by at most one row."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(is_run_start(offsets // SLICE_BYTES)).tolist(),
        len(sizes),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def split_text_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of `column`. Individual texts are never split."""
    for batch in batches:
        for row_slice in slices_by_size(pc.binary_length(batch[column])):
            yield batch[row_slice]


def map_texts(
    func: Callable[[Texts], Sequence | pa.Array], text: ColumnOrName, result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded batches of complete texts."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices_by_size(pc.binary_length(texts)):
                yield pa.array(func(texts[row_slice].to_pylist()), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(sanitize_utf8(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any column of that name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})
