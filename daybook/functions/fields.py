"""Strict CSV record parsing and format validation for typed fields.

Spark's CSV parser tolerates malformed quoting, and its casts accept padded numbers and partial
dates. Loads must reject these values, so this module applies stricter rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column
from daybook.functions.text import null_if_any

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_BIGINT_PATTERN = r"\A-?\d+\z"
_DOUBLE_PATTERN = r"\A-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def split_record(record: ColumnOrName) -> Column:
    """Parse a CSV record into unquoted fields, or return null if its quoting is malformed.

    Empty fields become null.
    """
    record = as_column(record)
    matched_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    raw_fields = F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), matched_fields
    )
    return F.transform(raw_fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_any(F.when(field.startswith('"'), unquoted).otherwise(field), "")


def is_bigint(field: Column) -> Column:
    return field.rlike(_BIGINT_PATTERN) & field.try_cast("bigint").isNotNull()


def is_double(field: Column) -> Column:
    return field.rlike(_DOUBLE_PATTERN) & (
        F.abs(field.try_cast("double")) < float("inf")
    )


def is_time(field: Column) -> Column:
    return field.rlike(_TIMESTAMP_PATTERN) & field.try_cast("timestamp_ntz").isNotNull()


# Ordered from narrowest to widest type. Strings need no validator, as any text is valid.
FORMAT_VALIDATORS = {"bigint": is_bigint, "double": is_double, "ts": is_time}


def has_invalid_format(field: Column, column_type: Column) -> Column:
    """Check whether a field is non-null and has an invalid format for `column_type`."""
    is_invalid = F.when(field.isNull(), False)
    for type_name, validator in FORMAT_VALIDATORS.items():
        is_invalid = is_invalid.when(column_type == type_name, ~validator(field))
    return is_invalid.otherwise(False)
