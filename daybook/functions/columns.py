"""Shared column expression helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def total(column: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `column`, optionally filtered by `condition`, returning 0 instead of null."""
    return F.zeroifnull(
        F.sum(column if condition is None else F.when(condition, as_column(column)))
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Expressions over many columns are fastest to build as SQL strings.
    """
    return "`" + name.replace("`", "``") + "`"


def count_populated_fields(schema: StructType) -> Column:
    """Count the fields in each row that are neither null nor an empty string."""
    predicates = [
        quoted(field.name)
        + (" <> ''" if field.dataType == StringType() else " IS NOT NULL")
        for field in schema
    ]
    return F.expr(" + ".join(f"if({predicate}, 1, 0)" for predicate in predicates))
