"""Route landed CSV records to their tables and validate them against the declared schemas.

A *delivery* is one arrival of one file. It is *routed* if its path is `YYYY-MM-DD/<file>.csv` and
the file name contains a declared table's name. It is *valid* (the `sound` flag) if it is routed and
every data record matches the declared columns by position. Record 0 is the header.
"""

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import any_of, quoted
from daybook.functions.fields import has_invalid_format, split_record
from daybook.operators.frames import with_columns_computed_once
from daybook.operators.joins import anti_join
from daybook.specs import (
    SHOP_TABLES,
    LoadMode,
    Specs,
    TableSpec,
    get_tables_by_load_mode,
)
from daybook.storage import materialize

RECORD_SCHEMA = (
    "file_path string, arrived_at timestamp_ntz, record_no bigint, csv_record string"
)

DELIVERY_KEYS = ("file_path", "arrived_at")
DELIVERY_ORDER = ("arrived_at", "file_path")
ARRIVAL_ORDER = (*DELIVERY_ORDER, "record_no")
# Sorting by these columns orders the versions of a row from oldest to newest.
VERSION_COLUMNS = ("folder_day", *ARRIVAL_ORDER)

SHAPE_ERROR = "shape"

_LANDING_PATH_PATTERN = r"\A\d{4}-\d\d-\d\d/([^/]+)\.csv\z"


def route_records(records: DataFrame, specs: Specs = SHOP_TABLES) -> DataFrame:
    """Add `folder_day` (null for an invalid path) and `table_name` (null for an unrouted file).

    The longest matching table name takes precedence, so that `product_impact_categories.csv` is
    not also routed to `impact_categories`.
    """
    df = with_columns_computed_once(
        records, _file=F.regexp_extract("file_path", _LANDING_PATH_PATTERN, 1)
    )
    folder_day = F.when(F.col("_file") != "", F.substring_index("file_path", "/", 1))
    sorted_tables = sorted(specs, key=lambda name: (-len(name), name))
    table = F.coalesce(
        *[F.when(_path_contains_table("_file", name), name) for name in sorted_tables]
    )
    return with_columns_computed_once(df, folder_day=folder_day, table_name=table).drop(
        "_file"
    )


def _path_contains_table(path_column: str, table: str) -> Column:
    path_column = F.col(path_column)
    return path_column.contains(table) | path_column.contains(table.replace("_", "-"))


def filter_routed_records(
    records: DataFrame, tables: Collection[str], specs: Specs = SHOP_TABLES
) -> DataFrame:
    """Return the records routed to `tables`, pushing a file path filter down to the scan."""
    candidates_df = records.filter(
        any_of(_path_contains_table("file_path", table) for table in tables)
    )
    return route_records(candidates_df, specs).filter(F.col("table_name").isin(*tables))


def routing_outcome(specs: Specs = SHOP_TABLES) -> Column:
    """Return the load mode for a routed file, otherwise `bad_path` or `no_table`."""
    table = F.col("table_name")
    return (
        F.when(F.col("folder_day").isNull(), "bad_path")
        .when(table.isNull(), "no_table")
        .when(
            table.isin(get_tables_by_load_mode(LoadMode.APPEND, specs)),
            LoadMode.APPEND.value,
        )
        .otherwise(LoadMode.UPSERT.value)
    )


def is_data_record() -> Column:
    return F.col("record_no") != 0


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Parse each CSV record into a `fields` array, which is null if the quoting is malformed."""
    return with_columns_computed_once(records, fields=split_record("csv_record"))


def check(routed_df: DataFrame, specs: Specs = SHOP_TABLES) -> DataFrame:
    """Validate the parsed `fields` of routed records and add a `problem` column.

    `problem` is `SHAPE_ERROR` for malformed quoting or a wrong field count, otherwise the name of
    the first column with an invalid format. It is null for valid records, headers and unrouted
    files.
    """
    column_counts = {table: len(spec.columns) for table, spec in specs.items()}
    typed_columns = {
        table: [
            {"position": position, "name": name, "kind": type_name}
            for position, (name, type_name) in enumerate(spec.columns.items())
            if type_name != "string"
        ]
        for table, spec in specs.items()
    }
    invalid_columns = F.filter(
        lookup_by_table(
            typed_columns, "array<struct<position: int, name: string, kind: string>>"
        ),
        lambda column: has_invalid_format(
            F.get("fields", column["position"]), column["kind"]
        ),
    )
    field_count_matches = F.array_size("fields") == lookup_by_table(
        column_counts, "int"
    )
    problem = F.when(field_count_matches, F.get(invalid_columns, 0)["name"]).otherwise(
        SHAPE_ERROR
    )
    return with_columns_computed_once(
        routed_df,
        problem=F.when(is_data_record() & F.col("table_name").isNotNull(), problem),
    )


def lookup_by_table(values: Mapping[str, object], value_type: str) -> Column:
    """Look up each row's `table_name` in a constant map, returning null for unmapped tables."""
    lookup_map = F.from_json(F.lit(json.dumps(values)), f"map<string, {value_type}>")
    return F.try_element_at(lookup_map, "table_name")


def validate_records(
    records: DataFrame,
    tables: Collection[str] | None = None,
    specs: Specs = SHOP_TABLES,
) -> DataFrame:
    """Route, parse and validate raw records, optionally restricted to `tables`."""
    routed_df = (
        route_records(records, specs)
        if tables is None
        else filter_routed_records(records, tables, specs)
    )
    return check(with_parsed_fields(routed_df), specs)


def summarize_deliveries(validated_df: DataFrame) -> DataFrame:
    """Return one row per delivery with its record counts and the `sound` validity flag."""
    problem = F.col("problem")
    return validated_df.groupBy(*DELIVERY_KEYS, "folder_day", "table_name").agg(
        F.count_if(is_data_record()).alias("data_records"),
        F.count_if(problem == SHAPE_ERROR).alias("misshapen_records"),
        F.count_if(problem != SHAPE_ERROR).alias("mistyped_records"),
        F.min(F.when(problem.isNotNull(), F.col("record_no"))).alias(
            "first_bad_record_no"
        ),
        (F.col("table_name").isNotNull() & (F.count(problem) == 0)).alias("sound"),
    )


def cast_declared_columns(spec: TableSpec) -> list[Column]:
    """Cast and alias validated fields to the declared schema; invalid records yield nulls."""
    valid_fields_sql = "if(problem IS NULL AND record_no <> 0, fields, NULL)"
    cast_exprs = {
        field.name: f"try_cast(get({valid_fields_sql}, {position}) AS {field.dataType.simpleString()})"
        for position, field in enumerate(spec.file_schema)
    }
    return [
        F.expr(f"{cast_exprs[name]} AS {quoted(name)}") for name in spec.schema.names
    ]


def sound_rows(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows of one table's valid deliveries, with `VERSION_COLUMNS` appended."""
    table_df = validated_df.filter(
        (F.col("table_name") == spec.name) & is_data_record()
    )
    valid_df = anti_join(
        table_df, table_df.filter(F.col("problem").isNotNull()), DELIVERY_KEYS
    )
    return valid_df.select(*cast_declared_columns(spec), *VERSION_COLUMNS)


def parse_landed_rows(
    records: DataFrame,
    table: str,
    specs: Specs = SHOP_TABLES,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Parse raw records into the typed rows of one table's valid deliveries (see `sound_rows`).

    `keep` materializes the validated records so that they are parsed only once.
    """
    validated_df = validate_records(records, [table], specs).drop("csv_record")
    return sound_rows(keep(validated_df), specs[table])
