"""Data quality checks for landed files, usable before or after loading."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.functions.fields import split_record
from daybook.functions.times import day_of, day_range, floor_second
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import (
    local_frame,
    stack_tables,
    union_all,
    with_columns_computed_once,
)
from daybook.operators.joins import lookup, anti_join
from daybook.operators.merge import get_latest_records
from daybook.sources.deliveries import (
    DELIVERY_KEYS,
    validate_records,
    is_data_record,
    lookup_by_table,
    route_records,
    summarize_deliveries,
)
from daybook.specs import SHOP_TABLES, LoadMode, Specs
from daybook.storage import materialize

# A file is on time if it arrives at most this many calendar days after its folder day.
GRACE_DAYS = 1
# A daily volume is anomalous if it is above or below the median by more than this factor.
VOLUME_FACTOR = 2


def validate_deliveries(records: DataFrame, specs: Specs = SHOP_TABLES) -> DataFrame:
    """Report each routed delivery's validity and its counts of bad records and duplicate ids."""
    validated = validate_records(records, list(specs), specs)
    row_id = F.when(is_data_record() & F.col("problem").isNull(), _key_field(specs, 0))
    results = materialize(
        validated.select(
            *DELIVERY_KEYS,
            "folder_day",
            "table_name",
            "record_no",
            "problem",
            row_id.alias("row_id"),
        )
    )
    id_counts = (
        results.dropna(subset="row_id").groupBy(*DELIVERY_KEYS, "row_id").count()
    )
    duplicates = id_counts.groupBy(*DELIVERY_KEYS).agg(
        F.count_if(F.col("count") > 1).alias("repeated_ids")
    )
    return lookup(summarize_deliveries(results), duplicates, DELIVERY_KEYS).select(
        *DELIVERY_KEYS,
        "table_name",
        "data_records",
        "misshapen_records",
        "mistyped_records",
        "first_bad_record_no",
        F.zeroifnull("repeated_ids").alias("repeated_ids"),
        "sound",
    )


def check_completeness(
    records: DataFrame, first: date, last: date, specs: Specs = SHOP_TABLES
) -> DataFrame:
    """Classify each day and table as `on_time`, `late`, `missing` or `unsound` (no valid file)."""
    expected = local_frame(
        records.sparkSession,
        [(str(day), table) for day in day_range(first, last) for table in specs],
        "folder_day string, table_name string",
    )
    in_range = F.substring("file_path", 1, 10).between(str(first), str(last))
    deliveries = summarize_deliveries(
        validate_records(records.filter(in_range), list(specs), specs)
    )
    received = deliveries.groupBy(*expected.columns).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("file_path").alias("paths"),
        F.count_if("sound").alias("sound_deliveries"),
        F.min(F.when(F.col("sound"), F.col("arrived_at"))).alias("first_sound_at"),
    )
    status = (
        F.when(F.col("deliveries") == 0, "missing")
        .when(F.col("sound_deliveries") == 0, "unsound")
        .when(
            day_of("first_sound_at") <= F.date_add("folder_day", GRACE_DAYS), "on_time"
        )
        .otherwise("late")
    )
    return (
        lookup(expected, received, expected.columns)
        .fillna(0)
        .withColumn("folder_day", day_of("folder_day"))
        .withColumn("state", status)
    )


def check_daily_volumes(records: DataFrame, specs: Specs = SHOP_TABLES) -> DataFrame:
    """Classify each table's daily record count as `low`, `usual` or `high` against its median.

    A file truncated at a record boundary passes validation and can only be detected by its size.
    If a file was delivered more than once, only the latest delivery is counted.
    """
    deliveries = records.groupBy(*DELIVERY_KEYS).agg(
        F.count_if(is_data_record()).alias("records")
    )
    files = route_records(
        get_latest_records(deliveries, ["file_path"], ["arrived_at"]), specs
    )
    by_table_day = files.dropna(subset="table_name").groupBy("table_name", "folder_day")
    volume = F.col("data_records")
    median = F.col("median_records")
    status = (
        F.when(volume * VOLUME_FACTOR < median, "low")
        .when(volume > median * VOLUME_FACTOR, "high")
        .otherwise("usual")
    )
    return (
        by_table_day.agg(F.sum("records").alias("data_records"))
        .withColumn(
            "median_records", F.median(volume).over(Window.partitionBy("table_name"))
        )
        .withColumn("verdict", status)
    )


def header_drift(records: DataFrame, specs: Specs = SHOP_TABLES) -> DataFrame:
    """Return the positions where a routed delivery's header differs from the declared schema.

    Loads map fields by position, so such a file can pass validation yet populate the wrong columns.
    """
    headers = records.filter(~is_data_record()).select(*DELIVERY_KEYS, "csv_record")
    routed = route_records(records.select(*DELIVERY_KEYS).distinct(), specs).dropna(
        subset="table_name"
    )
    column_names = {name: list(spec.columns) for name, spec in specs.items()}
    files = with_columns_computed_once(
        lookup(routed, headers, DELIVERY_KEYS),
        found=F.coalesce(split_record("csv_record"), F.array()),
        declared=lookup_by_table(column_names, "array<string>"),
    )
    header_fields = files.select(
        "*", F.posexplode(F.arrays_zip("declared", "found")).alias("position", "names")
    )
    position = F.col("position")
    expected = F.col("names.declared")
    actual = F.col("names.found")
    drift = (
        F.when(position >= F.array_size("found"), "missing")
        .when(expected.isNull(), "extra")
        .when(actual == expected, None)
        .when(F.array_contains("declared", actual), "moved")
        .otherwise("unknown")
    )
    return header_fields.select(
        *DELIVERY_KEYS,
        (position + 1).alias("field_no"),
        "table_name",
        *alias_columns(declared_name=expected, header_name=actual, drift=drift),
    ).dropna(subset="drift")


def find_inconsistent_upsert_keys(
    source_tables: Mapping[str, DataFrame],
    records: DataFrame,
    specs: Specs = SHOP_TABLES,
) -> DataFrame:
    """Find ids with multiple creation times, which a month-partitioned upsert would duplicate."""
    monthly_specs = {
        name: spec
        for name, spec in specs.items()
        if spec.mode is LoadMode.UPSERT and spec.month_field
    }
    validated = validate_records(records, list(monthly_specs), specs).filter(
        is_data_record()
    )
    landed_keys = anti_join(
        validated, validated.dropna(subset="problem"), DELIVERY_KEYS
    ).select(
        "table_name",
        _key_field(monthly_specs, 0).alias("row_id"),
        _key_field(monthly_specs, 1).try_cast("timestamp_ntz").alias("created_at"),
    )
    source_keys = {
        name: deduplicate_by_id(
            source_tables[name],
            floor_second(spec.month_field).alias("created_at"),
            id_as="row_id",
        )
        for name, spec in monthly_specs.items()
        if name in source_tables
    }
    return (
        union_all([landed_keys.dropna(subset="row_id"), stack_tables(source_keys)])
        .groupBy("table_name", "row_id", "created_at")
        .count()
        .groupBy("table_name", "row_id")
        .agg(
            total("count").alias("sightings"),
            F.count("*").alias("created_values"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(F.col("created_values") > 1)
    )


def _key_field(specs: Specs, key_index: int) -> Column:
    """Return the field at `key_index` of a record's upsert key, or null for an event table."""
    positions = {
        name: list(spec.columns).index(spec.key[key_index])
        for name, spec in specs.items()
        if spec.key
    }
    return F.get("fields", lookup_by_table(positions, "int"))
