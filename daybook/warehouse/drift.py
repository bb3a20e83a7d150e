"""Detect and repair drift between the warehouse and a fresh database snapshot.

Drift occurs because daily extracts miss hard deletes and updates that do not change `updated_at`,
and because an invalid file loses a day's changes. `sources` maps table names to snapshot
DataFrames, which are normalized to the warehouse schema before comparison. Empty strings are
treated as null, since CSV cannot distinguish the two.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import any_of, alias_columns
from daybook.functions.text import null_if_any
from daybook.functions.times import before
from daybook.operators.changes import CHANGE_TIME_COLUMNS
from daybook.operators.cleaning import clean, standardize
from daybook.operators.frames import (
    local_frame,
    stack_tables,
    union_all,
    with_columns_computed_once,
)
from daybook.operators.joins import lookup, anti_join
from daybook.operators.merge import ROW_LOCATION
from daybook.operators.sieve import key_hash, bloom_split
from daybook.session import run_concurrently
from daybook.specs import TableSpec
from daybook.storage import HIGH_COMPRESSION_CODEC, Stage
from daybook.warehouse.facts import refresh_facts
from daybook.warehouse.inventory import table_sizes
from daybook.warehouse.store import Warehouse, with_null_origin
from daybook.warehouse.table import publish

_REPAIR_COUNT_COLUMNS = ("kept_rows", "updated_rows", "deleted_rows", "inserted_rows")


def reconcile(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], snapshot_date: date
) -> DataFrame:
    """Publish and return one finding per table and ID where the warehouse and snapshot differ.

    `finding` is the first of these that applies: `null_id`, `hard_deleted`, `duplicated`, `pending`
    (changed on or after `snapshot_date`, so not yet extracted), `missing` or `missed_update`.
    """

    def compare_table(name: str) -> tuple[str, DataFrame]:
        spec = warehouse.specs[name]
        target_df = _nullify_empty_strings(warehouse.read(name), spec)
        source_df = _normalize_source_rows(sources[name], spec)
        return name, _find_discrepancies(target_df, source_df, spec, snapshot_date)

    findings_df = stack_tables(
        dict(run_concurrently(warehouse.spark, compare_table, sources))
    )
    return publish(findings_df, f"{warehouse.root}/reconciliation")


def resync(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], snapshot_date: date
) -> DataFrame:
    """Sync each table with its source, refresh the fact tables and return the repair counts.

    Each table is repaired in a single write that skips unchanged partitions. Repaired rows are
    versioned with `snapshot_date`, so a late-arriving file from an earlier day cannot overwrite
    them. Stored empty strings are rewritten as null so that the fact tables do not depend on how a
    row was first loaded; such rows still count toward `kept_rows`.
    """

    def repair_table(name: str) -> tuple:
        spec = warehouse.specs[name]
        table = warehouse.table(name)
        with Stage.temporary(warehouse.spark, HIGH_COMPRESSION_CODEC) as stage:
            target_df, source_df, unchanged_count = _find_repair_candidates(
                table.located(), sources[name], spec, stage
            )
            repairs_df, counts = stage.keep_and_measure(
                _plan_repairs(target_df, source_df, spec),
                **{
                    repair_type: F.count_if(F.col("repair") == repair_type)
                    for repair_type in _REPAIR_COUNT_COLUMNS
                },
            )
            counts["kept_rows"] += unchanged_count
            deletes_df = repairs_df.filter(
                f"{ROW_LOCATION} IS NOT NULL AND NOT unchanged"
            )
            inserts_df = with_null_origin(
                repairs_df.dropna(subset="wanted").select("wanted.*")
            )
            inserts_df = inserts_df.withColumn("folder_day", F.lit(str(snapshot_date)))
            table.edit(
                union_all([inserts_df, deletes_df.select(*spec.key, ROW_LOCATION)]),
                stage,
            ).commit()
        return name, *(counts[repair_type] for repair_type in _REPAIR_COUNT_COLUMNS)

    repair_counts = run_concurrently(warehouse.spark, repair_table, sources)
    refresh_facts(warehouse)
    counts_schema = ", ".join(
        [
            "table_name string",
            *(f"{repair_type} bigint" for repair_type in _REPAIR_COUNT_COLUMNS),
        ]
    )
    sizes_df = table_sizes(warehouse, sources)
    report_df = lookup(
        sizes_df,
        local_frame(warehouse.spark, repair_counts, counts_schema),
        "table_name",
    )
    return report_df.select(
        "table_name", *_REPAIR_COUNT_COLUMNS, "stored_rows", "set_aside_rows"
    )


def _nullify_empty_strings(df: DataFrame, spec: TableSpec) -> DataFrame:
    string_columns = [
        name for name in spec.schema.names if spec.columns[name] == "string"
    ]
    return df.withColumns({name: null_if_any(name, "") for name in string_columns})


def _normalize_source_rows(source_df: DataFrame, spec: TableSpec) -> DataFrame:
    return _nullify_empty_strings(clean(source_df, spec.name), spec).to(spec.schema)


def _find_discrepancies(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec, snapshot_date: date
) -> DataFrame:
    """Classify each ID whose rows differ between the target and source.

    Both sides are unioned into one aggregation that supports map-side combining, so a heavily
    duplicated ID does not cause skew. A column differs across an ID's rows if and only if its
    minimum and maximum hashes differ.
    """
    key_column, *value_columns = spec.schema.names
    is_pending = any_of(
        ~before(time_column, snapshot_date) for time_column in CHANGE_TIME_COLUMNS
    )
    hashes = [F.xxhash64(name).alias(name) for name in value_columns]
    hashed_dfs = [
        target_df.select(key_column, *hashes, F.lit(1).alias("_stored")),
        source_df.select(
            key_column, *hashes, is_pending.eqNullSafe(True).alias("_pending")
        ),
    ]
    differing_names = F.concat_ws(
        ",", *[F.when(F.min(name) != F.max(name), name) for name in value_columns]
    )
    by_id = union_all(hashed_dfs).groupBy(F.col(key_column).alias("row_id"))
    by_id = by_id.agg(
        *alias_columns(
            stored_rows=F.count("_stored"),
            pending=F.max("_pending"),
            names=differing_names,
        )
    )

    in_source = F.col("pending").isNotNull()
    stored_count = F.col("stored_rows")
    finding = (
        F.when(F.col("row_id").isNull(), "null_id")
        .when(~in_source, "hard_deleted")
        .when(stored_count > 1, "duplicated")
        .when(F.col("pending"), "pending")
        .when(stored_count == 0, "missing")
        .otherwise("missed_update")
    )
    differing_columns = F.when(in_source & (stored_count > 0), F.col("names"))
    return by_id.filter(
        ~(in_source & (stored_count == 1) & (F.col("names") == ""))
    ).select(
        "row_id",
        *alias_columns(
            finding=finding,
            stored_rows=stored_count,
            differing_columns=differing_columns,
        ),
    )


def _find_repair_candidates(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec, stage: Stage
) -> tuple[DataFrame, DataFrame, int]:
    """Return the target and source rows that may need repair, and the count of other target rows.

    A key needs no repair if it has exactly one target row and the source has that row and no
    different one for the key. The comparison shuffles only digests: 120 bits of each row's SHA-256.
    """

    def normalize_for_comparison(df: DataFrame) -> DataFrame:
        df = _nullify_empty_strings(df, spec)
        return df.select(
            *[F.col(f.name).cast(f.dataType) for f in spec.schema], "_given"
        )

    def compute_digests(df: DataFrame, prefix: str, is_target: bool) -> DataFrame:
        digest = _digest([F.col(prefix + name) for name in spec.schema.names])
        df = with_columns_computed_once(df, _digest=digest)
        high, low = (
            F.conv(F.substring("_digest", pos, 15), 16, 10).cast("long")
            for pos in (1, 16)
        )
        target_flag = F.lit(is_target)
        return df.select(
            *alias_columns(
                key=key_hash(spec.key), high=high, low=low, stored=target_flag
            )
        )

    left_df = normalize_for_comparison(target_df.withColumn("_given", F.struct("*")))
    right_df = normalize_for_comparison(
        standardize(source_df.withColumn("_given", F.struct("*")), spec.name)
    )
    is_equal = F.expr(
        "count_if(stored) = 1 AND count(*) > 1 AND min(high) = max(high) AND min(low) = max(low)"
    )
    digests_by_key = (
        compute_digests(left_df, "_given.", True)
        .union(compute_digests(right_df, "", False))
        .groupBy("key")
    )
    candidate_keys_df = stage.keep(
        digests_by_key.agg(is_equal.alias("equal")).filter("NOT equal").select("key")
    )
    left_df, right_df = (
        bloom_split(df, candidate_keys_df, spec.key).caught.select("_given.*")
        for df in (left_df, right_df)
    )
    left_df, metrics = stage.keep_and_measure(left_df, caught=F.count("*"))
    return (
        left_df,
        stage.keep(_normalize_source_rows(right_df, spec)),
        target_df.count() - metrics["caught"],
    )


def _digest(columns: list[Column]) -> Column:
    """Return the SHA-256 of the columns, length-prefixed so distinct rows serialize differently."""
    string_columns = [column.cast("string") for column in columns]
    length_prefixed = [
        F.concat_ws(":", F.octet_length(column).cast("string"), column)
        for column in string_columns
    ]
    return F.sha2(F.concat_ws(",", *length_prefixed), 256)


def _plan_repairs(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each row's `repair` type, its location if stored, and any new values in `wanted`."""
    row_struct = F.struct(*spec.schema.names)
    target_df = _nullify_empty_strings(
        target_df.withColumn("as_stored", row_struct), spec
    )
    source_df = source_df.select(*spec.key, row_struct.alias("wanted"))
    source_row = F.col("wanted")
    is_unchanged = source_row.eqNullSafe(F.col("as_stored"))
    repair_type = (
        F.when(source_row.isNull(), "deleted_rows")
        .when(source_row.eqNullSafe(row_struct), "kept_rows")
        .otherwise("updated_rows")
    )
    compared_df = lookup(target_df, source_df, spec.key, nulls_match=True).select(
        *spec.key,
        ROW_LOCATION,
        *alias_columns(
            repair=repair_type,
            unchanged=is_unchanged,
            wanted=F.when(~is_unchanged, source_row),
        ),
    )
    inserts_df = anti_join(source_df, target_df, spec.key, nulls_match=True)
    return union_all(
        [compared_df, inserts_df.withColumn("repair", F.lit("inserted_rows"))]
    )
