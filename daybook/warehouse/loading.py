"""Load validated records into the warehouse.

There are two load policies. `load_as_delivered` applies every delivery in arrival order, so a late
file overwrites newer values and a redelivered event file creates duplicate rows. `load_latest`
treats deliveries as versions, so processing order does not matter; streaming jobs use it.

Both skip invalid deliveries and record every delivery's outcome in the load report: `loaded`,
`unsound`, `refused`, `no_table` or `bad_path`. An interrupted load is safe to retry. Both return
the names of the tables that had a valid delivery.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.times import timestamp_literal
from daybook.operators.frames import union_all
from daybook.operators.joins import join
from daybook.operators.merge import (
    find_ambiguous_batches,
    get_latest_records,
    merge_in_order,
    merge_latest,
)
from daybook.operators.sieve import split_candidate_duplicate_keys
from daybook.session import run_concurrently
from daybook.sources.deliveries import (
    DELIVERY_KEYS,
    DELIVERY_ORDER,
    VERSION_COLUMNS,
    cast_declared_columns,
    is_data_record,
    routing_outcome,
    summarize_deliveries,
)
from daybook.sources.landing import Landing
from daybook.specs import LoadMode, TableSpec
from daybook.storage import HIGH_COMPRESSION_CODEC, Stage
from daybook.warehouse.store import Warehouse
from daybook.warehouse.table import Table

logger = logging.getLogger(__name__)

LOADED = "loaded"
UNSOUND = "unsound"
REFUSED = "refused"

LoadPolicy = Callable[[Warehouse, DataFrame], set[str]]


class _TableLoad(NamedTuple):
    """A table's incoming `rows` and the `stored` rows in their partitions. Appends have no `key`."""

    table: Table
    key: list[str]
    rows: DataFrame
    stored: DataFrame


def load_as_delivered(warehouse: Warehouse, checked: DataFrame) -> set[str]:
    """Apply valid deliveries that are not yet in the load report, in arrival order.

    Entities are upserted and events appended. Null keys never match. A delivery is rejected in full
    if two of its records match the same target row. Rejections are reported before any table is
    modified, because a retry could not recompute them afterwards.
    """

    def prepare_load(spec: TableSpec) -> _TableLoad:
        table = batch.table(spec)
        incoming_df = batch.sound_rows(spec)
        if not table.exists():
            return _TableLoad(table, spec.key, incoming_df, table.located())
        stored_df = table.located(table.partitions_of(incoming_df))
        return _TableLoad(
            table,
            spec.key,
            _exclude_applied_deliveries(incoming_df, stored_df, batch.deliveries),
            stored_df,
        )

    def find_rejected_deliveries(load: _TableLoad) -> DataFrame:
        return find_ambiguous_batches(
            load.stored, load.rows, load.key, DELIVERY_ORDER, stage
        )

    def apply_load(load: _TableLoad) -> None:
        if load.key:
            accepted_df = join(load.rows, batch.deliveries, DELIVERY_KEYS, "left_semi")
            edits = merge_in_order(load.stored, accepted_df, load.key, DELIVERY_ORDER)
            load.table.edit(edits, stage).commit()
        else:
            load.table.append(load.rows)

    spark = warehouse.spark
    with Stage.temporary(spark, HIGH_COMPRESSION_CODEC) as stage:
        batch = _DeliveryBatch(
            warehouse,
            _exclude_deliveries(checked, warehouse.load_report().read()),
            stage,
        )
        loads = run_concurrently(spark, prepare_load, batch.specs)
        if upserts := [load for load in loads if load.key]:
            batch.refuse(
                union_all(run_concurrently(spark, find_rejected_deliveries, upserts))
            )
        run_concurrently(spark, apply_load, loads)
        batch.report()
    return {spec.name for spec in batch.specs}


def load_latest(warehouse: Warehouse, checked: DataFrame) -> set[str]:
    """Update the tables from the latest valid deliveries.

    For each entity, keep the record with the latest folder day, breaking ties by latest arrival.
    For each event file, keep the records from its latest delivery.
    """

    def load_table(spec: TableSpec) -> None:
        table = batch.table(spec)
        incoming_df = batch.sound_rows(spec)
        if spec.mode is LoadMode.APPEND:
            _replace_files(table, incoming_df, batch.not_superseded(spec), stage)
        elif table.exists():
            stored_df = table.located(table.partitions_of(incoming_df))
            table.edit(
                merge_latest(stored_df, incoming_df, spec.key, VERSION_COLUMNS), stage
            ).commit()
        else:
            candidate_duplicates, unique_df = split_candidate_duplicate_keys(
                incoming_df, spec.key
            )
            table.replace(
                get_latest_records(
                    candidate_duplicates, spec.key, VERSION_COLUMNS
                ).union(unique_df)
            )

    with Stage.temporary(warehouse.spark, HIGH_COMPRESSION_CODEC) as stage:
        batch = _DeliveryBatch(warehouse, checked, stage)
        run_concurrently(warehouse.spark, load_table, batch.specs)
        batch.report()
    return {spec.name for spec in batch.specs}


def load_pending(
    warehouse: Warehouse,
    landing: Landing,
    paths: Sequence[str],
    policy: LoadPolicy = load_latest,
    deliveries_per_load: int = 1000,
) -> None:
    """Load every delivery at or under `paths` that is not yet in the load report.

    A delivery is identified by path and arrival time, so an overwritten file is a new delivery. The
    backlog is processed in arrival order, in batches of `deliveries_per_load`.
    """
    landed_df = landing.deliveries(paths)
    while True:
        pending_df = _exclude_deliveries(landed_df, warehouse.load_report().read())
        next_batch = pending_df.sort(*DELIVERY_ORDER).take(deliveries_per_load)
        if next_batch:
            with Stage.temporary(warehouse.spark, HIGH_COMPRESSION_CODEC) as stage:
                policy(warehouse, landing.records(next_batch, stage, warehouse.specs))
        if len(next_batch) < deliveries_per_load:
            return


class _DeliveryBatch:
    """The deliveries in a single load, parsed once and staged by table.

    Attributes:
        deliveries: One row per delivery that has yet to be reported.
        specs: Specs of the tables that have a valid delivery.
    """

    def __init__(self, warehouse: Warehouse, checked: DataFrame, stage: Stage):
        self._warehouse = warehouse
        self._load_report = warehouse.load_report()
        self._stage = stage
        self._records = stage.keep(
            checked.select(*VERSION_COLUMNS, "fields", "problem", "table_name"),
            ["table_name"],
        )
        table_name = F.col("table_name")
        is_valid = F.col("sound")
        outcome = (
            F.when(is_valid, LOADED)
            .when(table_name.isNotNull(), UNSOUND)
            .otherwise(routing_outcome(warehouse.specs))
        )
        count_exprs = [
            f"sum(if(table_name = {name!r}, data_records, 0))"
            for name in warehouse.specs
        ]
        self.deliveries, metrics = stage.keep_and_measure(
            summarize_deliveries(self._records).withColumn("outcome", outcome),
            sound=F.collect_set(F.when(is_valid, table_name)),
            records=F.expr(f"array({', '.join(count_exprs)})"),
            unsound=F.collect_set(F.when(~is_valid, table_name)),
            months=self._load_report.partition_set(),
        )
        self.specs = [warehouse.specs[name] for name in metrics["sound"]]
        self._unsound_tables = sorted(metrics["unsound"])
        self._report_months = metrics["months"]
        self._record_counts = dict(zip(warehouse.specs, metrics["records"]))

    def table(self, spec: TableSpec) -> Table:
        return self._warehouse.table(
            spec.name, first_rows=self._record_counts[spec.name]
        )

    def sound_rows(self, spec: TableSpec) -> DataFrame:
        records = self._records.filter(
            (F.col("table_name") == spec.name) & is_data_record()
        )
        if spec.name in self._unsound_tables:
            records = _exclude_deliveries(
                records, self.deliveries.filter(~F.col("sound"))
            )
        return records.select(*cast_declared_columns(spec), *VERSION_COLUMNS)

    def not_superseded(self, spec: TableSpec) -> DataFrame:
        """Return a table's valid deliveries that have no later valid delivery of the same file."""
        is_valid_for_table = (F.col("table_name") == spec.name) & (
            F.col("outcome") == LOADED
        )
        valid_df = union_all([self._load_report.read(), self.deliveries]).filter(
            is_valid_for_table
        )
        latest_df = valid_df.groupBy("file_path").agg(
            F.max("arrived_at").alias("arrived_at")
        )
        return join(self.deliveries, latest_df, DELIVERY_KEYS, "left_semi")

    def refuse(self, rejected_df: DataFrame) -> None:
        """Report the given deliveries as `refused` and remove them from the batch."""
        if not rejected_df.isEmpty():
            outcomes = join(self.deliveries, rejected_df, DELIVERY_KEYS, "left_semi")
            self._load_report.append(outcomes.withColumn("outcome", F.lit(REFUSED)))
            self.deliveries = self._stage.keep(
                _exclude_deliveries(self.deliveries, rejected_df)
            )

    def report(self) -> None:
        """Record all outcomes. This must run last so that a reported delivery is fully loaded."""
        if self._unsound_tables:
            logger.warning(
                "skipped unsound deliveries of %s", ", ".join(self._unsound_tables)
            )
        retained_df = _exclude_deliveries(
            self._load_report.read(self._report_months), self.deliveries
        )
        self._load_report.replace(
            union_all([retained_df, self.deliveries]), self._report_months
        )


def _exclude_applied_deliveries(
    incoming_df: DataFrame, stored_df: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Filter out deliveries that an interrupted load applied but did not report.

    Each table is loaded in a single write. If it contains rows from one of `deliveries`, all
    earlier ones were also applied, even if none of their rows remain.
    """
    arrival = F.struct(*DELIVERY_ORDER)
    (last_applied,) = (
        join(stored_df, deliveries, DELIVERY_KEYS, "left_semi")
        .agg(F.max(arrival))
        .first()
    )
    if last_applied is None:
        return incoming_df
    high_watermark = alias_columns(
        arrived_at=timestamp_literal(last_applied.arrived_at),
        file_path=F.lit(last_applied.file_path),
    )
    return incoming_df.filter(arrival > F.struct(*high_watermark))


def _replace_files(
    table: Table, incoming_df: DataFrame, latest_deliveries: DataFrame, stage: Stage
) -> None:
    """Write rows from `latest_deliveries`. Only previously loaded files trigger a rewrite."""
    if not table.exists():
        return table.append(
            join(incoming_df, latest_deliveries, DELIVERY_KEYS, "left_semi")
        )
    latest_deliveries, metrics = stage.keep_and_measure(
        latest_deliveries, days=F.collect_set("folder_day")
    )
    incoming_df = join(incoming_df, latest_deliveries, DELIVERY_KEYS, "left_semi")
    stored_df = table.scan().filter(F.col("folder_day").isin(metrics["days"]))
    stale_partitions = table.partitions_of(
        join(stored_df, latest_deliveries, "file_path", "left_semi")
    )
    if stale_partitions:
        affected_partitions = {*stale_partitions, *table.partitions_of(incoming_df)}
        retained_df = join(
            table.read(affected_partitions), latest_deliveries, "file_path", "left_anti"
        )
        table.replace(retained_df.unionByName(incoming_df), affected_partitions)
    else:
        table.append(incoming_df)


def _exclude_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    return join(df, deliveries, DELIVERY_KEYS, "left_anti")
