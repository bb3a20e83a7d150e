"""Entry points that run the data quality checks on an export folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.frames import stack_tables
from daybook.operators.profiling import count_duplicates, count_nulls
from daybook.quality import landed_files, logs, tables
from daybook.sources.dataset import Dataset


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in every column of every database table, before cleaning."""
    sources = Dataset(spark, folder).tables()
    return stack_tables({name: count_nulls(df) for name, df in sources.items()})


def profile_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicate rows in every database table and in the log."""
    dataset = Dataset(spark, folder)
    sources = dataset.tables() | {"app_logs": dataset.log_entries()}
    return stack_tables({name: count_duplicates(df) for name, df in sources.items()})


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, dangling and soft-deleted references per foreign key."""
    return tables.audit_foreign_keys(Dataset(spark, folder).tables())


def missed_soft_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Find soft deletes that no daily extract captures."""
    return tables.find_missed_soft_deletes(Dataset(spark, folder).tables())


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's charged total with its line items at current prices."""
    sources = Dataset(spark, folder).tables(
        "transactions", "transaction_items", "products"
    )
    return tables.reconcile_order_totals(**sources)


def log_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count log entries by day, revision and parse outcome (`event` or a rejection reason)."""
    return logs.count_parse_outcomes(Dataset(spark, folder).log_entries())


def log_completeness_by_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of a day's events available to a run, by hours waited after midnight."""
    return logs.completeness_by_wait(Dataset(spark, folder).events())


def unknown_event_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find users, products and categories referenced by events but missing from the database."""
    dataset = Dataset(spark, folder)
    sources = dataset.tables("users", "products", "impact_categories")
    return logs.find_unknown_references(dataset.events(), **sources)


def landing_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every routed delivery against its table's declared schema."""
    return landed_files.validate_deliveries(Dataset(spark, folder).landed_records())


def landing_completeness(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 8, 26),
    last: date = date(2024, 9, 2),
) -> DataFrame:
    """Report whether a valid file arrived on time, late or never, per day and declared table."""
    return landed_files.check_completeness(
        Dataset(spark, folder).landed_records(), first, last
    )


def landing_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each table's daily landed record count with its median to detect truncated files."""
    return landed_files.check_daily_volumes(Dataset(spark, folder).landed_records())


def landing_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find header fields that differ from the declared schema."""
    return landed_files.header_drift(Dataset(spark, folder).landed_records())


def split_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids whose creation time changed between loads."""
    dataset = Dataset(spark, folder)
    return landed_files.find_inconsistent_upsert_keys(
        dataset.tables(), dataset.landed_records()
    )
