"""Individual steps of the database extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.times import ONE_DAY, day_of, midnight, try_parse_time
from daybook.operators.changes import CHANGE_TIME_COLUMNS, ExtractWindow, snapshot_at
from daybook.operators.cleaning import clean, rename_id_column, truncate_to_seconds
from daybook.operators.frames import stack_tables
from daybook.operators.profiling import COPY_COUNT, count_copies, count_duplicates
from daybook.plans.database_extract import DatabaseExtract
from daybook.sources.csv_files import read_csv, write_csv
from daybook.sources.dataset import FIRST_RUN_DAY, Dataset
from daybook.sources.deliveries import validate_records, is_data_record
from daybook.sources.landing import Landing
from daybook.storage import new_temp_path


def changes_of_all_tables(
    spark: SparkSession, folder: str, day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Return the rows created or updated on `day` across all discovered tables."""
    dataset = Dataset(spark, folder)
    changes = {
        name: dataset.changes(name, ExtractWindow(day, day))
        for name in dataset.table_names()
    }
    return stack_tables(
        {name: df.select("id", *CHANGE_TIME_COLUMNS) for name, df in changes.items()}
    )


def answers_at_midnight(
    spark: SparkSession, folder: str, day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Return a snapshot of the challenge answers at the start of `day`."""
    return snapshot_at(Dataset(spark, folder).table("challenge_logs"), midnight(day))


def changed_order_lines(
    spark: SparkSession, folder: str, day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Return the order lines created or updated on `day`."""
    return Dataset(spark, folder).changes("transaction_items", ExtractWindow(day, day))


def order_line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate order lines, excluding the first occurrence of each."""
    return count_duplicates(Dataset(spark, folder).table("transaction_items"))


def orders_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate order rows and count how many times each was exported."""
    orders = Dataset(spark, folder).table("transactions")
    return count_copies(orders).withColumnRenamed(COPY_COUNT, "copies")


def products_with_named_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products with `id` renamed to `products_id`."""
    return rename_id_column(Dataset(spark, folder).table("products"), "products")


def parsed_order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed order's raw creation timestamp and its parsed value (null if invalid)."""
    records = validate_records(
        Dataset(spark, folder).landed_records(), ["transactions"]
    )
    text = F.get("fields", 1)
    return records.filter(is_data_record()).select(
        *alias_columns(text=text, created_at=try_parse_time(text))
    )


def proofs_in_whole_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the challenge proofs with all timestamps truncated to seconds."""
    return truncate_to_seconds(Dataset(spark, folder).table("challenge_confirmations"))


def cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders cleaned for loading into the warehouse."""
    return clean(Dataset(spark, folder).table("transactions"), "transactions")


def exported_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Export the challenge answers as CSV and read them back."""
    answers = Dataset(spark, folder).table("challenge_logs")
    path = f"{new_temp_path(spark, 'export')}/challenge_logs.csv"
    write_csv(answers, path)
    return read_csv(spark, path, answers.schema)


def landed_days_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish order lines to the landing partition of each change date and read them back."""
    table = "transaction_items"
    lines = Dataset(spark, folder).table(table)
    change_days = F.array_distinct(
        F.array_compact(F.array(*map(day_of, CHANGE_TIME_COLUMNS)))
    )
    exploded_df = lines.withColumn("day", F.explode(change_days))
    days = sorted(day for (day,) in exploded_df.select("day").distinct().collect())
    landing = Landing(spark, new_temp_path(spark, "landing"))
    landing.publish(table, exploded_df, "day", days)
    return landing.read(table, lines.schema, days).select(
        "landing_day", "id", *CHANGE_TIME_COLUMNS
    )


def first_two_order_extracts(
    spark: SparkSession, folder: str, day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Run the initial order snapshot and the next day's incremental extract, and return both."""
    table = "transactions"
    root = new_temp_path(spark, "database-extract")
    landing = Landing(spark, f"{root}/landing")
    extract = DatabaseExtract(Dataset(spark, folder), landing, f"{root}/state", [table])
    extract.run_day(day)
    extract.run_day(day + ONE_DAY)
    published_df = extract.published(day, extract.bookmark.last_day)[table]
    return published_df.select("landing_day", "transactions_id", *CHANGE_TIME_COLUMNS)
