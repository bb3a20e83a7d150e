"""Joins and derived columns used to build the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.cleaning import rename_id_column, deduplicate_by_id
from daybook.operators.joins import expand, join, lookup, pair_up
from daybook.sources.dataset import Dataset
from daybook.warehouse.facts import (
    ATTEMPT_KEYS,
    derive_attempt_states,
    line_amount,
    get_active_challenge_categories,
)

_LINE_COLUMNS = ("transaction_id", "product_id", "quantity")


def lines_with_price(spark: SparkSession, folder: str) -> DataFrame:
    """Left join order lines to current product prices. Unknown products get a null price."""
    dataset = Dataset(spark, folder)
    prices = deduplicate_by_id(dataset.table("products"), "price", id_as="product_id")
    return lookup(_read_distinct_lines(dataset), prices, "product_id")


def line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate each order line's amount as quantity times the current price."""
    return lines_with_price(spark, folder).select(
        "line_id", line_amount().alias("amount")
    )


def orders_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Left join orders to their lines. Orders without lines appear once, with nulls."""
    dataset = Dataset(spark, folder)
    orders = deduplicate_by_id(
        dataset.table("transactions"), "user_id", id_as="transaction_id"
    )
    return expand(orders, _read_distinct_lines(dataset), "transaction_id")


def collapsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate order lines by order, product and quantity, as the fact table does."""
    return (
        Dataset(spark, folder)
        .table("transaction_items")
        .select(*_LINE_COLUMNS)
        .distinct()
    )


def answers_with_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Left join answers to all proofs for the same challenge and user."""
    dataset = Dataset(spark, folder)
    proofs = deduplicate_by_id(
        dataset.table("challenge_confirmations"), *ATTEMPT_KEYS, id_as="proof_id"
    )
    return pair_up(_read_distinct_answers(dataset), proofs, ATTEMPT_KEYS)


def answers_with_live_links(spark: SparkSession, folder: str) -> DataFrame:
    """Left join answers to their challenge's distinct category IDs, ignoring soft-deleted links."""
    dataset = Dataset(spark, folder)
    active_links = dataset.table("challenge_impact_categories").filter(
        F.col("deleted_at").isNull()
    )
    distinct_links = active_links.select(
        "challenge_id", "impact_category_id"
    ).distinct()
    return lookup(_read_distinct_answers(dataset), distinct_links, "challenge_id")


def answers_with_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join answers to their challenge's existing categories, dropping unmatched answers."""
    dataset = Dataset(spark, folder)
    categories = get_active_challenge_categories(
        dataset.table("challenge_impact_categories"), dataset.table("impact_categories")
    )
    return join(_read_distinct_answers(dataset), categories, "challenge_id").drop(
        "impact_point"
    )


def attempt_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each attempt's distinct statuses, as derived for the challenge fact table."""
    return (
        _read_attempt_states(Dataset(spark, folder))
        .select(*ATTEMPT_KEYS, "status")
        .distinct()
    )


def attempt_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamps of each attempt status, as derived for the challenge fact table."""
    return _read_attempt_states(Dataset(spark, folder))


def _read_distinct_lines(dataset: Dataset) -> DataFrame:
    return deduplicate_by_id(
        dataset.table("transaction_items"), *_LINE_COLUMNS, id_as="line_id"
    )


def _read_distinct_answers(dataset: Dataset) -> DataFrame:
    return deduplicate_by_id(
        dataset.table("challenge_logs"), *ATTEMPT_KEYS, id_as="answer_id"
    )


def _read_attempt_states(dataset: Dataset) -> DataFrame:
    proofs = rename_id_column(
        dataset.table("challenge_confirmations"), "challenge_confirmations"
    )
    return derive_attempt_states(dataset.table("challenge_logs"), proofs)
