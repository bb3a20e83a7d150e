"""Data quality checks for the source database tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.functions.times import day_of
from daybook.operators.changes import CHANGE_TIME_COLUMNS
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import local_frame, stack_tables, union_all
from daybook.operators.joins import lookup
from daybook.warehouse.facts import line_amount


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("transactions", "user_id", "users"),
    ForeignKey("transaction_items", "transaction_id", "transactions"),
    ForeignKey("transaction_items", "product_id", "products"),
    ForeignKey("product_impact_categories", "product_id", "products"),
    ForeignKey("product_impact_categories", "impact_category_id", "impact_categories"),
    ForeignKey("challenge_impact_categories", "challenge_id", "challenges"),
    ForeignKey(
        "challenge_impact_categories", "impact_category_id", "impact_categories"
    ),
    ForeignKey("challenge_logs", "user_id", "users"),
    ForeignKey("challenge_logs", "challenge_id", "challenges"),
    ForeignKey("challenge_confirmations", "user_id", "users"),
    ForeignKey("challenge_confirmations", "challenge_id", "challenges"),
)

# Amounts that differ by at most half a cent are treated as equal.
MONEY_TOLERANCE = 0.005


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, dangling and soft-deleted references per foreign key.

    Child and parent rows are unioned and grouped by key value, which avoids a join.
    """
    group_keys = ["table_name", "column_name"]

    def union_key_values(key: ForeignKey) -> DataFrame:
        children = deduplicate_by_id(tables[key.table], key.column)
        is_deleted = F.col("deleted_at").isNotNull()
        key_dfs = [
            children.select(*alias_columns(value=key.column, child=F.lit(True))),
            tables[key.parent].select(
                *alias_columns(value="id", parent_deleted=is_deleted)
            ),
        ]
        label_columns = alias_columns(
            table_name=F.lit(key.table), column_name=F.lit(key.column)
        )
        return union_all(key_dfs).select(*label_columns, "*")

    reference_counts = (
        union_all(map(union_key_values, FOREIGN_KEYS))
        .groupBy(*group_keys, "value")
        .agg(
            F.count("child").alias("children"),
            F.max("parent_deleted").alias("parent_deleted"),
        )
    )
    all_foreign_keys = local_frame(
        reference_counts.sparkSession,
        [(key.table, key.column) for key in FOREIGN_KEYS],
        "table_name string, column_name string",
    )
    is_dangling = F.col("value").isNotNull() & F.col("parent_deleted").isNull()
    return (
        union_all([reference_counts, all_foreign_keys])
        .groupBy(*group_keys)
        .agg(
            total("children").alias("child_rows"),
            total("children", F.col("value").isNull()).alias("null_refs"),
            total("children", is_dangling).alias("dangling_refs"),
            F.count_if(is_dangling).alias("dangling_ids"),
            total("children", F.col("parent_deleted")).alias("deleted_refs"),
        )
    )


def find_missed_soft_deletes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find rows soft-deleted after their last extract day, which stay active in the warehouse."""
    last_extract_day = day_of(F.greatest(*CHANGE_TIME_COLUMNS))
    columns = alias_columns(
        row_id="id", deleted_at="deleted_at", last_extract_day=last_extract_day
    )
    combined = stack_tables({name: df.select(*columns) for name, df in tables.items()})
    last_day = F.col("last_extract_day")
    is_missed = F.col("deleted_at").isNotNull() & (
        last_day.isNull() | (last_day < day_of("deleted_at"))
    )
    return combined.filter(is_missed).distinct()


def reconcile_order_totals(
    transactions: DataFrame, transaction_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile charged order totals with line items at current prices, ignoring vouchers."""
    line_items = deduplicate_by_id(
        transaction_items,
        *alias_columns(transactions_id="transaction_id"),
        "product_id",
        "quantity"
    )
    prices = deduplicate_by_id(products, "price", id_as="product_id")
    line_totals = (
        lookup(line_items, prices, "product_id")
        .groupBy("transactions_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(line_amount().isNull()).alias("unpriced_lines"),
            F.sum(line_amount()).alias("line_amount"),
        )
    )
    orders = deduplicate_by_id(transactions, "total", id_as="transactions_id")
    orders = lookup(orders, line_totals, "transactions_id")

    difference = F.col("total") - F.col("line_amount")
    status = (
        F.when(F.col("line_count") == 0, "no_lines")
        .when(F.col("total").isNull() | (F.col("unpriced_lines") > 0), "incomplete")
        .when(F.abs(difference) <= MONEY_TOLERANCE, "equal")
        .when(difference < 0, "charged_less")
        .otherwise("charged_more")
    )
    measures = ["line_count", "unpriced_lines", "line_amount"]
    return orders.fillna(0, measures).withColumn("verdict", status)
