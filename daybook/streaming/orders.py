"""Maintain order counts and revenue per month and status from incoming order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.columns import alias_columns, total
from daybook.functions.times import month_of
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.merge import merge_latest
from daybook.sources.deliveries import VERSION_COLUMNS, parse_landed_rows
from daybook.storage import Stage
from daybook.warehouse.store import ORIGIN_FIELDS, with_null_origin
from daybook.warehouse.table import Table

_ORDER_KEY = "transactions_id"
_ORDER_SCHEMA = f"{_ORDER_KEY} string, order_month string, status string, total double"
_TOTALS_SCHEMA = "order_month string, status string, order_count bigint, revenue double"


class OrderTotals:
    """Maintains the `totals` table, aggregated over the latest version of each order.

    Each micro-batch must contain complete deliveries. An update can move an order to another month
    or status. Both the old and new months are fully re-aggregated, avoiding the rounding error that
    applying deltas would accumulate. The merge is computed once, using only the IDs and versions of
    the stored orders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        partitioning = {"order_month": F.col("order_month")}
        versioned_schema = StructType(
            [*StructType.fromDDL(_ORDER_SCHEMA), *ORIGIN_FIELDS]
        )
        self.orders = Table(spark, f"{root}/orders", versioned_schema, partitioning)
        self.totals = Table(spark, f"{root}/totals", _TOTALS_SCHEMA, partitioning)

    def seed(self, transactions: DataFrame) -> None:
        """Initialize both tables from a snapshot of the database's orders."""
        columns = [month_of("created_at").alias("order_month"), "status", "total"]
        self.orders.replace(
            with_null_origin(
                deduplicate_by_id(transactions, *columns, id_as=_ORDER_KEY)
            )
        )
        self.totals.replace(_aggregate_totals(self.orders.read()))

    def __call__(self, records: DataFrame) -> None:
        """Upsert a micro-batch of orders and recompute the affected totals.

        Totals are written first: once orders are overwritten, a replay cannot determine which
        months they previously belonged to.
        """
        with Stage.temporary(self.spark) as stage:
            batch_df = parse_landed_rows(
                records, "transactions", keep=stage.keep
            ).dropna(subset=_ORDER_KEY)
            with_month_df = batch_df.withColumn("order_month", month_of("created_at"))
            updates_df = with_month_df.to(self.orders.schema)
            edits_df = merge_latest(
                self.orders.located(), updates_df, [_ORDER_KEY], VERSION_COLUMNS
            )
            pending_edit = self.orders.edit(edits_df, stage)
            self.totals.replace(
                _aggregate_totals(pending_edit.result()), pending_edit.partitions
            )
            pending_edit.commit()


def _aggregate_totals(orders_df: DataFrame) -> DataFrame:
    aggregates = alias_columns(order_count=F.count("*"), revenue=total("total"))
    return orders_df.groupBy("order_month", "status").agg(*aggregates)
