"""Stakeholder dashboard data, as a single long-format table that a charting tool can filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.analytics import sales
from daybook.functions.columns import ColumnOrName, as_column, alias_columns
from daybook.functions.text import normal_keyword
from daybook.functions.times import month_of
from daybook.operators.frames import union_all
from daybook.operators.joins import lookup
from daybook.sources.logs import OPEN_CATEGORY, OPEN_PRODUCT, SEARCH_PRODUCT, has_action
from daybook.warehouse.facts import ACCEPTED, ATTEMPT_KEYS, CHALLENGE_FACT, StoredFact
from daybook.warehouse.store import Warehouse
from daybook.warehouse.views import read_current_rows, read_stored_events

_STATUS = "challenge_confirmations_status"
_SALES_TABLES = (
    "transactions",
    "transaction_items",
    "products",
    "product_impact_categories",
    "impact_categories",
)


def build_chart_data(warehouse: Warehouse) -> DataFrame:
    """Return one (`chart`, `item`, `label`, `value`) row per bar, point or headline metric.

    `item` identifies a bar and `label` is its display name, which is not necessarily unique.
    Charts are not truncated, so consumers apply their own top-N limit. Sales are computed from
    order lines because the transaction fact deduplicates identical lines.
    """
    tables = {name: read_current_rows(warehouse, name) for name in _SALES_TABLES}
    product_names = tables["products"].select(
        *alias_columns(product_id="id", product_name="name")
    )
    return union_all(
        [
            *_sales_charts(tables, read_current_rows(warehouse, "users")),
            *_challenge_charts(StoredFact(warehouse, CHALLENGE_FACT).published()),
            *_activity_charts(read_stored_events(warehouse), product_names),
        ]
    )


def _sales_charts(tables: dict[str, DataFrame], users: DataFrame) -> list[DataFrame]:
    voucher_order_id = F.when(F.col("voucher_id") != "", F.col("id"))
    return [
        _sums(
            sales.star_table(**tables, users=users),
            _headline_metric("sales_amount", "amount"),
            _headline_metric("units_sold", "quantity"),
            _chart_point("products_sold", "product_id", "quantity", "product_name"),
        ),
        _sums(
            sales.category_revenue(**tables),
            _chart_point(
                "sales_by_category", "impact_categories_id", "revenue", "category_name"
            ),
        ),
        _distinct_counts(
            tables["transactions"],
            _headline_metric("orders", "id"),
            _headline_metric("orders_with_voucher", voucher_order_id),
            _headline_metric("buyers", "user_id"),
        ),
    ]


def _challenge_charts(fact: DataFrame) -> list[DataFrame]:
    approved = fact.filter(F.col(_STATUS) == ACCEPTED)
    earned_points = approved.select(
        *ATTEMPT_KEYS, "impact_categories_id", "category_name", "impact_point"
    )
    return [
        _distinct_counts(
            fact,
            _headline_metric("challenge_users", "user_id"),
            _chart_point("challenge_users_by_status", _STATUS, "user_id"),
            _chart_point(
                "challenge_users_by_month",
                month_of("confirmation_upload_date"),
                "user_id",
            ),
            _chart_point(
                "users_by_challenge", "challenge_id", "user_id", "challenge_name"
            ),
        ),
        _sums(
            earned_points.distinct(),
            _headline_metric("impact_points", "impact_point"),
            _chart_point(
                "impact_by_category",
                "impact_categories_id",
                "impact_point",
                "category_name",
            ),
        ),
    ]


def _activity_charts(events: DataFrame, product_names: DataFrame) -> list[DataFrame]:
    def flag_action(action: str) -> Column:
        return F.when(has_action(action), 1)

    view_counts = (
        events.filter(has_action(OPEN_PRODUCT))
        .groupBy(*alias_columns(product_id="argument"))
        .count()
    )
    return [
        _distinct_counts(
            events,
            _headline_metric("active_users", "user_id"),
            _chart_point("active_users_by_day", "local_day", "user_id"),
        ),
        _sums(
            events,
            _chart_point("events_by_action", "action", F.lit(1)),
            _chart_point("categories_opened", "argument", flag_action(OPEN_CATEGORY)),
            _chart_point(
                "keywords_searched",
                normal_keyword("argument"),
                flag_action(SEARCH_PRODUCT),
            ),
        ),
        _sums(
            lookup(view_counts, product_names, "product_id"),
            _chart_point("products_opened", "product_id", "count", "product_name"),
        ),
    ]


def _headline_metric(name: str, value: ColumnOrName) -> Column:
    return _chart_point("headline", F.lit(name), value)


def _chart_point(
    chart: str, item: ColumnOrName, value: ColumnOrName, label: str | None = None
) -> Column:
    """Build a row's data point struct for a chart. Null values are dropped before aggregation."""
    item = as_column(item).cast("string")
    display_label = F.coalesce(label or item, item, F.lit("(unknown)"))
    return F.struct(
        *alias_columns(chart=F.lit(chart), item=item, label=display_label, value=value)
    )


def _sums(df: DataFrame, *points: Column) -> DataFrame:
    return _aggregate_points(df, points, F.sum("value"))


def _distinct_counts(df: DataFrame, *points: Column) -> DataFrame:
    return _aggregate_points(df, points, F.count_distinct("value"))


def _aggregate_points(
    df: DataFrame, points: tuple[Column, ...], measure: Column
) -> DataFrame:
    """Aggregate the data points of several charts in a single pass over `df`."""
    exploded = df.select(F.inline(F.array(*points))).dropna(subset="value")
    aggregations = alias_columns(label=F.min("label"), value=measure.cast("double"))
    return exploded.groupBy("chart", "item").agg(*aggregations)
