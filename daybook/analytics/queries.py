"""Entry points that run the analytics reports on a folder of exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import (
    accounts,
    activity,
    baskets,
    challenges,
    dashboard,
    estimates,
    sales,
    search,
)
from daybook.functions.times import ONE_DAY, month_of
from daybook.operators.merge import get_latest_records
from daybook.sources.dataset import LAST_EXPORTED_DAY, Dataset
from daybook.sources.deliveries import VERSION_COLUMNS, parse_landed_rows
from daybook.sources.logs import OPEN_CATEGORY, OPEN_PRODUCT, SEARCH_PRODUCT
from daybook.storage import new_temp_path
from daybook.warehouse.facts import CHALLENGE_FACT, rebuild_facts
from daybook.warehouse.queries import create_warehouse
from daybook.warehouse.table import publish

_ORDER_TABLES = ("transactions", "transaction_items")
_CATALOG_TABLES = ("products", "product_impact_categories", "impact_categories")
_ATTEMPT_TABLES = ("challenge_logs", "challenge_confirmations")
_IMPACT_TABLES = (
    "challenge_confirmations",
    "challenge_impact_categories",
    "impact_categories",
)


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily orders, buyers and revenue, with a trailing 7-day window and a running total."""
    return sales.daily_trend(Dataset(spark, folder).table("transactions"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by month, status and payment method, with all subtotals."""
    return sales.cube(Dataset(spark, folder).table("transactions"))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per impact category, without double counting."""
    return sales.category_revenue(
        **Dataset(spark, folder).tables(*_ORDER_TABLES, *_CATALOG_TABLES)
    )


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products in each impact category."""
    return sales.best_sellers(
        **Dataset(spark, folder).tables("transaction_items", *_CATALOG_TABLES)
    )


def voucher_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, buyers, revenue and late redemptions per voucher, using its latest record."""
    dataset = Dataset(spark, folder)
    vouchers = get_latest_records(
        parse_landed_rows(dataset.landed_records(), "vouchers"),
        ["vouchers_id"],
        VERSION_COLUMNS,
    )
    return sales.voucher_usage(dataset.table("transactions"), vouchers)


def stock_cover(
    spark: SparkSession, folder: str, as_of: date = LAST_EXPORTED_DAY
) -> DataFrame:
    """Estimate each product's days of stock cover at its recent sales rate."""
    return sales.stock_cover(
        **Dataset(spark, folder).tables(*_ORDER_TABLES, "products"), as_of=as_of
    )


def sales_star_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the denormalized order-line table for dashboards, partitioned by order month."""
    lines = sales.star_table(
        **Dataset(spark, folder).tables(*_ORDER_TABLES, *_CATALOG_TABLES, "users")
    )
    path = new_temp_path(spark, "sales-star")
    return publish(lines, path, {"order_month": month_of("order_date")})


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of products that are ordered together, with confidence and lift."""
    return baskets.frequent_product_pairs(
        Dataset(spark, folder).table("transaction_items")
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four products that are ordered together."""
    return baskets.frequent_itemsets(Dataset(spark, folder).table("transaction_items"))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one row per account with order, challenge and app activity metrics."""
    dataset = Dataset(spark, folder)
    tables = dataset.tables("users", "transactions", *_ATTEMPT_TABLES)
    profiles = accounts.summary(**tables, events=dataset.events())
    return publish(profiles, new_temp_path(spark, "user-summary"))


def buyer_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = LAST_EXPORTED_DAY
) -> DataFrame:
    """Score each buyer on recency, frequency and spend at the start of the day after `as_of`."""
    return accounts.rfm_scores(
        Dataset(spark, folder).table("transactions"), as_of + ONE_DAY
    )


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for each sign-up month cohort."""
    tables = Dataset(spark, folder).tables("users", "transactions", "challenge_logs")
    return accounts.cohort_retention(**tables)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are linked by shared emails or phone numbers."""
    return accounts.find_linked_accounts(Dataset(spark, folder).table("users"))


def challenge_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per challenge who responded, accepted, confirmed and were approved."""
    return challenges.participation(
        **Dataset(spark, folder).tables(*_ATTEMPT_TABLES, "challenges")
    )


def challenge_time_to_confirm(spark: SparkSession, folder: str) -> DataFrame:
    """Return each challenge acceptance with its next confirmation and the elapsed time."""
    return challenges.time_to_confirm(
        **Dataset(spark, folder).tables(*_ATTEMPT_TABLES, "challenges")
    )


def impact_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank users by the impact points of their completed challenges."""
    return challenges.leaderboard(**Dataset(spark, folder).tables(*_IMPACT_TABLES))


def impact_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return impact points earned per category and month, with running totals."""
    return challenges.monthly_impact(**Dataset(spark, folder).tables(*_IMPACT_TABLES))


def challenge_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each user's streaks of consecutive days with a challenge acceptance."""
    return challenges.streaks(Dataset(spark, folder).table("challenge_logs"))


def challenge_effect_on_spend(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 3, 29),
    last: date = date(2024, 7, 28),
) -> DataFrame:
    """Compare participants' orders in the four weeks before and after first accepting a challenge."""
    tables = Dataset(spark, folder).tables("challenge_logs", "transactions")
    return challenges.effect_on_spend(**tables, first=first, last=last)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact active user counts over rolling 1-, 7- and 28-day windows."""
    return activity.count_rolling_active_users(Dataset(spark, folder).events())


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's sessions with their attributed order counts."""
    dataset = Dataset(spark, folder)
    return activity.visits(dataset.events(), dataset.table("transactions"))


def search_to_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily conversion funnel from search to product view to order."""
    dataset = Dataset(spark, folder)
    return activity.daily_conversion_funnel(
        dataset.events(), dataset.table("transactions")
    )


def purchase_view_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with the buyer's views of that product in the preceding week."""
    dataset = Dataset(spark, folder)
    return activity.view_attribution(
        dataset.events(OPEN_PRODUCT), **dataset.tables(*_ORDER_TABLES)
    )


def product_browse_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the graph of transitions between product pages."""
    return activity.product_pagerank(Dataset(spark, folder).events(OPEN_PRODUCT))


def top_search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top 20 search keywords with their counts from the previous week."""
    return search.top_keywords(Dataset(spark, folder).events(SEARCH_PRODUCT))


def search_catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products that match each search keyword."""
    dataset = Dataset(spark, folder)
    return search.catalog_coverage(
        dataset.events(SEARCH_PRODUCT), dataset.table("products")
    )


def search_spelling_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest spelling corrections for search terms that are one edit away from a catalog word."""
    dataset = Dataset(spark, folder)
    return search.suggest_spelling_corrections(
        dataset.events(SEARCH_PRODUCT), dataset.table("products")
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily user sketches and merge them to estimate active users over longer periods."""
    sketches = estimates.daily_user_sketches(Dataset(spark, folder).events())
    return estimates.active_users(
        publish(sketches, new_temp_path(spark, "user-sketches"))
    )


def approx_order_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of order value per month and payment method."""
    return estimates.order_quantiles(Dataset(spark, folder).table("transactions"))


def approx_heavy_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent search keywords with their estimated counts."""
    return estimates.frequent_keywords(Dataset(spark, folder).events(SEARCH_PRODUCT))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in every column of every database table."""
    return estimates.column_cardinality(Dataset(spark, folder).tables())


def approx_category_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of impact categories, estimate the number of users who browsed both."""
    dataset = Dataset(spark, folder)
    return estimates.audience_overlap(
        dataset.events(OPEN_CATEGORY), dataset.table("impact_categories")
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse from the database snapshot and event log, and publish all chart data."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset, dataset.table_names())
    warehouse.seed_events(dataset.events())
    rebuild_facts(warehouse, [CHALLENGE_FACT])
    return publish(dashboard.build_chart_data(warehouse), f"{warehouse.root}/dashboard")
