"""Order, revenue and inventory analytics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, alias_columns, total
from daybook.functions.times import day_of, month_of
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import fill_missing_days
from daybook.operators.joins import join, lookup
from daybook.operators.ordered import top_per_group
from daybook.warehouse.facts import line_amount, linked_categories


def order_lines(
    transactions: DataFrame, transaction_items: DataFrame, **order_columns: ColumnOrName
) -> DataFrame:
    """Inner join deduplicated order lines to their orders, adding the aliased `order_columns`."""
    orders = deduplicate_by_id(
        transactions, *alias_columns(**order_columns), id_as="transaction_id"
    )
    lines = deduplicate_by_id(
        transaction_items,
        "transaction_id",
        "product_id",
        "quantity",
        id_as="transaction_items_id",
    )
    return join(lines, orders, "transaction_id")


def _order_measures() -> list[Column]:
    return alias_columns(
        order_count=F.count("*"),
        buyers=F.count_distinct("user_id"),
        revenue=total("total"),
    )


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by day, with rolling 7-day and cumulative revenue."""
    orders = deduplicate_by_id(
        transactions,
        *alias_columns(order_date=day_of("created_at")),
        "user_id",
        "total",
    )
    daily = (
        orders.dropna(subset="order_date").groupBy("order_date").agg(*_order_measures())
    )
    date_window = Window.orderBy("order_date")
    return fill_missing_days(daily, "order_date").withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(date_window),
        }
    )


def cube(transactions: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue over a cube of month, status and payment method.

    `rolled_up` is the grouping ID, a bitmask with values 4, 2 and 1 set when the respective
    dimension is rolled up. It distinguishes subtotals from null dimension values. Orders are
    pre-aggregated per buyer to reduce the number of rows the cube expands.
    """
    dimensions = ["order_month", "status", "payment_method"]
    orders_with_month = transactions.withColumn("order_month", month_of("created_at"))
    return (
        deduplicate_by_id(orders_with_month, *dimensions, "user_id", "total")
        .groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("orders"), F.sum("total").alias("spend"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            total("spend").alias("revenue"),
        )
        .select("rolled_up", *dimensions, "order_count", "buyers", "revenue")
    )


def category_revenue(
    transactions: DataFrame,
    transaction_items: DataFrame,
    products: DataFrame,
    product_impact_categories: DataFrame,
    impact_categories: DataFrame,
) -> DataFrame:
    """Compute monthly sales per category, allocating each line's amount evenly to its categories.

    Uncategorized lines are grouped under a null category, so total revenue reconciles with the
    total amount of all priced lines.
    """
    monthly_sales = (
        order_lines(transactions, transaction_items, order_month=month_of("created_at"))
        .dropna(subset="quantity")
        .groupBy("order_month", "product_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    prices = deduplicate_by_id(
        products.dropna(subset="price"), "price", id_as="product_id"
    )
    categories = linked_categories(
        product_impact_categories, impact_categories, "product_id"
    )
    allocations = categories.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("product_id"))
    )
    return (
        lookup(join(monthly_sales, prices, "product_id"), allocations, "product_id")
        .groupBy("order_month", "impact_categories_id", "category_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(line_amount() / F.coalesce("sharers", F.lit(1))).alias("revenue"),
        )
    )


def best_sellers(
    transaction_items: DataFrame,
    products: DataFrame,
    product_impact_categories: DataFrame,
    impact_categories: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the top products per category by units sold, breaking ties by lowest product ID."""
    units_sold = (
        deduplicate_by_id(transaction_items, "product_id", "quantity")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units") > 0)
    )
    product_names = deduplicate_by_id(
        products, *alias_columns(product_name="name"), id_as="product_id"
    )
    categories = linked_categories(
        product_impact_categories, impact_categories, "product_id"
    )
    category_sales = join(
        join(units_sold, product_names, "product_id"), categories, "product_id"
    )
    top_products = top_per_group(
        category_sales, ["impact_categories_id"], [F.desc("units"), "product_id"], top_n
    )
    return top_products.select(
        "impact_categories_id", "place", "product_id", "product_name", "units"
    )


def voucher_usage(transactions: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, revenue and post-expiry orders per voucher ID used in an order.

    `vouchers` must have one row per `vouchers_id`. A discount is parsed as a percentage if it
    consists of one to three digits and an optional percent sign.
    """
    percent = F.regexp_extract("discount", r"\A(\d{1,3})%?\z", 1).try_cast("int")
    voucher_details = vouchers.select(
        *alias_columns(voucher_id="vouchers_id", discount_percent=percent),
        "code",
        "expired_at",
    )
    voucher_orders = transactions.filter(F.col("voucher_id") != "")
    orders = deduplicate_by_id(
        voucher_orders, "voucher_id", "user_id", "total", "created_at"
    )
    is_expired = F.col("created_at") > F.col("expired_at")
    return (
        lookup(orders, voucher_details, "voucher_id")
        .groupBy("voucher_id", "code", "discount_percent")
        .agg(*_order_measures(), F.count_if(is_expired).alias("orders_after_expiry"))
    )


def stock_cover(
    transactions: DataFrame,
    transaction_items: DataFrame,
    products: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute days of stock cover per product from its sales in the 28 days ending on `as_of`."""
    lookback = timedelta(days=28)
    is_recent = (F.col("order_date") > as_of - lookback) & (
        F.col("order_date") <= as_of
    )
    sales = (
        order_lines(transactions, transaction_items, order_date=day_of("created_at"))
        .groupBy("product_id")
        .agg(
            *alias_columns(
                units_28d=total("quantity", is_recent), last_sold_on=F.max("order_date")
            )
        )
    )
    stock, units = F.col("stock"), F.col("units_28d")
    on_hand = F.when(stock < 0, 0.0).otherwise(stock)
    return (
        lookup(
            deduplicate_by_id(products, "stock", id_as="product_id"),
            sales,
            "product_id",
        )
        .fillna({"units_28d": 0})
        .withColumn("days_of_cover", F.when(units > 0, on_hand * lookback.days / units))
    )


def star_table(
    transactions: DataFrame,
    transaction_items: DataFrame,
    users: DataFrame,
    products: DataFrame,
    product_impact_categories: DataFrame,
    impact_categories: DataFrame,
) -> DataFrame:
    """Build a denormalized table with one row per order line.

    Categories are aggregated per product to avoid join fan-out, so amounts remain additive.
    """
    lines = order_lines(
        transactions,
        transaction_items,
        order_date=day_of("created_at"),
        status="status",
        user_id="user_id",
    )
    buyers = deduplicate_by_id(users, "gender", "membership", id_as="user_id")
    catalog = deduplicate_by_id(
        products, *alias_columns(product_name="name"), "price", id_as="product_id"
    )
    # The collected set is bounded by the small, fixed number of categories.
    category_names = F.array_join(F.array_sort(F.collect_set("category_name")), "|")
    product_impact = (
        linked_categories(product_impact_categories, impact_categories, "product_id")
        .groupBy("product_id")
        .agg(
            F.when(F.count("category_name") > 0, category_names).alias(
                "category_names"
            ),
            F.sum("impact_point").alias("impact_points"),
        )
    )
    product_dim = catalog.join(product_impact, "product_id", "full")
    return lookup(lookup(lines, buyers, "user_id"), product_dim, "product_id").select(
        "transaction_items_id",
        *alias_columns(transactions_id="transaction_id"),
        "order_date",
        "status",
        "user_id",
        "gender",
        "membership",
        "product_id",
        "product_name",
        "quantity",
        line_amount().alias("amount"),
        "category_names",
        "impact_points",
    )
