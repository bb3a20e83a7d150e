"""User behavior analytics based on the app's activity log events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.analytics.sales import order_lines
from daybook.functions.columns import alias_columns, total
from daybook.functions.times import day_of, time_bucket
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import fill_missing_days
from daybook.operators.graphs import page_rank
from daybook.operators.intervals import range_join, sessions, aggregate_trailing_events
from daybook.operators.joins import lookup
from daybook.operators.ordered import with_previous_row
from daybook.sources.logs import OPEN_CATEGORY, OPEN_PRODUCT, SEARCH_PRODUCT, has_action
from daybook.storage import materialize

# Inactivity timeout: a session ends when the gap between events exceeds this.
SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("user_id", "session_start")

ACTIVITY_WINDOWS = (1, 7, 28)


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact daily counts of new users and of users active in the last 1, 7 and 28 days.

    On any given day, a user is counted only via their most recent active day. Each active day thus
    covers the days until the user's next one, so sums can replace a distinct count per window.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    user_window = Window.partitionBy("user_id").orderBy("local_day")
    days_until_next = F.datediff(F.lead("local_day").over(user_window), "local_day")
    active_days = (
        events.select("user_id", "local_day")
        .distinct()
        .select(
            "local_day",
            F.least(days_until_next, F.lit(max_window_days)).alias("covers"),
            F.lag("local_day").over(user_window).isNull().alias("is_new"),
        )
    )
    age = F.col("age")
    daily_counts = (
        active_days.groupBy(*active_days.columns)
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("covers") - 1)))
        .groupBy(F.date_add("local_day", age).alias("local_day"))
        .agg(
            *[
                total("count", age < days).alias(f"users_{days}d")
                for days in ACTIVITY_WINDOWS
            ],
            total("count", F.col("is_new") & (age == 0)).alias("new_users"),
        )
    )
    remaining_activity = F.sum("users_1d").over(Window.orderBy(F.desc("local_day")))
    observed = (
        daily_counts.withColumn("to_come", remaining_activity)
        .filter("to_come > 0")
        .drop("to_come")
    )
    return fill_missing_days(observed, "local_day")


def visits(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessionize events by user, and count each session's events per action and attributed orders.

    An order is attributed to a session if it was created during it or within `SESSION_GAP` after it.
    """
    action_filters = {
        "category_opens": has_action(OPEN_CATEGORY),
        "product_opens": has_action(OPEN_PRODUCT),
        "searches": has_action(SEARCH_PRODUCT),
    }
    user_sessions = materialize(
        sessions(events, "user_id", "event_time", SESSION_GAP, **action_filters)
    )
    orders = deduplicate_by_id(transactions, "user_id", "created_at")
    bounds = ("session_start", F.col("session_end") + SESSION_GAP)
    attributed_orders = range_join(
        orders, user_sessions, ["user_id"], "created_at", bounds, SESSION_GAP
    )
    order_counts = attributed_orders.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("order_count")
    )
    return lookup(user_sessions, order_counts, SESSION_KEY).fillna({"order_count": 0})


def daily_conversion_funnel(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count users at each step of the same-day funnel: search, then product view, then order."""
    user_day_keys = ["user_id", "local_day"]
    event_time = F.col("event_time")
    # Timestamps have second precision, so the number of distinct steps per user and day is bounded.
    steps = (
        events.filter(~has_action(OPEN_CATEGORY))
        .select(*user_day_keys, "action", "event_time")
        .distinct()
    )
    searched_at = F.min(F.when(has_action(SEARCH_PRODUCT), event_time)).over(
        Window.partitionBy(*user_day_keys)
    )
    searchers = (
        steps.withColumn("searched_at", searched_at)
        .filter(event_time >= F.col("searched_at"))
        .groupBy(*user_day_keys)
        .agg(F.min(F.when(has_action(OPEN_PRODUCT), event_time)).alias("opened_at"))
    )
    last_orders = transactions.groupBy(
        "user_id", day_of("created_at").alias("local_day")
    ).agg(F.max("created_at").alias("ordered_at"))
    return (
        lookup(searchers, last_orders, user_day_keys)
        .groupBy("local_day")
        .agg(
            F.count("*").alias("searched_users"),
            F.count("opened_at").alias("opened_users"),
            F.count_if(F.col("ordered_at") >= F.col("opened_at")).alias(
                "ordered_users"
            ),
        )
        .withColumn("conversion", F.col("ordered_users") / F.col("searched_users"))
    )


def view_attribution(
    product_opens: DataFrame,
    transactions: DataFrame,
    transaction_items: DataFrame,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """For each order line, aggregate the buyer's views of that product in the `lookback` window."""
    join_keys = ["user_id", "product_id"]
    lines = order_lines(
        transactions, transaction_items, user_id="user_id", time="created_at"
    )
    lines = materialize(lines.select("transaction_items_id", *join_keys, "time"))
    views = product_opens.select(
        "user_id", *alias_columns(product_id="argument", time="event_time")
    )
    return aggregate_trailing_events(lines, views, join_keys, "time", lookback).select(
        "transaction_items_id",
        *join_keys,
        *alias_columns(
            view_count="event_count",
            first_view_at="first_event",
            last_view_at="last_event",
        ),
    )


def product_moves(product_opens: DataFrame) -> DataFrame:
    """Return a (`source`, `target`) edge for each in-session transition to a different product."""
    order_cols = ["event_time", "entry_id"]
    views = (
        product_opens.dropna(subset="argument")
        .select("user_id", *order_cols, "argument")
        .distinct()
    )
    bucket = time_bucket("event_time", SESSION_GAP)
    lagged = with_previous_row(materialize(views), ["user_id"], order_cols, bucket)
    same_session = F.col("event_time") <= F.col("previous.event_time") + SESSION_GAP
    edges = lagged.filter(same_session).select(
        *alias_columns(source="previous.argument", target="argument")
    )
    return edges.filter(F.col("source") != F.col("target"))


def product_pagerank(product_opens: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the graph of transitions between product pages."""
    ranks = page_rank(product_moves(product_opens))
    return ranks.toDF("product_id", "moves_in", "moves_out", "score")
