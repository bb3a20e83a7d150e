"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, quoted
from daybook.functions.text import normal_keyword
from daybook.functions.times import month_of, week_of
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import stack_tables
from daybook.operators.joins import join, semi_join
from daybook.operators.profiling import build_aggregate_map
from daybook.storage import materialize

# Distinct-count sketches have 2**14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the exact event count and a HyperLogLog sketch of user ids (`users`) per local day."""
    return events.groupBy("local_day").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated users per day, week, month and overall."""
    period_starts = {
        "day": F.col("local_day"),
        "week": week_of("local_day"),
        "month": F.trunc("local_day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = daily_sketches.withColumns(period_starts).unpivot(
        daily_sketches.columns, list(period_starts), "grain", "start"
    )
    return (
        periods.groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("local_day")).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
        .drop("start")
    )


def column_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""

    def build_stats_sql(column: str) -> str:
        # Hash first to support every data type, as well as empty strings, which the sketch skips.
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
        )
        approx_distinct = f"hll_sketch_estimate({sketch})"
        return f"struct(count({column}) AS filled_values, {approx_distinct} AS approx_distinct)"

    def profile_table(df: DataFrame) -> DataFrame:
        stats_map = build_aggregate_map(
            {name: build_stats_sql(quoted(name)) for name in df.columns}
        )
        column_stats = df.agg(stats_map.alias("by_name")).select(F.explode("by_name"))
        return column_stats.select(*alias_columns(column_name="key"), "value.*")

    return stack_tables({name: profile_table(df) for name, df in tables.items()})


def order_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of order totals per month and payment method."""
    percentiles = (50, 90, 99)
    group_cols = ["order_month", "payment_method"]
    orders = transactions.dropna(subset="total").withColumn(
        "order_month", month_of("created_at")
    )
    quantiles = F.percentile_approx(
        "total", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        deduplicate_by_id(orders, *group_cols, "total")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            *[quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
        )
    )


def frequent_keywords(searches: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every keyword with at least `min_share` of all searches, and none below half of that.

    A frequent-items sketch with m counters has an error below 3.5 / m of all searches. This one is
    sized for an error below `min_share` / 4, and the reporting threshold is 0.75 * `min_share`.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    heavy_hitters = searches.select(normal_keyword("argument").alias("keyword")).agg(
        F.expr(f"approx_top_k(keyword, {top_k}, {max_items_tracked})").alias(
            "heaviest"
        ),
        F.count("*").alias("total_searches"),
    )
    keywords = heavy_hitters.select(
        F.inline("heaviest").alias("keyword", "approx_searches"), "total_searches"
    )
    return keywords.filter(
        F.col("approx_searches") >= 0.75 * min_share * F.col("total_searches")
    )


def audience_overlap(
    category_opens: DataFrame, impact_categories: DataFrame
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of category names.

    Users are aggregated into one theta sketch per category, so the self-join only pairs sketches.
    It stays small because the categories are a short, fixed list.
    """
    views = category_opens.select("user_id", *alias_columns(name="argument"))
    audiences = materialize(
        semi_join(views, impact_categories, "name")
        .groupBy("name")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        .withColumn("position", F.row_number().over(Window.orderBy("name")))
    )
    position = F.col("position")
    audiences_b = audiences.filter(position > 1).select(
        *alias_columns(category_b="name", users_b="users"),
        F.explode(F.sequence(F.lit(1), position - 1)).alias("position"),
    )
    pairs = join(
        audiences_b, audiences.toDF("category_a", "users_a", "position"), "position"
    )
    union = F.theta_sketch_estimate(F.theta_union("users_a", "users_b", SKETCH_BITS))
    intersection = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return pairs.select(
        "category_a",
        "category_b",
        *alias_columns(approx_either=union, approx_both=F.least(intersection, union)),
    )
