"""Daily demand forecasting per impact category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.analytics.sales import order_lines
from daybook.functions.columns import alias_columns, total
from daybook.functions.times import day_of
from daybook.models.learning import ModelResult
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import fill_missing_days, local_frame
from daybook.operators.joins import join, lookup
from daybook.storage import materialize
from daybook.warehouse.facts import linked_categories

# Half-life of the exponential decay used to weight historical sales.
HALF_LIFE_DAYS = 21
BASELINE_DAYS = 28

_CATEGORY = "impact_categories_id"


def forecast_units(
    transactions: DataFrame,
    transaction_items: DataFrame,
    product_impact_categories: DataFrame,
    impact_categories: DataFrame,
    first: date,
    days: int = 14,
) -> ModelResult:
    """Return forecast and actual units per category for `days` days starting on `first`.

    Each forecast is the shop's typical volume for that weekday, scaled by the category's recent
    sales relative to that weekly seasonality. Medians keep campaign days from skewing the
    seasonality. Training uses only orders before `first`. The quality metrics compare the absolute
    error with that of a four-week mean baseline.
    """
    last = first + timedelta(days=days - 1)
    product_sales = (
        order_lines(transactions, transaction_items, day=day_of("created_at"))
        .filter(F.col("day") <= last)
        .groupBy("day", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    categories = linked_categories(
        product_impact_categories, impact_categories, "product_id"
    )
    sales = materialize(
        join(product_sales, categories, "product_id")
        .groupBy(_CATEGORY, "day")
        .agg(total("units").alias("units"))
    )

    age_days = F.datediff(F.lit(first), "day")
    weight = F.when(age_days > 0, F.pow(0.5, age_days / HALF_LIFE_DAYS))
    levels = sales.groupBy(_CATEGORY).agg(
        F.sum(weight * F.col("units")).alias("weighted_units"),
        (total("units", age_days.between(1, BASELINE_DAYS)) / BASELINE_DAYS).alias(
            "baseline"
        ),
    )
    forecast_grid = deduplicate_by_id(impact_categories, id_as=_CATEGORY).withColumn(
        "day", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    forecast_grid = lookup(
        lookup(forecast_grid, levels, _CATEGORY),
        _day_shares(sales, weight, last),
        "day",
    )
    forecasts = materialize(
        lookup(forecast_grid, sales, [_CATEGORY, "day"]).select(
            _CATEGORY,
            *alias_columns(
                forecast_date="day",
                actual_units=F.zeroifnull("units"),
                forecast_units=F.greatest(
                    F.col("weighted_units") * F.col("share"), F.lit(0.0)
                ),
                baseline=F.zeroifnull("baseline"),
            ),
        )
    )
    errors = forecasts.agg(
        total("actual_units").alias("actual_units"),
        total(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias(
            "forecast_error"
        ),
        total(F.abs(F.col("baseline") - F.col("actual_units"))).alias("baseline_error"),
    )
    return ModelResult(forecasts.drop("baseline"), errors)


def _day_shares(sales: DataFrame, weight: Column, last: date) -> DataFrame:
    """For each day through `last`, divide typical weekday volume by its weighted sum over all past days."""
    end_row = local_frame(sales.sparkSession, [(last, 0)], "day date, units bigint")
    daily_totals = (
        sales.select("day", "units")
        .union(end_row)
        .groupBy("day")
        .agg(total("units").alias("units"))
    )
    past_units = F.when(weight.isNotNull(), F.col("units"))
    median = F.median(past_units).over(Window.partitionBy(F.weekday("day")))
    # Add-one smoothing avoids an all-zero forecast for a shop with no sales on most days.
    calendar = fill_missing_days(daily_totals, "day").withColumn(
        "usual", F.greatest(median, F.lit(0)) + 1
    )
    exposure = F.sum(weight * F.col("usual")).over(Window.partitionBy())
    return calendar.select("day", F.try_divide("usual", exposure).alias("share"))
