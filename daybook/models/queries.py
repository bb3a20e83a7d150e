"""Model entry points that read an export folder, write quality metrics and return predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.models.categories import suggest_categories
from daybook.models.demand import forecast_units
from daybook.models.interests import find_interests
from daybook.models.propensity import challenge_completion, predict_repeat_purchase
from daybook.models.recommendations import recommend
from daybook.models.segments import segment_users
from daybook.sources.dataset import Dataset
from daybook.sources.logs import SEARCH_PRODUCT
from daybook.storage import new_temp_path

# Start of the holdout period, which covers the last four weeks of orders.
HOLDOUT_START = date(2024, 7, 29)

_CATEGORY_TABLES = ("product_impact_categories", "impact_categories")


def product_recommendations(
    spark: SparkSession, folder: str, today: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten products for each buyer based on orders before `today`."""
    tables = Dataset(spark, folder).tables("transactions", "transaction_items")
    return recommend(**tables, today=today).report(
        new_temp_path(spark, "recommendation-quality")
    )


def challenge_completion_model(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 7, 22),
    last: date = date(2024, 8, 18),
) -> DataFrame:
    """Predict the probability of proof within a week for each acceptance in the date range."""
    tables = Dataset(spark, folder).tables(
        "challenge_logs", "challenge_confirmations", "challenges", "users"
    )
    result = challenge_completion(**tables, first=first, last=last)
    return result.report(new_temp_path(spark, "completion-quality"))


def repeat_purchase_model(
    spark: SparkSession, folder: str, today: date = HOLDOUT_START
) -> DataFrame:
    """Predict each buyer's probability of ordering again within four weeks."""
    tables = Dataset(spark, folder).tables("transactions", "challenge_logs", "users")
    return predict_repeat_purchase(**tables, today=today).report(
        new_temp_path(spark, "repeat-quality")
    )


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment accounts by purchasing, challenge participation and browsing activity."""
    dataset = Dataset(spark, folder)
    tables = dataset.tables("users", "transactions", "challenge_logs")
    return segment_users(**tables, events=dataset.events()).report(
        new_temp_path(spark, "segments")
    )


def category_demand_forecast(
    spark: SparkSession, folder: str, first: date = date(2024, 8, 12)
) -> DataFrame:
    """Return two weeks of forecast and actual daily units for each impact category."""
    tables = Dataset(spark, folder).tables(
        "transactions", "transaction_items", *_CATEGORY_TABLES
    )
    return forecast_units(**tables, first=first).report(
        new_temp_path(spark, "forecast-quality")
    )


def product_category_suggestion(
    spark: SparkSession, folder: str, learn_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Suggest an impact category for each new or uncategorized product from its name and description."""
    tables = Dataset(spark, folder).tables("products", *_CATEGORY_TABLES)
    result = suggest_categories(**tables, learn_before=learn_before)
    return result.report(new_temp_path(spark, "suggestion-quality"))


def search_intent_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each search keyword to a shopping interest topic."""
    searches = Dataset(spark, folder).events(SEARCH_PRODUCT)
    return find_interests(searches).report(new_temp_path(spark, "interests"))
