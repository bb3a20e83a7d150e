"""Propensity models for challenge completion and repeat purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.analytics.challenges import acceptances_with_proof
from daybook.functions.columns import alias_columns, total
from daybook.functions.times import ONE_DAY, before, day_of
from daybook.models.learning import (
    ModelResult,
    predict_probability,
    evaluate_probabilities,
)
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import union_all
from daybook.operators.joins import lookup
from daybook.storage import materialize
from daybook.warehouse.facts import ATTEMPT_KEYS

PROOF_HORIZON = timedelta(days=7)
ORDER_HORIZON = timedelta(days=28)


def challenge_completion(
    challenge_logs: DataFrame,
    challenge_confirmations: DataFrame,
    challenges: DataFrame,
    users: DataFrame,
    first: date,
    last: date,
) -> ModelResult:
    """Predict the probability of proof within a week for each acceptance from `first` through `last`.

    The model trains on acceptances whose one-week label window closed before `first`. Features are
    challenge difficulty, user membership, and the completion history of both user and challenge.
    """
    valid_logs = challenge_logs.dropna(subset=ATTEMPT_KEYS).filter(
        before("created_at", last + ONE_DAY)
    )
    within_horizon = F.col("proof.created_at") <= F.col("created_at") + PROOF_HORIZON
    acceptances = materialize(
        acceptances_with_proof(valid_logs, challenge_confirmations).select(
            "challenge_logs_id",
            *ATTEMPT_KEYS,
            *alias_columns(
                day=day_of("created_at"), confirmed=within_horizon.eqNullSafe(True)
            ),
        )
    )
    examples = lookup(
        acceptances, deduplicate_by_id(users, "membership", id_as="user_id"), "user_id"
    )
    difficulties = deduplicate_by_id(challenges, "difficulty", id_as="challenge_id")
    examples = lookup(examples, difficulties, "challenge_id")
    for key in ATTEMPT_KEYS:
        examples = lookup(
            examples, _historical_log_odds(acceptances, key), [key, "day"]
        )
    examples = materialize(examples)

    predictions = predict_probability(
        examples.filter(F.col("day") < first - PROOF_HORIZON),
        examples.filter(F.col("day") >= first),
        "confirmed",
        numbers=[f"{key}_odds" for key in ATTEMPT_KEYS],
        categories=["membership", "difficulty"],
    ).select("challenge_logs_id", "confirmed", "probability")
    return ModelResult(predictions, evaluate_probabilities(predictions, "confirmed"))


def _historical_log_odds(acceptances: DataFrame, key: str) -> DataFrame:
    """Compute smoothed log odds of proof per `key` and day, using only closed label windows."""
    daily_counts = acceptances.groupBy(key, "day").agg(
        *alias_columns(
            kept=F.count_if("confirmed"), lapsed=F.count_if(~F.col("confirmed"))
        )
    )
    history_window = Window.partitionBy(key).orderBy(F.unix_date("day"))
    history_window = history_window.rangeBetween(
        Window.unboundedPreceding, -PROOF_HORIZON.days - 1
    )
    confirmed, unconfirmed = (
        F.zeroifnull(F.sum(name).over(history_window)) + 2
        for name in ("kept", "lapsed")
    )
    return daily_counts.select(
        key, "day", F.log(confirmed / unconfirmed).alias(f"{key}_odds")
    )


def predict_repeat_purchase(
    transactions: DataFrame, challenge_logs: DataFrame, users: DataFrame, today: date
) -> ModelResult:
    """Predict each existing buyer's probability of ordering in the four weeks starting `today`.

    The model trains on a snapshot from four weeks earlier, for which the labels are known.
    """
    daily_activity = materialize(
        union_all(
            deduplicate_by_id(
                df,
                "user_id",
                *alias_columns(day=day_of("created_at")),
                id_as=activity_type,
            )
            for activity_type, df in (
                ("order", transactions),
                ("answer", challenge_logs),
            )
        )
        .dropna(subset=["user_id", "day"])
        .groupBy("user_id", "day")
        .agg(*alias_columns(orders=F.count("order"), answers=F.count("answer")))
    )
    memberships = deduplicate_by_id(users, "membership", id_as="user_id")
    training_df, scoring_df = (
        _build_buyer_features(day, daily_activity)
        for day in (today - ORDER_HORIZON, today)
    )
    predictions = predict_probability(
        materialize(lookup(training_df, memberships, "user_id")),
        materialize(lookup(scoring_df, memberships, "user_id")),
        "ordered_again",
        numbers=training_df.drop("user_id", "ordered_again").columns,
        categories=["membership"],
    ).select("user_id", "ordered_again", "probability")
    return ModelResult(
        predictions, evaluate_probabilities(predictions, "ordered_again")
    )


def _build_buyer_features(today: date, daily_activity: DataFrame) -> DataFrame:
    """Build point-in-time features and the `ordered_again` label for users who ordered before `today`."""
    age_days = F.datediff(F.lit(today), "day")
    has_orders = F.col("orders") > 0
    order_age = F.when(has_orders & (age_days > 0), age_days)
    horizon = ORDER_HORIZON.days
    features = {
        "recency": F.min(order_age),
        "tenure": F.max(order_age),
        "all_orders": total("orders", age_days > 0),
        "quarter_orders": total("orders", age_days.between(1, 3 * horizon)),
        "recent_orders": total("orders", age_days.between(1, horizon)),
        "quarter_answers": total("answers", age_days.between(1, 3 * horizon)),
        "recent_answers": total("answers", age_days.between(1, horizon)),
    }
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.some(has_orders & age_days.between(1 - horizon, 0)).alias(
                "ordered_again"
            ),
            *[F.log1p(value).alias(name) for name, value in features.items()],
        )
        .dropna(subset="recency")
    )
