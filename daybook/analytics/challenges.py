"""Challenge analytics: participation, time to confirmation, impact points and effect on spend."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.functions.times import day_of, month_of, in_date_range, seconds_between
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import union_all
from daybook.operators.joins import join, lookup
from daybook.operators.ordered import aggregate_as_of, count_preceding_rows
from daybook.storage import materialize
from daybook.warehouse.facts import (
    ATTEMPT_KEYS,
    DECLINED,
    is_accepted,
    get_active_challenge_categories,
)


def participation(
    challenge_logs: DataFrame, challenge_confirmations: DataFrame, challenges: DataFrame
) -> DataFrame:
    """Count users per challenge who responded, declined, accepted, confirmed and were approved."""
    is_declined = F.col("status") == DECLINED
    funnel_steps = [
        challenge_logs.select(
            *ATTEMPT_KEYS,
            *alias_columns(
                answered=F.lit(True), declined=is_declined, accepted=is_accepted()
            ),
        ),
        challenge_confirmations.select(
            *ATTEMPT_KEYS, *alias_columns(confirmed=F.lit(True), approved=is_accepted())
        ),
    ]
    flags = ["answered", "declined", "accepted", "confirmed", "approved"]
    attempts = (
        union_all(funnel_steps)
        .dropna(subset=ATTEMPT_KEYS)
        .groupBy(*ATTEMPT_KEYS)
        .agg(*[F.some(flag).alias(flag) for flag in flags])
    )
    counts = (
        attempts.filter("answered")
        .groupBy("challenge_id")
        .agg(
            F.count("*").alias("answered_users"),
            F.count_if("declined").alias("declined_users"),
            F.count_if("accepted").alias("accepted_users"),
            F.count_if(F.col("accepted") & F.col("confirmed")).alias("confirmed_users"),
            F.count_if(F.col("accepted") & F.col("approved")).alias("approved_users"),
        )
    )
    details = deduplicate_by_id(challenges, "title", "difficulty", id_as="challenge_id")
    return lookup(counts, details, "challenge_id").select(
        *details.columns,
        *[f"{flag}_users" for flag in flags],
        F.try_divide("approved_users", "accepted_users").alias("completion_rate"),
    )


def acceptances_with_proof(
    challenge_logs: DataFrame, challenge_confirmations: DataFrame
) -> DataFrame:
    """As-of join each acceptance to its attempt's first confirmation at or after the acceptance.

    The match is returned as `proof`, a struct of `created_at`, `id` and `status`, or null if none.
    """
    acceptances = deduplicate_by_id(
        challenge_logs.filter(is_accepted()),
        *ATTEMPT_KEYS,
        "created_at",
        id_as="challenge_logs_id",
    )
    confirmations = challenge_confirmations.select(
        *ATTEMPT_KEYS,
        "created_at",
        F.struct("created_at", "id", "status").alias("proof"),
    )
    return aggregate_as_of(
        acceptances,
        confirmations,
        {"proof": F.min},
        ATTEMPT_KEYS,
        "created_at",
        looking_ahead=True,
    )


def time_to_confirm(
    challenge_logs: DataFrame, challenge_confirmations: DataFrame, challenges: DataFrame
) -> DataFrame:
    """Return each acceptance's time to confirmation and whether it met the challenge deadline."""
    deadlines = deduplicate_by_id(challenges, "date_end", id_as="challenge_id")
    acceptances = acceptances_with_proof(challenge_logs, challenge_confirmations)
    return lookup(acceptances, deadlines, "challenge_id").select(
        "challenge_logs_id",
        *alias_columns(
            confirmation_id="proof.id",
            confirmation_status="proof.status",
            wait_seconds=seconds_between("created_at", "proof.created_at"),
            in_time=F.col("proof.created_at") <= F.col("date_end"),
        ),
    )


def leaderboard(
    challenge_confirmations: DataFrame,
    challenge_impact_categories: DataFrame,
    impact_categories: DataFrame,
) -> DataFrame:
    """Rank users by the impact points of their approved challenges. Ties share a rank."""
    completions = (
        challenge_confirmations.filter(is_accepted())
        .select(*ATTEMPT_KEYS)
        .dropna()
        .distinct()
    )
    challenge_points = (
        get_active_challenge_categories(challenge_impact_categories, impact_categories)
        .groupBy("challenge_id")
        .agg(F.sum("impact_point").alias("worth"))
    )
    scores = materialize(
        lookup(completions, challenge_points, "challenge_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("completed_challenges"), total("worth").alias("points"))
    )
    ranks = count_preceding_rows(scores, "points", "ahead", descending=True)
    return lookup(
        scores, ranks.select("points", (F.col("ahead") + 1).alias("place")), "points"
    )


def monthly_impact(
    challenge_confirmations: DataFrame,
    challenge_impact_categories: DataFrame,
    impact_categories: DataFrame,
) -> DataFrame:
    """Aggregate completions and points by category and the month of each attempt's first approval."""
    completions = (
        challenge_confirmations.filter(is_accepted())
        .dropna(subset=[*ATTEMPT_KEYS, "created_at"])
        .groupBy(*ATTEMPT_KEYS)
        .agg(month_of(F.min("created_at")).alias("impact_month"))
    )
    categories = get_active_challenge_categories(
        challenge_impact_categories, impact_categories
    )
    cumulative_window = Window.partitionBy("impact_categories_id").orderBy(
        "impact_month"
    )
    return (
        join(completions, categories, "challenge_id")
        .groupBy("impact_categories_id", "impact_month", "category_name")
        .agg(
            F.count("*").alias("completions"),
            F.count_distinct("user_id").alias("participants"),
            total("impact_point").alias("points"),
        )
        .withColumn("points_to_date", F.sum("points").over(cumulative_window))
    )


def streaks(challenge_logs: DataFrame) -> DataFrame:
    """Summarize each user's daily acceptance streaks, breaking ties for longest by earliest start."""
    acceptances = challenge_logs.filter(is_accepted())
    active_days = (
        acceptances.select("user_id", day_of("created_at").alias("day"))
        .dropna()
        .distinct()
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    user_streaks = (
        active_days.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(F.count("*").alias("length"), F.min("day").alias("start"))
    )
    return user_streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        F.count("*").alias("streak_count"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("longest_start"),
    )


def effect_on_spend(
    challenge_logs: DataFrame,
    transactions: DataFrame,
    first: date,
    last: date,
    period: timedelta = timedelta(days=28),
) -> DataFrame:
    """Per challenge, compare participants' orders in the `period` before and after acceptance.

    Includes participants whose first acceptance is between `first` and `last`, inclusive. Period
    totals are the difference between the user's running totals at the two boundaries, which avoids
    joining acceptances to individual orders. Spend is summed as decimals, so differences are exact.
    """
    participants = (
        challenge_logs.filter(is_accepted())
        .dropna(subset=ATTEMPT_KEYS)
        .groupBy(*ATTEMPT_KEYS)
        .agg(F.min("created_at").alias("accepted"))
        .filter(in_date_range("accepted", first, last))
        .withColumns(
            {"start": F.col("accepted") - period, "end": F.col("accepted") + period}
        )
    )
    boundaries = participants.unpivot(
        list(ATTEMPT_KEYS), ["start", "accepted", "end"], "edge", "created_at"
    )
    orders = deduplicate_by_id(transactions, "user_id", "created_at", "total").select(
        "user_id",
        "created_at",
        *alias_columns(orders=F.lit(1), spend=F.col("total").cast("decimal(38,9)")),
    )
    aggregations = {"orders": F.sum, "spend": F.sum}
    running_totals = aggregate_as_of(
        boundaries, orders, aggregations, ["user_id"], "created_at", inclusive=False
    )

    def sum_between(measure: str, start: str, end: str) -> Column:
        return total(measure, F.col("edge") == end) - total(
            measure, F.col("edge") == start
        )

    return running_totals.groupBy("challenge_id").agg(
        F.count_if(F.col("edge") == "accepted").alias("participants"),
        sum_between("orders", "start", "accepted").alias("orders_before"),
        sum_between("orders", "accepted", "end").alias("orders_after"),
        sum_between("spend", "start", "accepted").cast("double").alias("spend_before"),
        sum_between("spend", "accepted", "end").cast("double").alias("spend_after"),
    )
