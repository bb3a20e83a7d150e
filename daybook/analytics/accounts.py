"""Account analytics: activity summaries, RFM scores, cohort retention and linked accounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.functions.text import trim_whitespace
from daybook.functions.times import before, day_of, month_number, month_of
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import union_all
from daybook.operators.graphs import connected_components
from daybook.operators.joins import join, lookup
from daybook.operators.ordered import count_preceding_rows
from daybook.sources.logs import OPEN_PRODUCT, SEARCH_PRODUCT, has_action
from daybook.storage import materialize
from daybook.warehouse.facts import ATTEMPT_KEYS, is_accepted


def summary(
    users: DataFrame,
    transactions: DataFrame,
    challenge_logs: DataFrame,
    challenge_confirmations: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return one row per account with order, challenge and app activity metrics.

    The sources are unioned and aggregated by user once, which avoids a join per source.
    """

    def get_accepted_attempts(df: DataFrame, output_col: str) -> DataFrame:
        attempts = df.filter(is_accepted()).select(*ATTEMPT_KEYS).distinct()
        return attempts.withColumnRenamed("challenge_id", output_col)

    activity_dfs = [
        deduplicate_by_id(
            transactions, "user_id", "total", "created_at", id_as="order_id"
        ),
        get_accepted_attempts(challenge_logs, "accepted"),
        get_accepted_attempts(challenge_confirmations, "completed"),
        events.select("user_id", "action", "event_time"),
    ]
    user_metrics = (
        union_all(activity_dfs)
        .groupBy("user_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total").alias("spend"),
            F.max("created_at").alias("last_order_at"),
            F.count("accepted").alias("accepted_challenges"),
            F.count("completed").alias("completed_challenges"),
            F.count_if(has_action(OPEN_PRODUCT)).alias("product_opens"),
            F.count_if(has_action(SEARCH_PRODUCT)).alias("searches"),
            F.max("event_time").alias("last_seen_at"),
        )
    )
    return lookup(
        deduplicate_by_id(users, "membership", id_as="user_id"), user_metrics, "user_id"
    ).fillna(0)


def rfm_scores(transactions: DataFrame, reference_date: date) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, using orders before `reference_date`.

    Scores are exact quintiles based on the fraction of buyers who rank strictly lower, so ties
    get the same score.
    """
    prior_orders = transactions.filter(before("created_at", reference_date)).dropna(
        subset="user_id"
    )
    buyers = materialize(
        deduplicate_by_id(prior_orders, "user_id", "created_at", "total")
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(reference_date), day_of(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            total(F.floor("total")).alias("spend"),
        )
    )
    quintile = 1 + F.floor(
        F.try_divide(5 * F.col("worse"), F.lit(buyers.count()))
    ).cast("int")
    scored = buyers
    for score_col, metric_col, lower_is_better in (
        ("recency_score", "recency_days", True),
        ("frequency_score", "order_count", False),
        ("spend_score", "spend", False),
    ):
        ranks = count_preceding_rows(
            buyers, metric_col, "worse", descending=lower_is_better
        )
        scored = lookup(
            scored, ranks.select(metric_col, quintile.alias(score_col)), metric_col
        )
    return scored


def cohort_retention(
    users: DataFrame, transactions: DataFrame, challenge_logs: DataFrame
) -> DataFrame:
    """Compute monthly retention for each sign-up cohort, starting with the sign-up month.

    An account is active in a month if it placed an order or responded to a challenge.
    """
    signups = deduplicate_by_id(
        users.dropna(subset="created_at"),
        *alias_columns(
            cohort_month=month_of("created_at"), joined=month_number("created_at")
        ),
        id_as="user_id",
    )
    active_months = union_all(
        df.select("user_id", month_number("created_at").alias("active"))
        for df in (transactions, challenge_logs)
    ).distinct()
    retained = (
        join(active_months, signups, "user_id")
        .groupBy(
            "cohort_month", (F.col("active") - F.col("joined")).alias("month_offset")
        )
        .agg(F.count("*").alias("active_users"))
        .filter(F.col("month_offset") >= 0)
    )
    cohort_sizes = signups.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    return join(retained, cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared email or phone number.

    Emails are trimmed and lowercased, and phone numbers are reduced to digits. Accounts that share
    a contact each get an edge to the lowest id among them, which avoids pairwise edges.
    """
    contacts = users.select(
        "id",
        F.lower(trim_whitespace("email")).alias("email"),
        F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
    ).unpivot("id", ["email", "phone"], "kind", "contact")
    contacts = contacts.filter(F.col("contact") != "")
    id_bounds = contacts.groupBy("kind", "contact").agg(
        *alias_columns(target=F.min("id"), last=F.max("id"))
    )
    shared_contacts = id_bounds.filter(F.col("target") != F.col("last"))
    edges = join(contacts, shared_contacts, ["kind", "contact"]).select(
        *alias_columns(source="id"), "target"
    )

    components = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = components.groupBy("component").agg(
        *alias_columns(least=F.min("user_id"), size=F.count("*"))
    )
    accounts = deduplicate_by_id(users, id_as="user_id")
    return lookup(accounts, join(components, groups, "component"), "user_id").select(
        "user_id",
        F.coalesce("least", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
