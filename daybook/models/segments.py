"""Behavioural segmentation of user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.models.learning import ModelResult, cluster
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.frames import union_all
from daybook.operators.joins import join
from daybook.storage import materialize


def segment_users(
    users: DataFrame,
    transactions: DataFrame,
    challenge_logs: DataFrame,
    events: DataFrame,
    num_segments: int = 4,
) -> ModelResult:
    """Cluster accounts by their log-transformed order, answer and event counts.

    There are far fewer distinct count combinations than accounts, so weighted k-means runs on the
    combinations. Quality reports each segment's size and centroid.
    """
    count_columns = ["order_count", "answer_count", "event_count"]
    source_dfs = [
        users.select(*alias_columns(user_id="id", is_account=F.lit(True))),
        deduplicate_by_id(transactions, "user_id", id_as="order_count"),
        deduplicate_by_id(challenge_logs, "user_id", id_as="answer_count"),
        events.select("user_id", *alias_columns(event_count=F.lit(1))),
    ]
    accounts = materialize(
        union_all(source_dfs)
        .groupBy("user_id")
        .agg(
            *alias_columns(
                is_account=F.some("is_account"),
                **{name: F.count(name) for name in count_columns},
            )
        )
        .filter("is_account")
        .withColumn("point", F.array(*map(F.log1p, count_columns)))
    )
    labels = cluster(accounts.withColumn("weight", F.lit(1)), num_segments)
    segmented = join(accounts, labels.withColumnRenamed("cluster", "segment"), "point")
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("accounts"),
        *[F.avg(F.log1p(name)).alias(f"log_{name}") for name in count_columns],
    )
    return ModelResult(
        segmented.select("user_id", *count_columns, "segment"), centroids
    )
