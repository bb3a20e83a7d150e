import pytest
from pyspark.sql import functions as F

from daybook.operators.frames import local_frame
from daybook.operators.joins import expand, join, lookup, semi_join, pair_up, anti_join
from tests.support import bag, get_executed_plan, session_settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(scope="module")
def sides(spark):
    left = local_frame(spark, [("a", 1), ("b", 2), (None, 3)], "key string, own int")
    right = local_frame(
        spark, [("a", 10), ("a", 11), (None, 12), ("c", 13)], "key string, x int"
    )
    return left, right


@pytest.mark.parametrize("left_join", [lookup, expand, pair_up])
def test_left_joins_keep_unmatched_rows(sides, left_join):
    expected = [("a", 1, 10), ("a", 1, 11), ("b", 2, None), (None, 3, None)]
    assert bag(left_join(*sides, "key")) == bag(expected)


def test_join_key_skewed_on_both_sides_is_spread_across_tasks(spark, stage):
    left = spark.range(50).select(
        F.lit("kiosk").alias("key"), F.col("id").alias("answer")
    )
    right = spark.range(400).select(
        F.lit("kiosk").alias("key"), (F.col("id") % 25).alias("proof")
    )
    with session_settings(
        spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = pair_up(stage.keep(left), stage.keep(right), "key", block_rows=10)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert bag(row[1:3] for row in rows) == {
        (a, p): 16 for a in range(50) for p in range(25)
    }
    assert len({row.task for row in rows}) > 10


def test_null_safe_key_matching_is_opt_in(sides):
    assert bag(semi_join(*sides, "key")) == bag([("a", 1)])
    assert bag(anti_join(*sides, "key")) == bag([("b", 2), (None, 3)])
    assert bag(semi_join(*sides, "key", nulls_match=True)) == bag([("a", 1), (None, 3)])


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="id"):
        join(spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id")


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, hot_side
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(0, 30_000, 1, 8).select(
        key, F.md5(F.col("id").cast("string")).alias("text")
    )
    key_counts = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    joined = (
        lookup(df, key_counts, "key")
        if hot_side == "left"
        else expand(key_counts, df, "key")
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        plan = get_executed_plan(
            joined.groupBy("key").agg(F.max("text"), F.sum("count"))
        )
    assert "skew=true" in plan


def test_expand_scans_each_deduplicated_input_once(spark, stage, sides):
    parents, children = (stage.keep(side).distinct() for side in sides)
    with session_settings(spark, SKEW_JOIN_CONF):
        expanded = expand(parents, children, "key")
        assert get_executed_plan(expanded).count("FileScan") == 2
        assert bag(expanded, "own", "x") == bag(
            [(1, 10), (1, 11), (2, None), (3, None)]
        )
