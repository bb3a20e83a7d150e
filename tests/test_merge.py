from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.operators.frames import local_frame
from daybook.operators.joins import anti_join
from daybook.operators.merge import (
    ROW_LOCATION,
    find_ambiguous_batches,
    merge_in_order,
    merge_latest,
)
from daybook.storage import Stage
from tests.brute_force import merge_sequentially
from tests.support import bag
from tests.traffic import PAYLOAD_BYTES, generate_payload, measure_shuffle_bytes

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.none() | st.integers(0, 9)),
    max_size=4,
)


def create_df_with_position(spark, rows, schema: str):
    return local_frame(
        spark,
        [(*row, n) for n, row in enumerate(rows)],
        f"{schema}, {ROW_LOCATION} int",
    )


def apply_reference_edits(rows, edits, *columns: str) -> list[tuple]:
    edits = edits.select(ROW_LOCATION, *columns).collect()
    unchanged_rows = [
        row
        for position, row in enumerate(rows)
        if position not in {edit[0] for edit in edits}
    ]
    return unchanged_rows + [edit[1:] for edit in edits if edit[0] is None]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(stored=ROWS, batches=st.lists(ROWS, min_size=1, max_size=5))
@example(
    stored=[("a", 1), (None, 1)],
    batches=[[("a", None), (None, 2)], [("b", 1), ("b", 2)]],
)
@example(
    stored=[],
    batches=[[("a", 1), ("a", 2)], [("a", 3)], [("a", 4), ("a", 5), ("b", 1)]],
)
@example(
    stored=[("a", 0)],
    batches=[
        [("a", 1), ("a", 2), ("b", 1)],
        [("b", 2), ("b", 3), ("c", 1)],
        [("c", 2), ("c", 3), ("d", 1)],
        [("d", 2), ("d", 3)],
    ],
)
def test_single_pass_merge_matches_sequential_merges(spark, stored, batches):
    target_df = create_df_with_position(spark, stored, "key string, value int")
    change_rows = [
        (*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch
    ]
    changes_df = local_frame(spark, change_rows, "key string, value int, batch int")
    expected_rows, expected_rejections = merge_sequentially(
        stored, batches, key=lambda row: row[:1]
    )

    with Stage.temporary(spark) as stage:
        rejected_df = find_ambiguous_batches(
            target_df, changes_df, ["key"], ["batch"], stage
        )
        assert sorted(row.batch for row in rejected_df.collect()) == expected_rejections
        edits = merge_in_order(
            target_df, anti_join(changes_df, rejected_df, "batch"), ["key"], ["batch"]
        )
        assert bag(apply_reference_edits(stored, edits, "key", "value")) == bag(
            expected_rows
        )


def test_merge_latest_is_order_independent_and_idempotent(spark):
    def merge_batches(*batches):
        schema = "key string, value string, version int"
        rows = [("a", "seed", None), ("b", "seed", None)]
        for batch in batches:
            target_df = create_df_with_position(spark, rows, schema)
            changes_df = local_frame(spark, batch, schema)
            rows = apply_reference_edits(
                rows,
                merge_latest(target_df, changes_df, ["key"], ["version"]),
                *changes_df.columns,
            )
        return bag(rows)

    older = [("a", "old", 1), (None, "old", 1)]
    newer = [("a", None, 2), (None, "new", 2)]
    expected = bag([("b", "seed", None), *newer])
    assert (
        merge_batches(older, newer)
        == merge_batches(newer, older, newer)
        == merge_batches(newer + older)
        == expected
    )


def test_small_merge_does_not_shuffle_all_target_keys(spark, stage):
    df = spark.range(2000).select(
        generate_payload().alias("key"), F.col("id").alias(ROW_LOCATION)
    )
    target_df = stage.keep(df.withColumn("version", F.lit(1)))
    changes_df = stage.keep(
        df.filter(F.col(ROW_LOCATION) < 3).select("key", F.lit(2).alias("version"))
    )

    def run_merge() -> None:
        edits = merge_latest(target_df, changes_df, ["key"], ["version"])
        assert bag(edits, ROW_LOCATION, "version") == bag(
            [(0, 1), (1, 1), (2, 1), *[(None, 2)] * 3]
        )

    assert measure_shuffle_bytes(spark, run_merge) < 0.2 * 2000 * PAYLOAD_BYTES
