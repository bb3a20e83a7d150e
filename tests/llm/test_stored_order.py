from itertools import cycle

from daybook.llm.queries import SCHEDULES, standard_curriculum
from daybook.llm.stored_order import with_stored_order
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import bag, session_settings

MULTI_PARTITION_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_schedules_are_assigned_round_robin_across_range_partitions(spark):
    sources = [*sorted(["", "Z", "é", "😀", "～", *(f"s{n}" for n in range(50))]), None]
    docs = documents(
        spark,
        [(doc_id, "word", "en", source) for doc_id, source in enumerate(sources * 2)],
    )
    with session_settings(spark, MULTI_PARTITION_SHUFFLE_CONF):
        schedules = standard_curriculum(docs).schedules.collect()
    assert dict(schedules) == dict(zip(sources, map(list, cycle(SCHEDULES))))


def test_rows_are_numbered_across_files_without_broadcast_join(spark, stage):
    staged_df = stage.keep(
        with_conflicting_columns(spark.range(0, 100, numPartitions=13))
    )
    with session_settings(spark, MULTI_PARTITION_SHUFFLE_CONF):
        actual = bag(with_stored_order(staged_df, "sequence"), "id", "sequence")
    assert actual == bag((n, n) for n in range(100))


def test_empty_staged_table_returns_no_rows(spark, stage):
    assert with_stored_order(stage.keep(spark.range(0)), "sequence").isEmpty()
