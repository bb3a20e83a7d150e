import re

import pytest
from pyspark.sql import functions as F

from daybook.functions.times import month_of
from daybook.operators.frames import local_frame, union_all
from daybook.operators.merge import ROW_LOCATION
from daybook.warehouse.table import Table
from tests.builders import at
from tests.support import bag, data_files, get_executed_plan, session_settings

TABLE_SCHEMA = "id bigint, time timestamp_ntz"
MAY = (1, at("2024-05-31 23:59:59.9"))
JUNE = (2, at("2024-06-01"))
UNDATED = (3, None)


@pytest.fixture(params=["by month", "whole"])
def table(request, spark, tmp_path):
    partition_by = {"month": month_of("time")} if request.param == "by month" else None
    table = Table(spark, f"{tmp_path}/table", TABLE_SCHEMA, partition_by)
    assert table.read().isEmpty() and table.read().columns == ["id", "time"]
    table.append(local_frame(spark, [MAY, JUNE, UNDATED], TABLE_SCHEMA))
    return table


partitioned_by_month = pytest.mark.parametrize("table", ["by month"], indirect=True)


def test_replace_supports_self_overwrite_and_empty_input(table):
    table.replace(table.read().filter("id = 2"))
    assert bag(table.read()) == bag([JUNE])
    table.replace(table.read().filter("id = 1"))
    assert table.read().isEmpty()


def test_failed_write_preserves_existing_rows(table):
    failing_expr = F.when(F.col("id") == 3, F.raise_error("disk full")).otherwise(
        F.col("id") + 10
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("id", failing_expr))
    assert bag(table.read()) == bag([MAY, JUNE, UNDATED])


def test_append_preserves_existing_files_and_can_skip_existing_ids(spark, table):
    files_before = data_files(table.path)
    table.append_unseen(
        local_frame(spark, [MAY, UNDATED, (4, None)], TABLE_SCHEMA), "id"
    )
    table.append(local_frame(spark, [JUNE], TABLE_SCHEMA))
    assert bag(table.read()) == bag([MAY, JUNE, JUNE, UNDATED, (4, None)])
    assert files_before.items() <= data_files(table.path).items()


@partitioned_by_month
def test_reads_and_replaces_only_selected_partitions(spark, table):
    june_files = data_files(f"{table.path}/month=2024-06")
    partitions = table.partitions_of(local_frame(spark, [MAY, UNDATED], TABLE_SCHEMA))
    assert not any("2024-06" in file for file in table.read(partitions).inputFiles())

    table.replace(local_frame(spark, [(9, None)], TABLE_SCHEMA), partitions)
    assert bag(table.scan(), "id", "month") == bag([(2, "2024-06"), (9, None)])
    assert data_files(f"{table.path}/month=2024-06") == june_files


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [("10m", 0), ("-1", 1)])
def test_edit_shuffles_existing_rows_at_most_once(
    spark, tmp_path, stage, broadcast_bytes, shuffles
):
    table = Table(
        spark, str(tmp_path), "id bigint, wide string", {"half": F.col("id") % 2}
    )
    table.append(spark.range(150_000).withColumn("wide", F.lit("old")))
    deletes_df = (
        table.located().filter("id % 7 = 0 OR id > 140000").select("id", ROW_LOCATION)
    )
    inserts_df = spark.range(0, 150_000, 49).withColumn("wide", F.lit("new"))
    edit = table.edit(union_all([deletes_df, inserts_df]), stage)

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        plan = get_executed_plan(edit.result())
        edit.commit()
    plan_above_table_scan = plan[: plan.index(str(tmp_path))]
    assert len(re.findall(r"\bExchange ", plan_above_table_scan)) == shuffles
    unchanged_rows = [(n, "old") for n in range(140_001) if n % 7]
    assert bag(table.read()) == bag(
        unchanged_rows + [(n, "new") for n in range(0, 150_000, 49)]
    )


@partitioned_by_month
def test_compaction_merges_small_files_and_skips_compacted_partitions(spark, table):
    for _ in range(3):
        table.append(local_frame(spark, [MAY], TABLE_SCHEMA))
    rows_before = bag(table.read())
    june_files = data_files(f"{table.path}/month=2024-06")
    table.compact(file_bytes=1)
    assert len(table.data_files()["month=2024-05"]) == 4

    table.compact()
    compacted_files = data_files(table.path)
    table.compact()
    assert len(compacted_files) == 3 and data_files(table.path) == compacted_files
    assert (
        bag(table.read()) == rows_before
        and data_files(f"{table.path}/month=2024-06") == june_files
    )
