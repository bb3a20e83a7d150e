import csv
import random
from collections import defaultdict
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from daybook.operators.frames import local_frame
from daybook.sources.csv_files import read_csv, write_csv
from daybook.sources.deliveries import route_records, routing_outcome
from daybook.sources.quarantine import read_with_quarantine
from daybook.sources.type_inference import with_inferred_types
from tests.builders import at, make_landed_records
from tests.support import bag, data_files, session_settings

DAYS = [date(2024, 6, day) for day in (15, 16, 17)]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.none() | st.text(), max_size=30))
@example(
    texts=[
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        '\\"',
        "\\",
        "#x",
        " a ",
        "NA",
        "x" * 60_000,
    ]
)
def test_csv_round_trip_is_lossless_except_for_empty_strings(
    spark, tmp_path_factory, texts
):
    path = str(tmp_path_factory.mktemp("csv") / "table.csv")
    values = (at("2024-03-10 02:30:00.000001"), 1e-7 / 3, -(2**63))
    schema = "text string, time timestamp_ntz, price double, stock bigint, again string"
    df = local_frame(spark, [(text, *values, text) for text in texts], schema)
    write_csv(df, path)
    expected = [(text or None, *values, text or None) for text in texts]
    assert bag(read_csv(spark, path, df.schema)) == bag(expected)


def test_write_csv_produces_standard_csv_and_overwrites_existing_output(
    spark, tmp_path
):
    def write_and_read_back(rows):
        write_csv(local_frame(spark, rows, "id int, text string"), f"{tmp_path}/t.csv")
        (file,) = tmp_path.glob("t.csv/*.csv")
        with file.open(newline="", encoding="utf-8") as lines:
            return list(csv.reader(lines))

    assert write_and_read_back([(1, 'é "q",\nx')]) == [
        ["id", "text"],
        ["1", 'é "q",\nx'],
    ]
    assert write_and_read_back([]) == [["id", "text"]]


def test_read_csv_with_explicit_schema_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "t.csv").write_text("stock\n5.0\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/t.csv", spark.range(1).schema).collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "a,b,c,d,e\n1,1,2024-03-10 02:30:00,1,\n,2.5,,NA,\n"
    )
    df = with_inferred_types(read_csv(spark, f"{tmp_path}/t.csv"))
    assert [
        dtype for _, dtype in df.dtypes
    ] == "bigint double timestamp_ntz string string".split()
    assert (1, 1.0, at("2024-03-10 02:30"), "1", None) in bag(df)


def test_paths_are_routed_to_longest_matching_table_name(spark):
    expected = {
        "2024-06-15/users_v2.csv": ("users", "upsert"),
        "2024-13-41/challenge-logs.csv": ("challenge_logs", "upsert"),
        "2024-06-15/product_impact_categories.csv": (
            "product_impact_categories",
            "upsert",
        ),
        "2024-06-15/vouchers_products.csv": ("products", "upsert"),
        "2024-06-15/transformed_open_product.csv": (
            "transformed_open_product",
            "append",
        ),
        "2024-06-15/transformed-open_product.csv": (None, "no_table"),
        "2024-06-15/Users.csv": (None, "no_table"),
        "2024-06-15/x/users.csv": (None, "bad_path"),
        "2024-06-15/users.csv\n": (None, "bad_path"),
        "2024-06-15/.csv": (None, "bad_path"),
        "users.csv": (None, "bad_path"),
    }
    routed = route_records(
        make_landed_records(spark, *[(path, 0, []) for path in expected])
    )
    actual = routed.select("file_path", "table_name", routing_outcome()).collect()
    assert {path: (table, outcome) for path, table, outcome in actual} == expected


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    table = "transformed_open_product"
    # The last two records are intentionally malformed.
    records = make_landed_records(
        spark, (f"2024-06-15/{table}.csv", 0, [",u,p", "noon,u,p", ',"u,p'])
    )
    actual = bag(
        read_with_quarantine(records, table, f"{tmp_path}/bad"), "problem", "user_id"
    )
    assert actual == bag([(None, "u"), ("timestamp", None), ("shape", None)])
    quarantined = bag(spark.read.parquet(f"{tmp_path}/bad"), "problem", "csv_record")
    assert quarantined == bag([("timestamp", "noon,u,p"), ("shape", ',"u,p')])


def read_records_by_file(landing, stage, split_bytes="128m") -> dict[str, list[str]]:
    with session_settings(
        landing.spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    ):
        raw_df = landing.raw_records(
            landing.deliveries(landing.names()).collect(), stage
        )
    records_by_file = defaultdict(list)
    for row in raw_df.sort("record_no").collect():
        assert row.record_no == len(records_by_file[row.file_path])
        records_by_file[row.file_path].append(row.csv_record)
    return records_by_file
