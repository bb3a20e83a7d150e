from datetime import date

import pytest

from daybook.operators.changes import ExtractWindow, snapshot_at
from daybook.operators.cleaning import clean
from daybook.operators.frames import local_frame
from daybook.operators.profiling import count_duplicates, count_nulls
from daybook.plans.csv_cleaning import clean_folder
from daybook.sources.csv_files import read_csv
from tests.builders import at
from tests.support import bag, session_settings

DAY = date(2024, 6, 15)


@pytest.fixture(scope="module")
def audited(spark):
    rows = [
        ("updated", at("2024-06-01"), at("2024-06-15 08:00"), None),
        ("midnight", at("2024-06-15"), None, None),
        ("last instant", at("2024-06-15 23:59:59.9995"), at("2024-06-16 01:00"), None),
        ("next day", at("2024-06-16"), None, None),
        ("only deleted", None, None, at("2024-06-15 12:00")),
    ]
    audit_schema = ", ".join(
        f"{name}_at timestamp_ntz" for name in ("created", "updated", "deleted")
    )
    return local_frame(spark, rows, f"id string, {audit_schema}")


def ids(df) -> list[str]:
    return sorted(row.id for row in df.collect())


def test_snapshot_cutoff_is_inclusive(audited):
    assert ids(snapshot_at(audited, at("2024-06-15"))) == ["midnight", "updated"]


def test_daily_extract_selects_rows_created_or_updated_that_day(audited):
    assert ids(ExtractWindow(DAY, DAY).select(audited)) == [
        "last instant",
        "midnight",
        "updated",
    ]


def test_row_is_assigned_once_per_matching_day(audited):
    next_day = date(2024, 6, 16)
    assert bag(
        ExtractWindow(DAY, next_day, snapshot=True).assign(audited, "day"), "id", "day"
    ) == bag(
        [
            ("updated", DAY),
            ("midnight", DAY),
            ("last instant", DAY),
            ("last instant", next_day),
            ("next day", next_day),
        ]
    )


def test_deduplicates_before_truncating_timestamps(spark):
    early = at("2024-06-15 10:00:00.1")
    late = at("2024-06-15 10:00:00.9")
    rows = [("v", early, late), ("v", early, late), ("v", late, late)]
    schema = "id string, created_at timestamp_ntz, expired_at timestamp_ntz"
    cleaned_df = clean(local_frame(spark, rows, schema), "vouchers")
    assert cleaned_df.columns == ["vouchers_id", "created_at", "expired_at"]
    assert bag(cleaned_df) == {("v", at("2024-06-15 10:00"), late): 2}


def test_profiling_counts_nulls_and_duplicates(spark):
    schema = "`odd.name's` string, price double"
    df = local_frame(
        spark, [(None, float("nan"))] * 3 + [("", 1.0), ("NA", None)], schema
    )
    assert bag(count_nulls(df)) == bag([("odd.name's", 5, 3), ("price", 5, 4)])
    assert bag(count_duplicates(df)) == bag([(5, 3, 2, 3)])
    assert bag(count_nulls(df.limit(0))) == bag([("odd.name's", 0, 0), ("price", 0, 0)])
    assert bag(count_duplicates(df.limit(0))) == bag([(0, 0, 0, 0)])


def test_clean_folder_preserves_strings_and_is_idempotent(spark, tmp_path):
    record = "u,0812,2024-03-10T02:30:00.9\n"
    (tmp_path / "users.csv").write_text(f"id,phone,created_at\n{record}{record}v,NA,\n")
    (tmp_path / "notes.txt").write_text("not a table")
    expected = bag([("u", "0812", at("2024-03-10 02:30")), ("v", "NA", None)])

    cleaned_tables = clean_folder(spark, str(tmp_path))
    assert list(cleaned_tables) == ["users"]
    assert bag(cleaned_tables["users"], "users_id", "phone", "created_at") == expected
    assert ("created_at", "3", "1", "1") in bag(
        read_csv(spark, f"{tmp_path}/profile/users.csv")
    )
    assert bag(clean_folder(spark, f"{tmp_path}/transformed")["users"]) == expected


def test_clean_folder_fails_on_invalid_timestamp(spark, tmp_path):
    (tmp_path / "users.csv").write_text("id,created_at\nu,2024-02-30\n")
    with pytest.raises(Exception, match="not an ISO 8601 time"):
        clean_folder(spark, str(tmp_path))


# These records are intentionally malformed.
@pytest.mark.parametrize("broken", ['v,"cut', 'v,24" tv', "v", "v,one,more"])
def test_clean_folder_reports_malformed_record_and_writes_nothing(
    spark, tmp_path, broken
):
    (tmp_path / "users.csv").write_text(f"id,name\nu,Ana\n{broken}\nw,Budi\n")
    with pytest.raises(ValueError, match="record 2 of .*users.csv"):
        clean_folder(spark, str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["users.csv"]


def test_clean_folder_reads_multiline_records_across_splits(spark, tmp_path):
    records = "".join(f'{n},"a ""{n}""\n\nb, c"\r\n' for n in range(40))
    (tmp_path / "users.csv").write_bytes(f"id,home.address\r\n{records}\r\n".encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        cleaned_df = clean_folder(spark, str(tmp_path))["users"]
    assert cleaned_df.columns == ["users_id", "home.address"]
    assert bag(cleaned_df) == bag((str(n), f'a "{n}"\n\nb, c') for n in range(40))
