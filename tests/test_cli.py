import json

import pytest

from daybook.cli import main
from daybook.specs import SHOP_TABLES
from tests.support import bag


def test_queries_command_lists_names_and_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("daily_sales_trend: Daily orders") for line in lines)
    assert not any(line.endswith(": None") for line in lines)


def test_query_command_writes_output_and_rejects_unknown_names(
    spark, awkward_folder, tmp_path
):
    main(["query", "sales_cube", awkward_folder, "--output", f"{tmp_path}/cube"])
    assert spark.read.parquet(f"{tmp_path}/cube").filter("rolled_up = 7").count() == 1
    with pytest.raises(SystemExit, match="no query is named"):
        main(["query", "unheard_of", awkward_folder])


def test_load_command_accepts_custom_table_specs(spark, tmp_path):
    specs = {"carts": {"columns": {"carts_id": "string", "items": "bigint"}}}
    (tmp_path / "specs.json").write_text(json.dumps(specs))
    (tmp_path / "landing/2024-06-15").mkdir(parents=True)
    (tmp_path / "landing/2024-06-15/carts.csv").write_text("id,items\nc,3\n")
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("landing", "warehouse")]
    main(["load", "--first=2024-06-15", f"--specs={tmp_path}/specs.json", *path_args])
    assert bag(
        spark.read.parquet(f"{tmp_path}/warehouse/carts"), "carts_id", "items"
    ) == {("c", 3): 1}


def test_json_log_export_is_ingested_by_batch_extract_and_streaming(spark, tmp_path):
    log_entry = {
        "insertId": "66725f1a000b",
        "timestamp": "2024-06-15T01:00:00Z",
        "resource": {"type": "cloud_run_revision"},
        "textPayload": "[LOG_DE_START] u SEARCH-PRODUCT bag [LOG_DE_END]",
    }
    (tmp_path / "log").mkdir()
    (tmp_path / "log/export.json").write_text(json.dumps(log_entry))
    log_arg, landing_arg, warehouse_arg, state_arg = (
        f"--{name}={tmp_path}/{name}"
        for name in ("log", "landing", "warehouse", "state")
    )
    main(["extract-log", "--first=2024-06-15", log_arg, landing_arg])
    main(["follow-files", landing_arg, warehouse_arg, state_arg])
    main(["follow-log", "events", log_arg, warehouse_arg, state_arg])
    for folder in ("warehouse", "warehouse/live_events"):
        searches = spark.read.parquet(f"{tmp_path}/{folder}/transformed_search_product")
        assert bag(searches, "keyword") == {("bag",): 1}


def test_audit_reports_malformed_records_and_header_drift(spark, tmp_path, capsys):
    (tmp_path / "2024-06-15").mkdir()
    # Two columns are intentionally swapped and the last record is intentionally malformed.
    csv_text = 'timestamp,keyword,user_id\n,"two\nlines",u\n,mid"quote,u\n'
    (tmp_path / "2024-06-15/transformed_search_product.csv").write_text(csv_text)
    main(["audit", "--first=2024-06-15", f"--landing={tmp_path}"])
    invalid_file, *drifts = map(json.loads, capsys.readouterr().out.splitlines())
    assert (invalid_file["data_records"], invalid_file["first_bad_record_no"]) == (2, 2)
    assert [drift["drift"] for drift in drifts] == ["moved", "moved"]


def test_reconcile_and_resync_backfill_empty_warehouse(
    spark, awkward_folder, tmp_path, capsys
):
    name = "product_impact_categories"
    specs = {name: {"columns": SHOP_TABLES[name].columns, "month_field": "created_at"}}
    (tmp_path / "specs.json").write_text(json.dumps(specs))
    warehouse_args = [
        f"--warehouse={tmp_path}/warehouse",
        f"--specs={tmp_path}/specs.json",
    ]

    def run_command(command: str) -> list[dict]:
        main(
            [
                command,
                f"--database={awkward_folder}",
                "--copied-on=2025-01-01",
                *warehouse_args,
            ]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    assert {finding["finding"] for finding in run_command("reconcile")} == {"missing"}
    assert {row["table_name"]: row["inserted_rows"] for row in run_command("resync")}[
        name
    ] == 30
    main(["compact", *warehouse_args])
    assert run_command("reconcile") == []
