import json

import pytest

from daybook.specs import SHOP_TABLES, LoadMode, TableSpec, parse_columns, load_specs

CARTS_SPEC = {
    "columns": {"carts_id": "string", "created_at": "ts"},
    "month_field": "created_at",
}


def test_key_includes_month_field():
    assert SHOP_TABLES["users"].key == ["users_id", "created_at"]
    assert SHOP_TABLES["admins"].key == ["admins_id"]
    assert SHOP_TABLES["transformed_open_product"].key == []


@pytest.mark.parametrize("file_name", ["tables.json", "tables.yaml"])
def test_loads_specs_from_file(tmp_path, file_name):
    if file_name.endswith(".yaml"):
        pytest.importorskip("yaml")
    path = tmp_path / file_name
    path.write_text(
        json.dumps({"carts": CARTS_SPEC, "clicks": {"columns": {}, "mode": "append"}})
    )
    specs = load_specs(str(path))
    assert specs["carts"] == TableSpec(
        "carts", CARTS_SPEC["columns"], LoadMode.UPSERT, "created_at"
    )
    assert specs["clicks"].mode is LoadMode.APPEND


def test_rejects_unknown_load_mode(tmp_path):
    path = tmp_path / "tables.json"
    path.write_text(json.dumps({"carts": {**CARTS_SPEC, "mode": "truncate"}}))
    with pytest.raises(ValueError, match="truncate"):
        load_specs(str(path))


@pytest.mark.parametrize(
    ("columns", "options", "complaint"),
    [
        ("carts_id, size tiny", {}, "unknown column types"),
        ("id", {}, "no such columns"),
        ("carts_id, day", {"month_field": "day"}, "not a time column"),
        ("carts_id", {"withheld": ("carts_id",)}, "cannot withhold"),
    ],
)
def test_rejects_invalid_specs(columns, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableSpec("carts", parse_columns(columns), **options)
