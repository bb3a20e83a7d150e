"""Warehouse table specifications: schema, load mode and partitioning."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from pathlib import Path

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COLUMN_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "ts": TimestampNTZType(),
}

AUDIT_TIME_COLUMNS = ("created_at", "updated_at", "deleted_at")


class LoadMode(StrEnum):
    UPSERT = "upsert"
    APPEND = "append"
    REPLACE = "replace"


@dataclass(frozen=True)
class TableSpec:
    """Specification of a warehouse table.

    Attributes:
        columns: Column names and types (keys of `COLUMN_TYPES`), in file order.
        month_field: The timestamp column used to partition the table by month, if any.
        required: Columns that must not be null in a published row.
        withheld: Columns that appear in source files but must not be stored in the warehouse.
        by_day_from: Initial row count at which an upserted table is subpartitioned by day, so that
            a load rewrites only the affected days. Doing this for smaller tables would produce
            small files. Use 0 for a table that starts small but will grow.
    """

    name: str
    columns: Mapping[str, str]
    mode: LoadMode = LoadMode.UPSERT
    month_field: str | None = None
    required: tuple[str, ...] = ()
    withheld: tuple[str, ...] = ()
    by_day_from: int = 1_000_000

    def __post_init__(self):
        if unknown_types := set(self.columns.values()) - set(COLUMN_TYPES):
            raise ValueError(
                f"{self.name}: unknown column types {sorted(unknown_types)}"
            )
        if self.month_field and self.columns.get(self.month_field) != "ts":
            raise ValueError(
                f"{self.name}: month field {self.month_field} is not a time column"
            )
        if missing_columns := {*self.key, *self.required, *self.withheld} - set(
            self.columns
        ):
            raise ValueError(f"{self.name}: no such columns {sorted(missing_columns)}")
        if conflicts := {*self.key, *self.required, self.month_field} & set(
            self.withheld
        ):
            raise ValueError(f"{self.name}: cannot withhold {sorted(conflicts)}")

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> list[str]:
        """The upsert key. It includes `month_field`, so a row never moves between partitions."""
        if self.mode is not LoadMode.UPSERT:
            return []
        return (
            [self.id_column, self.month_field] if self.month_field else [self.id_column]
        )

    @property
    def file_schema(self) -> StructType:
        return StructType(
            [
                StructField(c, COLUMN_TYPES[type_name])
                for c, type_name in self.columns.items()
            ]
        )

    @property
    def schema(self) -> StructType:
        """The stored schema, which excludes the `withheld` columns."""
        return StructType(
            [field for field in self.file_schema if field.name not in self.withheld]
        )


Specs = Mapping[str, TableSpec]


def parse_columns(text: str) -> dict[str, str]:
    """Parse column definitions such as `name, price double`. The type defaults to string."""
    definitions = (column.strip().partition(" ") for column in text.split(","))
    return {name: type_name.strip() or "string" for name, _, type_name in definitions}


def _build_entity_spec(
    name: str, columns: str, month_field: str | None = "created_at"
) -> TableSpec:
    common_columns = {f"{name}_id": "string", **dict.fromkeys(AUDIT_TIME_COLUMNS, "ts")}
    return TableSpec(
        name, common_columns | parse_columns(columns), LoadMode.UPSERT, month_field
    )


def _event(name: str, argument_column: str) -> TableSpec:
    columns = parse_columns(f"timestamp ts, user_id, {argument_column}")
    return TableSpec(name, columns, LoadMode.APPEND, "timestamp")


# The shop's tables. Entity tables start with their ID and audit timestamp columns.
SHOP_TABLES: Specs = {
    spec.name: spec
    for spec in (
        _build_entity_spec(
            "admins", "name, username, email, password", month_field=None
        ),
        _build_entity_spec(
            "challenge_confirmations",
            "challenge_id, user_id, description, date_upload ts, status",
        ),
        _build_entity_spec(
            "challenge_impact_categories", "challenge_id, impact_category_id"
        ),
        _build_entity_spec("challenge_logs", "user_id, challenge_id, status"),
        _build_entity_spec(
            "challenges",
            "title, difficulty, description, exp bigint, coin bigint, image_url, date_start ts,"
            " date_end ts",
        ),
        _build_entity_spec(
            "impact_categories",
            "name, impact_point bigint, image_url, description, icon_url",
            month_field=None,
        ),
        _build_entity_spec(
            "product_impact_categories", "product_id, impact_category_id"
        ),
        _build_entity_spec(
            "products", "name, description, price double, coin bigint, stock bigint"
        ),
        _build_entity_spec(
            "transaction_items", "transaction_id, product_id, quantity bigint"
        ),
        _build_entity_spec(
            "transactions",
            "voucher_id, user_id, address, total double, status, payment_method, snap_url,"
            " coin bigint",
        ),
        _build_entity_spec(
            "users",
            "name, email, username, password, address, gender, phone, coin bigint, exp bigint,"
            " avatar_url, membership",
        ),
        _build_entity_spec(
            "vouchers", "name, code, discount, description, expired_at ts"
        ),
        _event("transformed_open_category", "category"),
        _event("transformed_open_product", "product_id"),
        _event("transformed_search_product", "keyword"),
    )
}


def get_tables_by_load_mode(mode: LoadMode, specs: Specs = SHOP_TABLES) -> list[str]:
    return [name for name, spec in specs.items() if spec.mode is mode]


def load_specs(path: str) -> Specs:
    """Read table specifications from JSON, or from YAML if PyYAML is installed.

    The file maps each table name to its `columns` and, optionally, its `mode` (`upsert` or
    `append`), `month_field`, `by_day_from` and `withheld` columns.
    """
    text = Path(path).read_text(encoding="utf-8")
    tables = json.loads(text) if path.endswith(".json") else _parse_yaml(text)
    return {name: _build_table_spec(name, **config) for name, config in tables.items()}


def _build_table_spec(
    name, columns, mode="upsert", withheld=(), **storage_options
) -> TableSpec:
    if mode not in (LoadMode.UPSERT, LoadMode.APPEND):
        raise ValueError(f"{name}: files are loaded by upsert or append, not by {mode}")
    return TableSpec(
        name, columns, LoadMode(mode), withheld=tuple(withheld), **storage_options
    )


def _parse_yaml(text: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "install PyYAML, or write the specifications as JSON"
        ) from error
    return yaml.safe_load(text)
