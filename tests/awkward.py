"""Generate a small export dataset that is dense with edge cases.

All data is synthetic, including the passwords and the deliberately corrupted CSV records and log
lines. Ids and timestamps are drawn from small sets of values, so hot keys, ties and exact boundary
values are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daybook.specs import SHOP_TABLES

ROW_COUNTS = {
    "users": 25,
    "products": 12,
    "transactions": 160,
    "transaction_items": 500,
    "impact_categories": 6,
    "product_impact_categories": 30,
    "challenges": 5,
    "challenge_impact_categories": 16,
    "challenge_logs": 220,
    "challenge_confirmations": 160,
}
PARENT_TABLES = {
    "user_id": "users",
    "product_id": "products",
    "transaction_id": "transactions",
    "challenge_id": "challenges",
    "impact_category_id": "impact_categories",
    "voucher_id": "vouchers",
}
# The first is in New York's DST gap; the rest are default dates or whole periods away from them.
BASE_TIMES = [
    "03-10 02:30",
    "03-01",
    "03-29",
    "04-26",
    "06-15",
    "06-16",
    "06-17",
    "06-19",
    "06-22",
]
BASE_TIMES += [
    "06-26",
    "07-01",
    "07-22",
    "07-29",
    "08-12",
    "08-23",
    "08-24",
    "08-25",
    "08-26",
]
# Some products are backdated to this time to provide training examples for categorization.
LAUNCH_TIME = datetime(2024, 1, 1)
OFFSET_SECONDS = [
    0,
    0,
    0,
    1e-6,
    -1e-6,
    0.5,
    1,
    1800,
    1800.000001,
    1801,
    3600,
    3601,
    5400,
    43200,
]
TEXTS = [
    "",
    "NA",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "🌱",
    "0",
]
NAMES = [
    "Steel bottle",
    "steel  STRAW",
    "Café mug",
    "bottle, steel [xl]",
    "竹の箸 set",
    "straws",
    "",
]
KEYWORDS = [
    "botle",
    "bottles",
    "stael",
    "strew",
    "cafe mug",
    "ab",
    "0",
    "🌱🌱🌱",
    "a b",
    "竹の箸杯",
]
COLUMN_CHOICES = {
    "status": ["Diterima"] * 5
    + ["Ditolak", "Ditolak", "Pending", "diterima", "Diterima ", ""],
    "name": NAMES,
    "email": [f"{n}@example.test" for n in range(12)] + [" 1@EXAMPLE.test\t", "　", ""],
    "phone": [f"08{n}" for n in range(12)] + ["(08) 1", "81", "none", ""],
    "discount": ["5", "10%", "007", "1000", "5 %", "%"],
}
BAD_FIELDS = [
    '"open',
    'mid"quote',
    '"a"b',
    "5.0",
    " 5",
    "+5",
    "1e999",
    "NaN",
    "1,2",
    "9" * 20,
]
BAD_FIELDS += ["2024-02-30 00:00:00", "2024-06-15 24:00:00", "2024-06-15", "5\n"]
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "ts": pa.timestamp("us"),
}


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path) -> Path:
        self.stored = {
            table: self._rows(table, count) for table, count in ROW_COUNTS.items()
        }
        for product in self.stored["products"][-4:]:
            product[1] = LAUNCH_TIME
        for table, rows in self.stored.items():
            _, *columns = SHOP_TABLES[table].columns.items()
            schema = pa.schema(
                [("id", pa.string()), *[(n, ARROW_TYPES[t]) for n, t in columns]]
            )
            records = [dict(zip(schema.names, row)) for row in self._with_copies(rows)]
            pq.write_table(
                pa.Table.from_pylist(records, schema), folder / f"db_{table}.parquet"
            )
        entries = self._with_copies(
            [self._log_entry(entry_id) for entry_id in range(1500)]
        )
        pq.write_table(pa.Table.from_pylist(entries), folder / "app_logs.parquet")
        pq.write_table(
            pa.Table.from_pylist(self._landed()), folder / "landed_records.parquet"
        )
        republished = pa.Table.from_pylist(self._landed(datetime(2024, 9, 6), times=2))
        pq.write_table(republished, folder / "republished_records.parquet")
        pq.write_table(
            pa.Table.from_pylist(self._past_prices()), folder / "past_prices.parquet"
        )
        pq.write_table(self._later_rows(), folder / "later_rows.parquet")
        return folder

    def _past_prices(self) -> list[dict]:
        changes = sorted({(self._id_of("products"), self._time()) for _ in range(60)})
        prices = [(*change, self._value("price", "double")) for change in changes]
        columns = ("product_id", "set_at", "price")
        return [dict(zip(columns, row)) for row in self._with_copies(prices)]

    def _later_rows(self) -> pa.Table:
        """Generate a later snapshot: most existing rows, some updated, plus a few inserts."""
        dtypes = {"id": "string", "table_name": "string"}
        rows = []
        for table, existing_rows in self.stored.items():
            _, *columns = SHOP_TABLES[table].columns.items()
            dtypes.update(columns)
            for row in [
                *existing_rows[1:],
                *self._rows(table, len(existing_rows) + 3)[-3:],
            ]:
                values = dict(zip(["id", *dict(columns)], row), table_name=table)
                if self._sometimes(0.3):
                    name, dtype = self.pick(columns)
                    values[name] = self._value(name, dtype)
                if self._sometimes(0.1):
                    values["updated_at"] = datetime(2024, 9, 3) + timedelta(
                        0, self.pick(OFFSET_SECONDS)
                    )
                rows.append(values)
        schema = pa.schema(
            [(name, ARROW_TYPES[dtype]) for name, dtype in dtypes.items()]
        )
        return pa.Table.from_pylist(self._with_copies(rows), schema)

    def _sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def _with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 3
        return self.random.sample(rows, len(rows))

    def _time(self) -> datetime:
        base_time = datetime.fromisoformat(f"2024-{self.pick(BASE_TIMES)}")
        return base_time + timedelta(seconds=self.pick(OFFSET_SECONDS))

    def _id_of(self, table: str) -> str:
        index = (
            0
            if self._sometimes(0.3)
            else self.random.randrange(ROW_COUNTS.get(table, 3) + 1)
        )
        return f"{table}-{index}"

    def _value(self, column: str, dtype: str):
        if self._sometimes(0.75 if column == "deleted_at" else 0.08):
            return None
        if column in PARENT_TABLES:
            return "" if self._sometimes(0.03) else self._id_of(PARENT_TABLES[column])
        if dtype == "ts":
            return self._time()
        numbers = {
            "bigint": [-1, 0, 1, 1, 2, 7],
            "double": [-2.5, 0.0, 0.25, 10.0, 20.0, 1.5e7],
        }
        return self.pick(numbers.get(dtype) or COLUMN_CHOICES.get(column, TEXTS))

    def _rows(self, table: str, count: int) -> list[list]:
        _, *columns = SHOP_TABLES[table].columns.items()
        return [
            [f"{table}-{n}", *[self._value(*col) for col in columns]]
            for n in range(count)
        ]

    def _log_entry(self, entry_id: int) -> dict:
        action, argument = self.pick(
            [("OPEN-PRODUCT", self._id_of("products"))] * 4
            + [("SEARCH-PRODUCT", self.pick(KEYWORDS + NAMES))] * 3
            + [("OPEN-CATEGORY", self.pick(NAMES))] * 2
            + [("OPEN-PRODUCT", ""), ("open-product", "x"), ("", "")]
        )
        body = self.pick([" ", " ", "\t", "  ", "\n"]).join(
            ["", self._id_of("users"), action, argument, ""]
        )
        templates = ["<S>{}<E>"] * 9 + [
            "[INFO] <S>{}<E> [x]",
            "<S>{}",
            "<S>{}[cut",
            "<E>{}<S>",
        ]
        templates += [
            "<S><S>{}<E><E>",
            "<E> <S>{}<E>",
            "[log_de_start]{}<E>",
            "<S><E>",
            "",
        ]
        payload = (
            self.pick(templates)
            .replace("<S>", "[LOG_DE_START]")
            .replace("<E>", "[LOG_DE_END]")
        )
        utc = self._time() - timedelta(hours=7)
        times = [f"{utc.isoformat()}Z"] * 12 + [
            f"{utc.isoformat(timespec='microseconds')}999Z"
        ]
        times += [
            self.pick([None, "", f"{utc}Z", utc.isoformat(), "2024-02-30T00:00:00Z"])
        ]
        resource_type = self.pick(["cloud_run_revision"] * 20 + ["other", None])
        resource = {"type": resource_type, "revision": self.pick(["r1", "r2", None])}
        return {
            "entry_id": entry_id,
            "log_time": self.pick(times),
            "received_at": utc + timedelta(days=self.pick([0, 0, 0, 1, 40])),
            "resource": None if self._sometimes(0.02) else resource,
            "instance_id": self.pick(["machine", None]),
            "text_payload": None if self._sometimes(0.02) else payload.format(body),
        }

    def _landed(
        self, start: datetime = datetime(2024, 8, 27), times: int = 7
    ) -> list[dict]:
        deliveries = {}
        for table in [*SHOP_TABLES] * times:
            day = self.pick(
                ["2024-08-25", "2024-08-26", "2024-08-27", "2024-09-02", "2024-13-41"]
            )
            names = [table] * 6
            names += [table.replace("_", "-"), f"{table}_0001", f"old/{table}", "carts"]
            arrived_at = start + timedelta(hours=12 * self.random.randrange(16))
            deliveries[f"{day}/{self.pick(names)}.csv", arrived_at] = self._file(table)
        return [
            {
                "file_path": path,
                "arrived_at": arrived_at,
                "record_no": index,
                "csv_record": text,
            }
            for (path, arrived_at), records in deliveries.items()
            for index, text in enumerate(records)
            if index or not self._sometimes(0.05)
        ]

    def _file(self, table: str) -> list[str]:
        header = list(SHOP_TABLES[table].columns)
        header = self.pick(
            [header] * 8 + [header[::-1], header[:-1], [*header, ""], ['"', "x"]]
        )
        records = [self._record(table) for _ in range(self.pick([0, 2, 4, 6]))]
        if records and self._sometimes(0.3):
            self.pick(records)[self.random.randrange(len(records[0]))] = self.pick(
                BAD_FIELDS
            )
        return [",".join(fields) for fields in [header, *records]]

    def _record(self, table: str) -> list[str]:
        """Generate the fields of a CSV record, often reusing an existing row or just its key."""
        spec = SHOP_TABLES[table]
        values = [self._value(*column) for column in spec.columns.items()]
        if spec.key:
            values[0] = self.pick(
                [None, "new", "new", self._id_of(table), self._id_of(table)]
            )
            values[1] = self.pick([values[1], datetime(2024, 9, 1)])
        if table in self.stored and self._sometimes(0.5):
            reused_values = self.pick(self.stored[table][:6])[
                : self.pick([2, 2, len(values)])
            ]
            for position, value in enumerate(reused_values):
                is_timestamp = isinstance(value, datetime)
                values[position] = (
                    value.replace(microsecond=0) if is_timestamp else value
                )
        return [self._field("" if value is None else str(value)) for value in values]

    def _field(self, text: str) -> str:
        if any(char in text for char in ',"\r\n') or self._sometimes(0.1):
            return '"' + text.replace('"', '""') + '"'
        return text
