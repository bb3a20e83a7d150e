from datetime import date

from pyspark.sql import functions as F

from daybook.sources.deliveries import validate_records
from daybook.specs import SHOP_TABLES
from daybook.warehouse.drift import reconcile, resync
from daybook.warehouse.loading import load_latest
from daybook.warehouse.store import Warehouse
from tests.builders import at, make_landed_records, make_source_table
from tests.support import bag, data_files
from tests.traffic import (
    PAYLOAD_BYTES,
    generate_payload,
    generate_table,
    measure_shuffle_bytes,
)

SNAPSHOT_DATE = date(2024, 9, 3)


def test_drift_is_detected_and_resync_survives_late_deliveries(spark, tmp_path):
    def load(day: str, *records: str) -> None:
        load_latest(
            warehouse,
            validate_records(
                make_landed_records(spark, (f"{day}/products.csv", 0, records))
            ),
        )

    warehouse = Warehouse(spark, str(tmp_path), {"products": SHOP_TABLES["products"]})
    seed_rows = [
        {"id": key, "price": 1.0} for key in ("same", "stale", "gone", "split")
    ]
    warehouse.seed({"products": make_source_table(spark, "products", seed_rows)})
    load("2024-08-26", "split,2024-05-01 00:00:00,,,,,1.0,,", ",,,,,,,,")
    snapshot = [{"id": "same", "price": 1.0, "name": ""}] * 2 + [
        {"id": "stale", "stock": 1},
        seed_rows[3],
    ]
    snapshot += [{"id": "lost"}, {"id": "fresh", "updated_at": at("2024-09-03")}]
    sources = {"products": make_source_table(spark, "products", snapshot)}

    assert bag(reconcile(warehouse, sources, SNAPSHOT_DATE).drop("table_name")) == bag(
        [
            (None, "null_id", 1, None),
            ("gone", "hard_deleted", 1, None),
            ("split", "duplicated", 2, "created_at"),
            ("fresh", "pending", 0, None),
            ("lost", "missing", 0, None),
            ("stale", "missed_update", 1, "price,stock"),
        ]
    )
    assert ("products", 2, 1, 3, 2, 5, 0) in bag(
        resync(warehouse, sources, SNAPSHOT_DATE)
    )

    files_after_resync = data_files(f"{warehouse.root}/products")
    load("2024-08-27", "stale,,,,,,7.0,,")
    assert ("products", 5, 0, 0, 0, 5, 0) in bag(
        resync(warehouse, sources, SNAPSHOT_DATE)
    )
    assert data_files(f"{warehouse.root}/products") == files_after_resync


def test_seed_shuffles_rows_once_and_resync_does_not_reshuffle_them(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {"products": SHOP_TABLES["products"]})
    products = generate_table(spark, "products", 2000, description=generate_payload())
    table_bytes = 2000 * PAYLOAD_BYTES
    seed_bytes = measure_shuffle_bytes(
        spark, lambda: warehouse.seed({"products": products})
    )

    stock = F.when(F.col("id") == "7", F.lit(1).cast("bigint"))
    sources = {"products": products.filter("id <> '8'").withColumn("stock", stock)}
    results = []
    resync_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(bag(resync(warehouse, sources, SNAPSHOT_DATE)))
    )
    assert ("products", 1998, 1, 1, 0, 1999, 0) in results
    assert resync_bytes < 0.5 * table_bytes and seed_bytes < 1.5 * table_bytes
