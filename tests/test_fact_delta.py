from pyspark.sql import functions as F

from daybook.sources.deliveries import validate_records
from daybook.warehouse.fact_delta import update_transaction_fact
from daybook.warehouse.facts import TRANSACTION_FACT, StoredFact
from daybook.warehouse.store import Warehouse
from tests.builders import make_landed_records, make_source_table
from tests.support import bag
from tests.traffic import (
    PAYLOAD_BYTES,
    generate_payload,
    generate_table,
    measure_shuffle_bytes,
)


def test_incremental_update_does_not_shuffle_unused_columns(spark, tmp_path):
    address = F.concat(*[generate_payload(f"8 * id + {part}") for part in range(8)])
    item_columns = {
        "transaction_id": F.col("id"),
        "product_id": F.lit("p"),
        "quantity": F.lit(1),
    }
    warehouse = Warehouse(spark, str(tmp_path))
    orders = generate_table(
        spark, "transactions", 500, user_id=F.lit("u"), address=address
    )
    line_items = generate_table(spark, "transaction_items", 500, **item_columns)
    products = make_source_table(spark, "products", [{"id": "p", "price": 1.0}])
    warehouse.seed(
        {"transactions": orders, "transaction_items": line_items, "products": products}
    )
    changes = validate_records(
        make_landed_records(spark, ("2024-08-26/products.csv", 0, ["p,,,,,,7.0,,"]))
    )

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: update_transaction_fact(warehouse, changes)
    )
    assert bag(StoredFact(warehouse, TRANSACTION_FACT).published(), "price") == {
        (7.0,): 500
    }
    assert shuffle_bytes < 0.5 * 500 * 8 * PAYLOAD_BYTES
