"""Helpers for measuring a job's shuffle size using synthetic, incompressible payloads."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.dataset import source_schema
from tests.support import session_settings

PAYLOAD_BYTES = 512


def generate_payload(seed_expr: str = "id") -> Column:
    """Return `PAYLOAD_BYTES` hex digits derived deterministically from a SQL expression."""
    return F.concat(
        *[F.expr(f"sha2(concat({seed_expr}, '/{part}'), 512)") for part in range(4)]
    )


def generate_table(
    spark: SparkSession, name: str, num_rows: int, **columns: Column
) -> DataFrame:
    """Generate a source table with `columns` computed from the row index `id`; others are null."""
    column_exprs = {"id": F.col("id"), **columns}
    schema = source_schema(name)
    projection = [
        column_exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema
    ]
    return spark.range(0, num_rows, 1, 2).select(*projection)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the total size of the shuffle files written while `job` runs in a local session.

    Automatic broadcast joins are effectively disabled during the run to simulate large tables.
    """
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    is_done = False
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    )
    with broadcast_disabled, ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not is_done:
            is_done = bool(wait([future], timeout=0.3).done)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
    future.result()
    return sum(file_sizes.values())
