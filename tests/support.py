"""Shared test helpers for Spark sessions, result comparison and output file inspection."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from daybook.session import start_session

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def local_session(shared_folder: Path) -> SparkSession:
    """Start a local Spark session that rejects implicit cross joins.

    The session time zone observes daylight saving time to expose any dependence on it.
    """
    spark = start_session(
        "daybook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={shared_folder}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(shared_folder),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def bag(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return rows as a multiset of tuples, optionally selecting a subset of DataFrame columns."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or ["*"])).collect()
    return Counter(map(tuple, rows))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_sql(folder: Path | str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a folder's Parquet files and return its schema and rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            pattern = f"{file}/*.parquet" if file.is_dir() else file
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{pattern}'")
        result = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def assert_matches_sql(result: DataFrame, folder: Path | str, sql: str) -> None:
    columns, rows = run_sql(folder, sql)
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(result.collect(), rows)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return plan.getvalue().partition("== Initial Plan ==")[0]


def data_files(folder: Path | str) -> dict[str, int]:
    """Map non-hidden files under a folder to their modification times, for detecting writes."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in Path(folder).rglob("[!._]*")
        if file.is_file()
    }
