"""Compare sketch-based estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from daybook.analytics import estimates, queries
from daybook.sql_checks import load_statement
from tests.support import run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_folder):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_folder


def run_exact_query(folder: str, sql: str, source: str) -> list[tuple]:
    return run_sql(
        folder, f"WITH source AS MATERIALIZED ({load_statement(source)}) {sql}"
    )[1]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def index_by_key(rows, key_length: int = 2) -> dict:
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def test_active_users(spark, folder):
    periods = run_exact_query(
        folder,
        """SELECT grain, if(grain = 'all', (SELECT min(local_day) FROM source),
                date_trunc(nullif(grain, 'all'), local_day)::DATE),
                count(*), count(DISTINCT user_id)
            FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM source)
            GROUP BY 1, 2""",
        "activity_events",
    )
    assert index_by_key(
        queries.approx_active_users(spark, folder).collect()
    ) == index_by_key(
        (*period, approx_count(user_count)) for *period, user_count in periods
    )


def test_column_cardinality(spark, folder):
    column_stats = run_exact_query(
        folder,
        """SELECT table_name, name, count(cell), count(DISTINCT cell)
            FROM (SELECT table_name, unnest(names) AS name, unnest(cells) AS cell FROM source)
            GROUP BY ALL""",
        "source_rows",
    )
    assert index_by_key(
        queries.approx_column_cardinality(spark, folder).collect()
    ) == index_by_key(
        (*column, approx_count(distinct_count))
        for *column, distinct_count in column_stats
    )


def test_all_null_column_has_zero_cardinality(spark):
    df = spark.range(3).select(F.lit(None).cast("string").alias("blank"))
    assert estimates.column_cardinality({"t": df}).collect() == [("t", "blank", 0, 0)]


def test_order_quantiles(spark, folder):
    sql = """SELECT order_month, payment_method, list(total ORDER BY total) FROM source
        WHERE total IS NOT NULL GROUP BY ALL"""
    totals_by_group = index_by_key(run_exact_query(folder, sql, "distinct_orders"))
    actual = index_by_key(queries.approx_order_quantiles(spark, folder).collect())
    assert actual.keys() == totals_by_group.keys()
    for group, (count, *quantiles) in actual.items():
        (totals,) = totals_by_group[group]
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            assert (
                value in totals[min_rank - 1 : math.ceil((probability + 0.005) * count)]
            )


def test_frequent_keywords(spark, folder):
    sql = "SELECT keyword, count(*) FROM source GROUP BY ALL"
    counts = dict(run_exact_query(folder, sql, "search_events"))
    search_count = sum(counts.values())
    actual = queries.approx_heavy_keywords(spark, folder).collect()
    assert {k for k, n in counts.items() if n >= 0.002 * search_count} <= {
        row.keyword for row in actual
    }
    for keyword, estimate, total in actual:
        assert total == search_count and counts[keyword] >= 0.001 * search_count
        assert abs(estimate - counts[keyword]) <= 0.001 * search_count


def test_frequent_keywords_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    keyword = F.when(row_id % 500 == 0, "heavy").when(row_id % 1010 == 1, "light")
    keyword = keyword.otherwise(row_id.cast("string"))
    searches = spark.range(500_000).select(keyword.alias("argument"))
    assert [tuple(row) for row in estimates.frequent_keywords(searches).collect()] == [
        ("heavy", pytest.approx(1000, abs=500), 500_000)
    ]


def test_audience_overlap(spark, folder):
    sql = """SELECT argument, list(user_id) FROM source
        WHERE action = 'OPEN-CATEGORY' AND argument IN (SELECT name FROM db_impact_categories)
        GROUP BY ALL"""
    users = {
        name: set(user_ids)
        for name, user_ids in run_exact_query(folder, sql, "activity_events")
    }
    actual = index_by_key(
        queries.approx_category_audience_overlap(spark, folder).collect()
    )
    assert actual.keys() == {(a, b) for a in users for b in users if a < b}
    for (a, b), (union, overlap) in actual.items():
        exact_union = len(users[a] | users[b])
        assert union == approx_count(exact_union) and 0 <= overlap <= union
        assert overlap == pytest.approx(
            len(users[a] & users[b]), abs=max(2, 0.08 * exact_union)
        )


def test_audience_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    audience_a, audience_b = (
        spark.range(start, start + 300_000).selectExpr(
            "string(id) user_id", f"'{name}' argument"
        )
        for name, start in (("a", 0), ("b", 200_000))
    )
    events = audience_a.union(audience_b)
    (row,) = estimates.audience_overlap(
        events, events.selectExpr("argument AS name")
    ).collect()
    assert tuple(row) == (
        "a",
        "b",
        approx_count(500_000),
        pytest.approx(100_000, abs=20_000),
    )
