"""Test the built-in queries against their reference SQL on sample and edge-case exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.catalog import all_queries
from daybook.sql_checks import load_statement
from tests.support import assert_matches_sql

# These are validated against brute force, exact values or holdout data in their modules' tests.
QUERIES_WITHOUT_SQL = {
    "approx_active_users",
    "approx_category_audience_overlap",
    "approx_column_cardinality",
    "approx_heavy_keywords",
    "approx_order_quantiles",
    "category_demand_forecast",
    "challenge_completion_model",
    "product_browse_rank",
    "product_category_suggestion",
    "product_recommendations",
    "products_upserted_by_id",
    "products_upserted_by_month",
    "repeat_purchase_model",
    "search_intent_topics",
    "upsert_by_key",
    "upsert_month_partitioned",
    "user_segments",
}
QUERIES = {
    name: query
    for name, query in all_queries().items()
    if name not in QUERIES_WITHOUT_SQL
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_folder):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    folders = {"sample": str(data_root / "sf0.01"), "awkward": awkward_folder}

    def compare_with_sql(name: str, exports: str) -> None:
        folder = folders[exports]
        assert_matches_sql(QUERIES[name](spark, folder), folder, load_statement(name))

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["exports"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("exports", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, exports):
    comparisons[name, exports].result()
