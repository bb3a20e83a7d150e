"""Tests for model quality on holdout data, temporal data leakage, and degenerate inputs."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.functions.times import before
from daybook.models import queries
from daybook.models.categories import suggest_categories
from daybook.models.demand import forecast_units
from daybook.models.interests import find_interests
from daybook.models.learning import cluster, predict_probability
from daybook.models.propensity import challenge_completion, predict_repeat_purchase
from daybook.models.queries import HOLDOUT_START
from daybook.models.recommendations import recommend
from daybook.models.segments import segment_users
from daybook.operators.frames import local_frame
from daybook.sources.dataset import Dataset
from daybook.sql_checks import load_statement
from tests.brute_force import area_under_roc
from tests.builders import at, make_source_table
from tests.support import assert_matches_sql, assert_same_rows, bag, run_sql
from tests.traffic import (
    PAYLOAD_BYTES,
    generate_payload,
    generate_table,
    measure_shuffle_bytes,
)

ORDER_TABLES = ("transactions", "transaction_items")
CATEGORY_TABLES = ("product_impact_categories", "impact_categories")


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


def get_tables_as_of(tables: dict, cutoff: date, *table_names: str) -> dict:
    """Return all tables, filtering those in `table_names` to rows created before `cutoff`."""
    return tables | {
        name: tables[name].filter(before("created_at", cutoff)) for name in table_names
    }


def assert_prediction_quality(result, least_auc: float) -> None:
    _, labels, probabilities = zip(*result.predictions.collect())
    auc = area_under_roc(labels, probabilities)
    assert auc >= least_auc and 0 <= min(probabilities) <= max(probabilities) <= 1
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.1)
    assert result.quality.first().auc == pytest.approx(auc, abs=1e-9)


def assert_same_predictions(as_of_result, full_result) -> None:
    """Assert that predictions made without future data are unchanged when it is included."""
    as_of_preds, full_preds = (
        {row[:-2]: row[-1] for row in r.predictions.collect()}
        for r in (as_of_result, full_result)
    )
    assert as_of_preds and as_of_preds == pytest.approx(
        {key: full_preds[key] for key in as_of_preds}, abs=1e-6
    )


@pytest.mark.parametrize(
    ("query", "known_columns", "is_valid"),
    [
        (
            queries.challenge_completion_model,
            "proof_outcomes",
            lambda probability: 0 <= probability <= 1,
        ),
        (
            queries.repeat_purchase_model,
            "repeat_outcomes",
            lambda probability: 0 <= probability <= 1,
        ),
        (queries.user_segments, "activity_counts", lambda segment: segment in range(4)),
        (
            queries.category_demand_forecast,
            "actual_units",
            lambda units: 0 <= units < np.inf,
        ),
        (queries.product_category_suggestion, "products_to_classify", bool),
    ],
)
def test_every_edge_case_gets_valid_prediction(
    spark, awkward_folder, query, known_columns, is_valid
):
    result = query(spark, awkward_folder)
    predictions = [row[-1] for row in result.collect()]
    assert predictions and all(map(is_valid, predictions))
    assert_matches_sql(
        result.drop(result.columns[-1]), awkward_folder, load_statement(known_columns)
    )


def test_challenge_completion(sample):
    event_tables = ("challenge_logs", "challenge_confirmations")
    tables = sample.tables(*event_tables, "challenges", "users")
    date_range = {"first": date(2024, 7, 22), "last": date(2024, 8, 18)}
    result = challenge_completion(**tables, **date_range)
    assert_prediction_quality(result, least_auc=0.62)
    labels = result.predictions.drop("probability")
    assert_matches_sql(labels, sample.folder, load_statement("proof_outcomes"))
    as_of_tables = get_tables_as_of(tables, date(2024, 7, 23), *event_tables)
    assert_same_predictions(challenge_completion(**as_of_tables, **date_range), result)


def test_repeat_purchase(sample):
    tables = sample.tables("transactions", "challenge_logs", "users")
    result = predict_repeat_purchase(**tables, today=HOLDOUT_START)
    assert_prediction_quality(result, least_auc=0.72)
    labels = result.predictions.drop("probability")
    assert_matches_sql(labels, sample.folder, load_statement("repeat_outcomes"))
    as_of_tables = get_tables_as_of(
        tables, HOLDOUT_START, "transactions", "challenge_logs"
    )
    assert_same_predictions(
        predict_repeat_purchase(**as_of_tables, today=HOLDOUT_START), result
    )


@pytest.mark.parametrize(("examples", "expected"), [(0, 1 / 2), (2, 3 / 4)])
def test_classifier_falls_back_to_smoothed_base_rate_without_both_classes(
    spark, examples, expected
):
    schema = "won boolean, size double, kind string"
    train_df = local_frame(spark, [(True, 1.0, "a")] * examples, schema)
    test_df = local_frame(spark, [(False, 2.0, None)], schema)
    scored_df = predict_probability(train_df, test_df, "won", ["size"], ["kind"])
    assert scored_df.first().probability == expected


def test_recommendations_beat_popularity_baseline(sample, spark, tmp_path):
    recommend(**sample.tables(*ORDER_TABLES), today=HOLDOUT_START).report(str(tmp_path))
    metrics = spark.read.parquet(str(tmp_path)).first()
    assert metrics.test_users >= 500
    assert metrics.model_hit_rate >= 1.1 * metrics.popularity_hit_rate > 0


@pytest.mark.parametrize("exports", ["sample", "awkward"])
def test_recommendations_match_brute_force_scoring(
    spark, data_root, awkward_folder, exports
):
    folder = awkward_folder if exports == "awkward" else str(data_root / "sf0.01")
    _, purchases = run_sql(
        folder,
        f"""SELECT id, user_id, product_id FROM ({load_statement("order_lines")})
        WHERE (user_id || product_id) IS NOT NULL AND order_date < DATE '{HOLDOUT_START}'""",
    )
    baskets = defaultdict(set)
    products_by_user = defaultdict(set)
    for order, user, product in purchases:
        baskets[order].add(product)
        products_by_user[user].add(product)
    buyer_counts = Counter(
        product for products in products_by_user.values() for product in products
    )
    basket_counts = Counter(
        product for products in baskets.values() for product in products
    )
    pair_counts = Counter(
        pair for products in baskets.values() for pair in permutations(products, 2)
    )

    expected = []
    for user, purchased in products_by_user.items():
        scores = {
            candidate: buyer_counts[candidate] / len(products_by_user)
            for candidate in buyer_counts.keys() - purchased
        }
        for (antecedent, candidate), count in pair_counts.items():
            if antecedent in purchased and candidate in scores and count > 1:
                scores[candidate] = max(
                    scores[candidate], count / basket_counts[antecedent]
                )
        top_products = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:10]
        expected += [(user, rank, *item) for rank, item in enumerate(top_products, 1)]
    result = recommend(
        **Dataset(spark, folder).tables(*ORDER_TABLES), today=HOLDOUT_START
    )
    assert_same_rows(result.predictions.collect(), expected)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(sample):
    tables = sample.tables("users", "transactions", "challenge_logs")
    result = segment_users(**tables, events=sample.events())
    predictions = np.array(result.predictions.drop("user_id").collect())
    features = np.log1p(predictions[:, :3])
    segments = predictions[:, 3]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert len(predictions) == tables["users"].select("id").distinct().count()
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * total_sum_of_squares
    assert np.array(result.quality.sort("segment").collect())[:, 2:] == pytest.approx(
        centroids
    )


@pytest.mark.parametrize("different", [1, 4, 5])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, different):
    rows = [([float(index % different)], 1 + 99 * (index == 0)) for index in range(20)]
    labels = cluster(
        local_frame(spark, rows, "point array<double>, weight int"), 4
    ).collect()
    assert len(labels) == different
    assert {label.cluster for label in labels} == set(range(min(different, 4)))


def test_forecast_beats_four_week_mean_baseline(sample):
    tables = sample.tables(*ORDER_TABLES, *CATEGORY_TABLES)
    start_date = date(2024, 8, 12)
    result = forecast_units(**tables, first=start_date)
    _, daily_sales = run_sql(
        sample.folder,
        f"""SELECT (impact_categories_id, order_date - DATE '{start_date}'), coalesce(sum(quantity), 0)
        FROM ({load_statement("order_lines")})
        JOIN ({load_statement("product_categories")}) USING (product_id)
        GROUP BY ALL""",
    )
    units = Counter(dict(daily_sales))
    rows = result.predictions.collect()
    assert len(rows) == 14 * tables["impact_categories"].select("id").distinct().count()

    model_error = baseline_error = 0
    for category, day, actual, forecast in rows:
        assert actual == units[category, (day - start_date).days] and forecast >= 0
        model_error += abs(forecast - actual)
        baseline_error += abs(
            np.mean([units[category, offset] for offset in range(-28, 0)]) - actual
        )
    assert model_error <= 0.95 * baseline_error
    assert result.quality.first()[1:] == pytest.approx((model_error, baseline_error))
    as_of_tables = get_tables_as_of(tables, start_date, "transactions")
    assert_same_predictions(forecast_units(**as_of_tables, first=start_date), result)


def test_category_suggestions_meet_accuracy_threshold(sample):
    tables = sample.tables("products", *CATEGORY_TABLES)
    result = suggest_categories(**tables, learn_before=date(2024, 3, 1))
    ground_truth = {
        row[:2]
        for row in run_sql(sample.folder, load_statement("product_categories"))[1]
    }
    labeled_rows = result.predictions.filter("linked_categories > 0").collect()
    accuracy = np.mean(
        [(product, suggested) in ground_truth for product, _, suggested in labeled_rows]
    )
    assert len(labeled_rows) >= 300 and accuracy >= 0.7
    assert result.quality.first().accuracy == pytest.approx(accuracy)


def test_out_of_vocabulary_products_get_most_frequent_category(spark):
    created_at = at("2024-01-01")
    names = {"a": "Steel bottle", "b": "Glass bottle", "c": "Solar lamp"}
    products = [
        {"id": key, "name": name, "created_at": created_at}
        for key, name in names.items()
    ]
    products += [
        {"id": "blank", "created_at": created_at},
        {"id": "new", "name": "Oak chair"},
    ]
    category_links = zip(["a", "b", "c", "new"], ["water", "water", "energy", "energy"])
    tables = {
        "products": products,
        "product_impact_categories": [
            {"product_id": p, "impact_category_id": c} for p, c in category_links
        ],
        "impact_categories": [{"id": "water"}, {"id": "energy"}],
    }
    tables = {
        name: make_source_table(spark, name, rows) for name, rows in tables.items()
    }
    trained_predictions = suggest_categories(
        **tables, learn_before=date(2024, 3, 1)
    ).predictions
    assert bag(trained_predictions) == bag([("blank", 0, "water"), ("new", 1, "water")])
    untrained_predictions = suggest_categories(
        **tables, learn_before=date(2023, 1, 1)
    ).predictions
    assert bag(untrained_predictions, "suggested_category_id") == {(None,): 5}


def test_find_interests_recovers_topics_despite_user_searching_all_topics(spark):
    rng = random.Random(7)
    groups = [
        [f"{topic}{number}" for number in range(8)]
        for topic in ("bath", "bike", "desk")
    ]
    searches = [("kiosk", keyword) for group in groups for keyword in group] * 20
    searches += [(f"u{n}", k) for n in range(150) for k in rng.sample(groups[n % 3], 3)]
    searches += [("loner", "BIKE1  cheap"), ("u0", "🌱🌱🌱")]
    result = find_interests(
        local_frame(spark, searches, "user_id string, argument string"), 3
    )

    topics = defaultdict(set)
    for row in result.predictions.collect():
        topics[row.topic_label].add(row.keyword)
    expected = [{*groups[0], "🌱🌱🌱"}, {*groups[1], "bike1 cheap"}, set(groups[2])]
    assert [topics[label] for label in sorted(topics)] == expected
    assert sum(row.searches for row in result.quality.collect()) == len(searches)
    assert result.quality.first().converged


def test_long_ids_are_not_shuffled_with_every_candidate(spark):
    order_columns = {
        "user_id": generate_payload(),
        "created_at": F.lit("2024-06-01 00:00:00"),
    }
    line_columns = {
        "transaction_id": F.col("id"),
        "product_id": generate_payload("id % 100"),
    }
    orders = generate_table(spark, "transactions", 1000, **order_columns)
    order_lines = generate_table(spark, "transaction_items", 1000, **line_columns)
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(recommend(orders, order_lines, HOLDOUT_START))
    )
    assert bag(results[0].predictions, "place") == {
        (rank,): 1000 for rank in range(1, 11)
    }
    assert shuffle_bytes < 12 * 1000 * PAYLOAD_BYTES
