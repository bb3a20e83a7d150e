"""Test reports on hand-built rows for cases that the reference SQL comparisons do not cover."""

import random
from datetime import date
from itertools import combinations

from daybook.analytics import accounts, activity, challenges, dashboard, sales, search
from daybook.operators.frames import local_frame
from daybook.sources.deliveries import validate_records
from daybook.warehouse.facts import ACCEPTED, CHALLENGE_FACT, DECLINED, rebuild_facts
from daybook.warehouse.history import with_historical_prices
from daybook.warehouse.loading import load_latest
from daybook.warehouse.store import Warehouse
from daybook.warehouse.views import read_current_rows, read_stored_events
from tests.builders import at, make_landed_records, make_source_table
from tests.support import bag

MONDAY = at("2024-06-03 09:00")
WEDNESDAY = at("2024-06-05 09:00")
# Two products share a name, two challenges share a title, and the first order has a duplicate line.
SHOP_TABLES = {
    "transactions": [
        {
            "id": "t1",
            "user_id": "u",
            "created_at": MONDAY,
            "total": 12.0,
            "voucher_id": "v",
        },
        {
            "id": "t2",
            "user_id": "u",
            "created_at": WEDNESDAY,
            "total": 10.0,
            "voucher_id": "",
        },
    ],
    "transaction_items": [
        *[{"transaction_id": "t1", "product_id": "p", "quantity": 2}] * 2,
        {"transaction_id": "t2", "product_id": "q", "quantity": 1},
    ],
    "products": [
        {"id": "p", "name": "Mug", "price": 3.0, "stock": 2},
        {"id": "q", "name": "Mug", "price": 10.0, "stock": -1},
    ],
    "impact_categories": [
        {"id": "air", "name": "Air", "impact_point": 5},
        {"id": "sea"},
    ],
    "product_impact_categories": [
        {"product_id": "p", "impact_category_id": category}
        for category in ("air", "sea", "sea")
    ],
    "challenges": [{"id": key, "title": "Walk"} for key in "cd"],
    "challenge_impact_categories": [
        {"challenge_id": key, "impact_category_id": "air"} for key in "cd"
    ],
    "challenge_logs": [
        {"challenge_id": key, "user_id": user, "status": ACCEPTED}
        for key, user in ("cu", "cv", "dw")
    ],
    "challenge_confirmations": [
        {"challenge_id": "c", "user_id": "u", "status": ACCEPTED}
    ]
    * 2,
}


def shop(spark, *names: str) -> dict:
    return {
        name: make_source_table(spark, name, SHOP_TABLES[name])
        for name in names or SHOP_TABLES
    }


def test_dashboard_counts_duplicate_lines_and_groups_by_id_not_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.seed(shop(spark))
    searches = [f"2024-06-03 09:00:00,u,word {number}" for number in range(25)]
    records = make_landed_records(
        spark, ("2024-06-03/transformed_search_product.csv", 0, searches)
    )
    load_latest(warehouse, validate_records(records))
    rebuild_facts(warehouse, [CHALLENGE_FACT])

    chart_data = bag(dashboard.build_chart_data(warehouse))
    assert sum(chart == "keywords_searched" for chart, *_ in chart_data) == 25
    assert {
        item: value for chart, item, _, value in chart_data if chart == "headline"
    } == {
        "sales_amount": 22,
        "units_sold": 5,
        "orders": 2,
        "orders_with_voucher": 1,
        "buyers": 1,
        "challenge_users": 3,
        "impact_points": 5,
        "active_users": 1,
    }
    assert set(chart_data) >= {
        ("products_sold", "p", "Mug", 4),
        ("products_sold", "q", "Mug", 1),
        ("users_by_challenge", "c", "Walk", 2),
        ("users_by_challenge", "d", "Walk", 1),
        ("sales_by_category", "air", "Air", 6),
        ("sales_by_category", "sea", "sea", 6),
        ("sales_by_category", None, "(unknown)", 10),
    }


def test_daily_trend_fills_days_without_orders(spark):
    assert sorted(sales.daily_trend(**shop(spark, "transactions")).collect()) == [
        (date(2024, 6, 3), 1, 1, 12, 12, 12),
        (date(2024, 6, 4), 0, 0, 0, 12, 12),
        (date(2024, 6, 5), 1, 1, 10, 22, 22),
    ]


def test_stock_cover_uses_trailing_four_week_sales(spark):
    tables = shop(spark, "transactions", "transaction_items", "products")
    for day, expected in ((date(2024, 6, 30), 14), (date(2024, 7, 1), None)):
        stock_cover = sales.stock_cover(**tables, as_of=day)
        assert bag(stock_cover, "product_id", "days_of_cover") == bag(
            [("p", expected), ("q", 0)]
        )


def test_participation_counts_users_by_challenge_id_not_title(spark):
    tables = shop(spark, "challenge_logs", "challenge_confirmations", "challenges")
    assert bag(challenges.participation(**tables)) == bag(
        [("c", "Walk", None, 2, 0, 2, 1, 1, 0.5), ("d", "Walk", None, 1, 0, 1, 0, 0, 0)]
    )


def test_leaderboard_ranks_ties_equally_and_deduplicates_challenges(spark):
    confirmations = [
        {"user_id": user, "challenge_id": key, "status": ACCEPTED}
        for user, key in ("uc", "ud", "vc", "vc", "wd", "xz")
    ]
    leaderboard = challenges.leaderboard(
        make_source_table(spark, "challenge_confirmations", confirmations),
        **shop(spark, "challenge_impact_categories", "impact_categories"),
    )
    assert bag(leaderboard) == bag(
        [("u", 2, 10, 1), ("v", 1, 5, 2), ("w", 1, 5, 2), ("x", 1, 0, 4)]
    )


def test_declined_day_breaks_streak(spark):
    challenge_logs = [
        {"user_id": "u", "created_at": at(f"2024-06-0{day}"), "status": status}
        for days, status in (("1334678", ACCEPTED), ("25", DECLINED))
        for day in days
    ]
    streaks = challenges.streaks(
        make_source_table(spark, "challenge_logs", challenge_logs)
    )
    assert bag(streaks) == bag([("u", 6, 3, 3, date(2024, 6, 6))])


def test_retention_counts_each_account_once_per_month_since_signup(spark):
    users = [{"id": key, "created_at": at("2024-05-31 23:59")} for key in "uv"]
    challenge_logs = [{"user_id": "v", "created_at": at("2024-04-01")}]
    retention = accounts.cohort_retention(
        make_source_table(spark, "users", users),
        challenge_logs=make_source_table(spark, "challenge_logs", challenge_logs),
        **shop(spark, "transactions"),
    )
    assert bag(retention) == bag([("2024-05", 1, 2, 1, 0.5)])


def test_account_linking_is_transitive_and_ignores_blank_contacts(spark):
    # The email addresses and phone numbers are synthetic.
    contacts = [
        (" A@x.test", "1"),
        ("a@x.test", "(08) 2"),
        ("", "082"),
        ("", "none"),
        (None, "-"),
    ]
    users = make_source_table(
        spark, "users", [{"email": e, "phone": p} for e, p in contacts]
    )
    assert bag(accounts.find_linked_accounts(users)) == bag(
        [("0", "0", 3), ("1", "0", 3), ("2", "0", 3), ("3", "3", 1), ("4", "4", 1)]
    )


def test_order_lines_use_price_as_of_end_of_order_date(spark):
    june_dates = [None, *(date(2024, 6, day) for day in range(1, 9))]
    order_lines = [("p", 2, day) for day in june_dates]
    price_intervals = [
        ("p", june_dates[5], june_dates[7], None),
        ("p", june_dates[7], None, 9.0),
    ]
    price_changes = [
        ("02 08:00", 1.0),
        ("02 23:59:59", 2.0),
        ("04 00:00", 3.0),
        ("06 12:00", 4.0),
    ]
    priced_df = with_historical_prices(
        local_frame(
            spark, order_lines, "product_id string, quantity bigint, order_date date"
        ),
        local_frame(
            spark,
            price_intervals,
            "products_id string, valid_from date, valid_to date, price double",
        ),
        local_frame(
            spark,
            [("p", at(f"2024-06-{time}"), price) for time, price in price_changes * 2],
            "product_id string, set_at timestamp_ntz, price double",
        ),
    ).sort("order_date")
    assert [row.amount for row in priced_df.collect()] == [
        None,
        None,
        4,
        4,
        6,
        None,
        None,
        18,
        18,
    ]
    assert bag(priced_df, "current_amount") == {(18,): 9}


def test_corrects_long_word_typos_at_edit_distance_one(spark):
    word = "竹" + "abcdefghijklmnopqrstuvwxyz" * 2
    edits = [("é", 0), ("é", 1), ("", 1)]
    typos = {
        word[:i] + inserted + word[i + num_deleted :]
        for i in range(len(word) + 1)
        for inserted, num_deleted in edits
    }
    typos.discard(word)
    two_edit_typos = [
        word[2:],
        word[:5] + "éé" + word[7:],
        word[1] + word[0] + word[2:],
    ]
    searches = local_frame(
        spark, [[text] for text in [*typos, *two_edit_typos, word]], "argument string"
    )
    corrections = search.suggest_spelling_corrections(
        searches, make_source_table(spark, "products", [{"name": word}])
    )
    expected = [(typo, word) for typo in typos] + [
        (text, None) for text in two_edit_typos
    ]
    assert bag(corrections, "word", "suggestion") == bag(expected)


def test_reports_run_on_warehouse_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    stale_order = {"id": "t", "user_id": "u", "created_at": at("2024-08-26 10:01")}
    warehouse.seed(
        {"transactions": make_source_table(spark, "transactions", [stale_order])}
    )
    records = make_landed_records(
        spark,
        ("2024-08-26/transactions.csv", 0, ["t,2024-08-26 10:20:00,,,,u,,,,,,"]),
        ("2024-08-26/transformed_open_product.csv", 0, ["2024-08-26 10:05:00,u,p"]),
        ("2024-08-26/transformed_search_product.csv", 0, ["2024-08-26 10:00:00,u,bag"]),
    )
    load_latest(warehouse, validate_records(records))
    visits = activity.visits(
        read_stored_events(warehouse), read_current_rows(warehouse, "transactions")
    )
    assert bag(visits) == bag(
        [("u", at("2024-08-26 10:00"), at("2024-08-26 10:05"), 0, 1, 1, 1)]
    )


def test_long_names_and_keywords_are_matched_without_truncation(spark):
    words = [f"w{number}" for number in range(8000)]
    products = [
        {"name": " ".join(words), "stock": 1},
        {"name": " ".join(words[:-1]), "stock": 0},
    ]
    keywords = [" ".join(reversed(words)), " ".join([*words, "absent"]), "w1 w0"]
    searches = local_frame(
        spark, [[keyword] for keyword in keywords], "argument string"
    )
    coverage = search.catalog_coverage(
        searches, make_source_table(spark, "products", products)
    )
    assert bag(coverage) == bag(zip(keywords, [1, 1, 1], [1, 0, 2], [1, 0, 1]))


def test_catalog_coverage_matches_brute_force_across_name_lengths(spark):
    sample = random.Random(1).sample
    words = [f"w{number}" for number in range(30)]
    names = [set(sample(words, length)) for length in [*range(31)] * 3]
    keywords = {
        " ".join(sample([*words, "absent"], length)) for length in [*range(1, 7)] * 40
    }
    products = make_source_table(
        spark, "products", [{"name": " ".join(name)} for name in names]
    )
    searches = local_frame(
        spark, [[keyword] for keyword in keywords], "argument string"
    )
    expected = [
        (keyword, sum(set(keyword.split()) <= name for name in names))
        for keyword in keywords
    ]
    coverage = search.catalog_coverage(searches, products)
    assert bag(coverage, "keyword", "matching_products") == bag(expected)


def test_candidate_names_for_common_word_keywords_have_no_false_positives(spark):
    triples = [
        ("".join(triple), list(triple)) for triple in combinations("abcdefghij", 3)
    ]
    names = local_frame(spark, triples, "offered string, words array<string>")
    keyword_tokens = [(key, word, 36) for key, words in triples for word in words]
    keyword_tokens = local_frame(
        spark, keyword_tokens, "wanted string, word string, count long"
    )
    candidates = search.find_candidate_names(keyword_tokens, names)
    assert bag(candidates, "wanted", "offered") == bag((key, key) for key, _ in triples)
