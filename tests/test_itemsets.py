import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from daybook.operators.frames import local_frame
from daybook.operators.itemsets import WIDE_BASKET_THRESHOLD, find_frequent_itemsets

BASKET_ITEMS_SCHEMA = "basket bigint, item bigint"


def collect_itemset_counts(itemsets) -> dict:
    return {tuple(items): basket_count for items, basket_count in itemsets.collect()}


@pytest.mark.parametrize("wide_basket", [0, 5, WIDE_BASKET_THRESHOLD])
def test_frequent_itemsets_match_brute_force(spark, wide_basket):
    rng = random.Random(5)
    baskets = [rng.choices(range(14), k=rng.choice([1, 3, 5, 20])) for _ in range(25)]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items += [(None, 1), (1, None)] * 4
    support_counts = Counter(
        subset
        for items in baskets
        for size in (1, 2, 3, 4)
        for subset in combinations(sorted(set(items)), size)
    )
    actual = find_frequent_itemsets(
        local_frame(spark, basket_items, BASKET_ITEMS_SCHEMA), 3, 4, wide_basket
    )
    assert collect_itemset_counts(actual) == {
        items: count for items, count in support_counts.items() if count >= 3
    }


def test_wide_basket_counts_toward_support_without_self_join(spark):
    """Every item is frequent, so self-joining the wide basket would produce 5 billion rows."""
    items = spark.range(100_000).toDF("item")
    wide_basket = items.select(F.lit(-1).cast("bigint").alias("basket"), "item")
    single_item_baskets = items.select(F.col("item").alias("basket"), "item")
    basket_items = wide_basket.union(single_item_baskets).union(
        local_frame(spark, [(7, 99_999), (7, 8)], BASKET_ITEMS_SCHEMA)
    )
    pairs = find_frequent_itemsets(basket_items, 2, 2).filter(
        F.array_size("items") == 2
    )
    assert collect_itemset_counts(pairs) == {(7, 8): 2, (7, 99_999): 2, (8, 99_999): 2}
