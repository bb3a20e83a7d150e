"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.operators.itemsets import find_frequent_itemsets
from daybook.operators.joins import join


def frequent_product_pairs(
    transaction_items: DataFrame, min_support: int = 2
) -> DataFrame:
    """Return product pairs in at least `min_support` baskets, with confidence (a -> b) and lift."""
    basket_items = _basket_items(transaction_items)
    itemsets = find_frequent_itemsets(basket_items, min_support, max_size=2)
    first_item = F.get("items", 0)
    second_item = F.get("items", 1)
    size = F.array_size("items")
    item_support = itemsets.filter(size == 1).select(first_item, "baskets")
    pairs = itemsets.filter(size == 2).select(
        *alias_columns(
            product_a=first_item, product_b=second_item, pair_baskets="baskets"
        )
    )
    for side in "ab":
        pairs = join(
            pairs,
            item_support.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )

    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("pair_baskets") / F.col("baskets_a")
    lift = confidence * total_baskets / F.col("baskets_b")
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def frequent_itemsets(
    transaction_items: DataFrame, min_support: int = 5, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two to `max_size` products that occur in at least `min_support` baskets."""
    itemsets = find_frequent_itemsets(
        _basket_items(transaction_items), min_support, max_size
    )
    product_cols = [
        F.get("items", index).alias(f"product_{index + 1}") for index in range(max_size)
    ]
    size = F.array_size("items")
    return itemsets.filter(size > 1).select(
        *product_cols, size.alias("set_size"), "baskets"
    )


def _basket_items(transaction_items: DataFrame) -> DataFrame:
    return transaction_items.select(
        *alias_columns(basket="transaction_id", item="product_id")
    ).dropna()
