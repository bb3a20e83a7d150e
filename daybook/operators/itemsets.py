"""Exact frequent itemset mining that scales to very large baskets.

Itemsets grow one item at a time. Two frequent itemsets that differ only in their last item are
joined where they occur in the same basket, and no basket is ever collected into a single row.

Generating all pairs in a very large basket is quadratic, and almost none are frequent. However, two
itemsets that share `min_baskets` baskets still share one after each excludes its `min_baskets - 1`
largest. The excluded occurrences therefore generate no candidates and only verify those from the
smaller baskets. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.operators.frames import union_all
from daybook.operators.joins import join, semi_join, anti_join
from daybook.operators.ordered import top_per_group
from daybook.storage import Stage, materialize

# Baskets up to this size do not benefit from prefix filtering.
WIDE_BASKET_THRESHOLD = 128
# A basket's self-join is split into independent blocks of about this many partner items.
_BLOCK_SIZE = 2048


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    wide_threshold: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of up to `max_size` items that occur in at least `min_baskets` baskets.

    `basket_items` has `basket` and `item` columns; duplicates are ignored. The result has the sorted
    `items` array and its exact support count in `baskets`.
    """
    with Stage.temporary(basket_items.sparkSession) as stage:
        basket_items = basket_items.select("basket", "item").dropna().distinct()
        basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
        occurrences, metrics = stage.keep_and_measure(
            join(
                basket_items.select("basket", F.array("item").alias("items")),
                basket_sizes,
                "basket",
            ),
            wide=F.count_if(F.col("width") > wide_threshold),
        )
        levels = []
        while True:
            support_counts = occurrences.groupBy("items").agg(
                F.count("*").alias("baskets")
            )
            levels.append(
                materialize(support_counts.filter(F.col("baskets") >= min_baskets))
            )
            if len(levels) == max_size:
                return union_all(levels)
            frequent = join(occurrences, levels[-1], "items", "left_semi").select(
                F.slice("items", 1, len(levels) - 1).alias("stem"),
                F.element_at("items", -1).alias("item"),
                "basket",
                "width",
            )
            if metrics["wide"]:
                pairs = _generate_pruned_pairs(
                    stage.keep(frequent), min_baskets, wide_threshold, stage
                )
            else:
                pairs = _generate_pairs(frequent)
            items = F.concat("stem", F.array("item", "partner"))
            occurrences = stage.keep(
                pairs.select(items.alias("items"), "basket", "width")
            )


def _generate_pairs(occurrences: DataFrame) -> DataFrame:
    """Pair each `item` with every greater `partner` that shares its prefix (`stem`) and basket."""
    num_blocks = F.ceil(F.col("width") / _BLOCK_SIZE)
    items = occurrences.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    partners = occurrences.select(
        "stem",
        "basket",
        *alias_columns(partner="item", block=F.pmod(F.xxhash64("item"), num_blocks))
    )
    pairs = join(items, partners, ["stem", "basket", "block"])
    return pairs.filter(F.col("item") < F.col("partner")).drop("block")


def _generate_pruned_pairs(
    occurrences: DataFrame, min_baskets: int, wide_threshold: int, stage: Stage
) -> DataFrame:
    """Generate pairs like `_generate_pairs`, possibly omitting those that cannot be frequent."""
    wide_occurrences = occurrences.filter(F.col("width") > wide_threshold)
    largest_baskets = top_per_group(
        wide_occurrences, ["stem", "item"], [F.desc("width"), "basket"], min_baskets - 1
    )
    excluded = stage.keep(largest_baskets.drop("place"))
    direct_pairs = stage.keep(
        _generate_pairs(anti_join(occurrences, excluded, ["stem", "item", "basket"]))
    )
    candidates = direct_pairs.select("stem", "item", "partner").distinct()

    def verify_in_excluded_baskets(item_column: str, other_column: str) -> DataFrame:
        probes = join(
            candidates,
            excluded.withColumnRenamed("item", item_column),
            ["stem", item_column],
        )
        return semi_join(
            probes,
            wide_occurrences.withColumnRenamed("item", other_column),
            ["stem", other_column, "basket"],
        )

    verified_pairs = [
        verify_in_excluded_baskets("item", "partner"),
        verify_in_excluded_baskets("partner", "item"),
    ]
    return direct_pairs.unionByName(union_all(verified_pairs).distinct())
