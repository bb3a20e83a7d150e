"""Product recommendations based on co-purchases.

Each product has a ranked list of the products frequently bought with it, scored by confidence: the
fraction of its baskets that contain them. A global popularity list holds all products, scored by
the fraction of buyers who bought them. A user's candidates come from the global list and the lists
of their purchased products, and each candidate gets its maximum score across those lists.

Candidates far outnumber purchases, so ids are encoded as integers and only decoded at the end.
"""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.baskets import frequent_product_pairs
from daybook.analytics.sales import order_lines
from daybook.functions.columns import alias_columns
from daybook.functions.times import before
from daybook.models.learning import ModelResult
from daybook.operators.codes import OrdinalEncoder
from daybook.operators.frames import union_all
from daybook.operators.joins import join, lookup, semi_join, anti_join
from daybook.operators.ordered import with_running_aggregates, top_per_group
from daybook.operators.sieve import key_hash, bloom_split
from daybook.session import run_concurrently
from daybook.storage import Stage, materialize

_PURCHASE_KEYS = ["user_id", "product_id"]
_CODE_CHUNK_BITS = 16
# Maximum page size at which the global popularity list is broadcast.
_MAX_BROADCAST_ENTRIES = 100_000


def recommend(
    transactions: DataFrame, transaction_items: DataFrame, today: date, top_k: int = 10
) -> ModelResult:
    """Recommend the `top_k` unpurchased products for each user who bought before `today`.

    Quality is the hit rate among users who later bought a new product, reported alongside the hit
    rate of a baseline that recommends the most popular products to everyone.
    """
    lines = order_lines(
        transactions,
        transaction_items,
        user_id="user_id",
        known=before("created_at", today),
    )
    spark = lines.sparkSession
    id_columns = ["transaction_id", *_PURCHASE_KEYS]
    lines = materialize(lines.select(*id_columns, "known").dropna())
    encoders = dict(
        zip(
            id_columns,
            run_concurrently(spark, OrdinalEncoder, map(lines.select, id_columns)),
        )
    )
    for name, encoder in encoders.items():
        lines = encoder.encode(lines, name)
    lines = materialize(lines)
    train_df = lines.filter("known")
    test_df = lines.filter(~F.col("known"))
    purchases = materialize(train_df.select(*_PURCHASE_KEYS).distinct())

    ranked_lists = _build_ranked_lists(train_df, purchases)
    global_user_lists = purchases.select(
        "user_id", F.lit(None).cast("bigint").alias("because")
    )
    global_user_lists = materialize(global_user_lists.distinct())
    predictions, baseline = run_concurrently(
        spark,
        lambda user_lists: _top_unpurchased_products(
            ranked_lists, user_lists, purchases, top_k
        ),
        [global_user_lists.union(purchases), global_user_lists],
    )
    quality = _compute_hit_rates(
        test_df, purchases, model=predictions, popularity=baseline
    )
    for name in ("product_id", "user_id"):
        predictions = encoders[name].decode(predictions, name)
    return ModelResult(predictions, quality)


def _build_ranked_lists(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build candidate lists ranked by `position`, keyed by `because` (null for the global list)."""
    pairs = frequent_product_pairs(lines)
    rules = [
        pairs.select(
            *alias_columns(
                because=f"product_{antecedent}", product_id=f"product_{consequent}"
            ),
            (F.col("pair_baskets") / F.col(f"baskets_{antecedent}")).alias("score"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    buyer_count = purchases.agg(F.count_distinct("user_id")).scalar()
    popularity = purchases.groupBy("product_id").count()
    popularity = popularity.select(
        "product_id", (F.col("count") / buyer_count).alias("score")
    )

    entries = materialize(union_all([*rules, popularity]))
    entries = entries.withColumns({"cost": -F.col("score"), "position": F.lit(1)})
    chunk = F.struct("cost", F.shiftright("product_id", _CODE_CHUNK_BITS))
    ranked = with_running_aggregates(
        entries, {"position": F.sum}, ["because"], ["cost", "product_id"], chunk
    )
    return ranked.drop("cost")


def _top_unpurchased_products(
    ranked_lists: DataFrame, user_lists: DataFrame, purchases: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's `top_k` unpurchased products from the lists assigned in `user_lists`.

    Lists are read in pages of doubling size. A list's next page is read for a user only if its
    first entry could still reach their top k, so the search stops early but remains exact. Users
    with no pages left to read are finished and are excluded from later shuffles.
    """
    paged = ranked_lists.withColumn(
        "page", F.floor(F.log2(F.ceil(F.col("position") / (2 * top_k))))
    )
    sort_key = F.struct(*alias_columns(cost=-F.col("score"), product_id="product_id"))
    with Stage.temporary(ranked_lists.sparkSession) as stage:
        paged, top_dfs, finished_dfs, active_purchases = (
            stage.keep(paged, ["page"]),
            [],
            [],
            purchases,
        )
        for page in count():
            can_broadcast = 2 * top_k * 2**page <= _MAX_BROADCAST_ENTRIES
            candidates = _join_candidate_page(
                user_lists, paged.filter(F.col("page") == page), can_broadcast
            )
            top_dfs = [
                stage.keep(
                    _select_top_candidates(
                        union_all([*top_dfs, candidates]), active_purchases, top_k
                    )
                )
            ]

            cutoffs = (
                top_dfs[0]
                .filter(F.col("place") == top_k)
                .select("user_id", sort_key.alias("last"))
            )
            next_page = paged.filter(F.col("page") == page + 1).groupBy("because")
            next_entries = next_page.agg(F.min(sort_key).alias("head"))
            list_bounds = lookup(
                join(user_lists, next_entries, "because", nulls_match=True),
                cutoffs,
                "user_id",
            )
            user_lists, remaining = stage.keep_and_measure(
                list_bounds.filter("last IS NULL OR head < last").select(
                    "user_id", "because"
                ),
                lists=F.count("*"),
            )
            if not remaining["lists"]:
                return materialize(union_all([*finished_dfs, *top_dfs]))
            active_user_hashes = user_lists.select(key_hash(["user_id"]))
            active_df, finished_df = bloom_split(
                top_dfs[0], active_user_hashes, ["user_id"]
            )
            top_dfs, active_purchases = [active_df], bloom_split(
                purchases, active_user_hashes, ["user_id"]
            ).caught
            finished_dfs.append(finished_df)


def _join_candidate_page(
    user_lists: DataFrame, page: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Join users to their lists' entries. The global list is a hot key, so it is joined separately."""
    is_global = F.col("because").isNull()
    global_entries = (
        F.broadcast(page.filter(is_global)) if can_broadcast else page.filter(is_global)
    )
    global_candidates = join(
        user_lists.filter(is_global), global_entries, "because", nulls_match=True
    )
    return global_candidates.union(join(user_lists, page, "because"))


def _select_top_candidates(
    candidates: DataFrame, purchases: DataFrame, top_k: int
) -> DataFrame:
    """Select each user's top candidates. One shuffle finds maximum scores and excludes purchases."""
    combined = union_all([candidates, purchases.withColumn("bought", F.lit(True))])
    scores = combined.groupBy(*_PURCHASE_KEYS).agg(
        *alias_columns(score=F.max("score"), bought=F.max("bought"))
    )
    scores = scores.filter("bought IS NULL")
    top_candidates = top_per_group(
        scores, ["user_id"], [F.desc("score"), "product_id"], top_k
    )
    return top_candidates.select("user_id", "place", "product_id", "score")


def _compute_hit_rates(
    test_df: DataFrame, purchases: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    new_purchases = anti_join(
        semi_join(test_df, purchases, "user_id"), purchases, _PURCHASE_KEYS
    )
    for name, df in recommendations.items():
        ranks = df.select(*_PURCHASE_KEYS, F.col("place").alias(name))
        new_purchases = lookup(new_purchases, ranks, _PURCHASE_KEYS)
    best_ranks = new_purchases.groupBy("user_id").agg(
        *[F.min(name).alias(name) for name in recommendations]
    )
    hit_rates = {
        f"{name}_hit_rate": F.try_divide(F.count(name), F.count("*"))
        for name in recommendations
    }
    return best_ranks.agg(*alias_columns(test_users=F.count("*"), **hit_rates))
