"""Impact category suggestions based on a product's name and description."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.text import words_of
from daybook.functions.times import before
from daybook.models.learning import ModelResult
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.joins import join, lookup
from daybook.storage import materialize
from daybook.warehouse.facts import linked_categories

# Pseudocount added to each word's product count to downweight rare words.
SMOOTHING = 2
# Exponent applied to votes so that one discriminative word outweighs many weak ones.
SHARPNESS = 3

_CATEGORY = "impact_categories_id"
_TERM = ["field", "word"]


def suggest_categories(
    products: DataFrame,
    product_impact_categories: DataFrame,
    impact_categories: DataFrame,
    learn_before: date,
) -> ModelResult:
    """Train on categorized products created before `learn_before` and classify all other products.

    Each word in a name or description votes for the categories in which it occurs more often than
    expected by chance. Votes are held in a DataFrame and joined to the products' words, so the
    vocabulary need not fit on one machine. The quality metric is accuracy: the fraction of held-out
    categorized products whose suggestion matches one of their categories.
    """
    links = linked_categories(
        product_impact_categories, impact_categories, "product_id"
    )
    links = materialize(links.select("product_id", _CATEGORY))
    link_counts = links.groupBy("product_id").agg(
        F.count("*").alias("linked_categories")
    )
    catalog = deduplicate_by_id(
        products, "name", "description", "created_at", id_as="product_id"
    )
    is_training = (
        before("created_at", learn_before) & F.col("linked_categories").isNotNull()
    )
    catalog = materialize(
        lookup(catalog, link_counts, "product_id").select(
            "product_id",
            *alias_columns(
                name=words_of("name"),
                description=words_of("description"),
                linked_categories=F.zeroifnull("linked_categories"),
                is_example=is_training.eqNullSafe(True),
            ),
        )
    )
    training_df = join(catalog.filter("is_example"), links, "product_id")
    scoring_df = catalog.filter(~F.col("is_example"))

    suggestions = materialize(_classify(training_df, scoring_df))
    ground_truth = links.select(
        "product_id", *alias_columns(suggested_category_id=_CATEGORY, right=F.lit(True))
    )
    labeled_suggestions = suggestions.filter(F.col("linked_categories") > 0)
    accuracy = lookup(
        labeled_suggestions, ground_truth, ["product_id", "suggested_category_id"]
    ).agg(
        *alias_columns(
            products=F.count("*"), accuracy=F.try_divide(F.count("right"), F.count("*"))
        )
    )
    return ModelResult(suggestions, accuracy)


def _classify(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Predict each product's top-voted category, or the most common category if it has no votes."""
    top_categories = (
        join(_extract_terms(scoring_df), _term_votes(training_df), _TERM)
        .groupBy("product_id", _CATEGORY)
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(F.max_by(_CATEGORY, F.struct("votes", _CATEGORY)).alias("best"))
    )
    category_counts = training_df.groupBy(_CATEGORY).count()
    fallback_category = category_counts.agg(
        F.max_by(_CATEGORY, F.struct("count", _CATEGORY))
    ).scalar()
    suggestion = F.coalesce("best", fallback_category).alias("suggested_category_id")
    return lookup(scoring_df, top_categories, "product_id").select(
        "product_id", "linked_categories", suggestion
    )


def _term_votes(training_df: DataFrame) -> DataFrame:
    """Compute each term's `vote` per category. Window partitions have at most one row per category."""
    weighted_count = F.sum(1 / F.col("linked_categories")).alias("seen")
    observed = F.col("seen")
    prior = observed / F.sum(observed).over(Window.partitionBy())
    priors = (
        training_df.groupBy(_CATEGORY)
        .agg(weighted_count)
        .select(_CATEGORY, prior.alias("prior"))
    )

    term_total = F.sum(observed).over(Window.partitionBy(*_TERM))
    excess_share = (observed - term_total * F.col("prior")) / (term_total + SMOOTHING)
    return (
        join(
            _extract_terms(training_df).groupBy(*_TERM, _CATEGORY).agg(weighted_count),
            priors,
            _CATEGORY,
        )
        .withColumn("surplus", excess_share)
        .filter(F.col("surplus") > 0)
        .select(*_TERM, _CATEGORY, F.pow("surplus", SHARPNESS).alias("vote"))
    )


def _extract_terms(products: DataFrame) -> DataFrame:
    text_columns = ["name", "description"]
    fields = products.unpivot(
        products.drop(*text_columns).columns, text_columns, "field", "words"
    )
    return fields.withColumn("word", F.explode("words")).drop("words")
