"""Shopping interests: clusters of keywords searched for by the same users.

Word vectors come from a regularized spectral embedding of the bipartite user-word graph. Its leading
singular vectors are found by subspace iteration, propagating random vectors from words to users and
back until convergence. This takes two joins per iteration and avoids generating per-user word pairs.
A keyword's embedding is the normalized sum of its word vectors, so rare phrasings stay close to
common ones.
"""

import json
import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.text import normal_keyword, words_of
from daybook.models.learning import ModelResult, cluster
from daybook.operators.frames import with_columns_computed_once
from daybook.operators.joins import join
from daybook.operators.ordered import top_per_group
from daybook.storage import Stage, materialize

logger = logging.getLogger(__name__)

# Iteration stops when no singular value changes by more than this fraction of the largest.
TOLERANCE = 0.01
MAX_ITERATIONS = 50
# Number of keywords in a topic label.
LABEL_KEYWORDS = 5

# Extra random vectors beyond the requested dimensions speed up convergence.
_OVERSAMPLING_VECTORS = 16


def find_interests(searches: DataFrame, num_topics: int = 12) -> ModelResult:
    """Return each keyword with its `topic`, `topic_label`, and search and searcher counts.

    The quality metrics list each topic's label and its keyword, search and searcher counts, and
    whether the embedding `converged`.
    """
    search_counts = materialize(
        searches.groupBy("user_id", normal_keyword("argument").alias("keyword")).count()
    )
    words = words_of("keyword")
    exploded_words = F.explode(
        F.when(F.array_size(words) > 0, words).otherwise(F.array("keyword"))
    )
    keywords = search_counts.groupBy("keyword").agg(
        *alias_columns(searches=F.sum("count"), searchers=F.count("*"))
    )

    with Stage.temporary(searches.sparkSession) as stage:
        edges = stage.keep(
            search_counts.select("user_id", exploded_words.alias("word")).distinct()
        )
        word_vectors, converged = _embed_words(edges, num_topics, stage)
        vector_sum = F.array(*map(F.sum, word_vectors.drop("word").columns))
        keyword_vectors = stage.keep(
            join(keywords.withColumn("word", exploded_words), word_vectors, "word")
            .groupBy(*keywords.columns)
            .agg(_l2_normalize(vector_sum).alias("point"))
        )
        assignments = cluster(
            keyword_vectors.withColumn("weight", F.col("searchers")), num_topics
        )
        keyword_topics = materialize(
            join(keyword_vectors, assignments.toDF("point", "topic"), "point").drop(
                "point"
            )
        )

    labeled_keywords = join(keyword_topics, _topic_labels(keyword_topics), "topic")
    summary = (
        join(search_counts, labeled_keywords, "keyword")
        .groupBy("topic", "topic_label")
        .agg(
            F.count_distinct("keyword").alias("keywords"),
            F.sum("count").alias("searches"),
            F.count_distinct("user_id").alias("searchers"),
        )
    )
    quality = summary.withColumn("converged", F.lit(converged))
    return ModelResult(
        labeled_keywords.select("topic", "topic_label", *keywords.columns), quality
    )


def _embed_words(
    edges: DataFrame, dimensions: int, stage: Stage
) -> tuple[DataFrame, bool]:
    """Return each `word` with one column per embedding dimension, and a convergence flag."""
    weighted_edges = edges.withColumn("weight", F.lit(1.0))
    for node_column in ("user_id", "word"):
        # Regularize by the mean degree so words unique to one user do not dominate a dimension.
        degrees = edges.groupBy(node_column).count()
        degree_norm = F.sqrt(F.col("count") + degrees.agg(F.avg("count")).scalar())
        weighted_edges = join(weighted_edges, degrees, node_column).withColumn(
            "weight", F.col("weight") / degree_norm
        )
        weighted_edges = weighted_edges.drop("count")
    weighted_edges = stage.keep(weighted_edges)

    dim_columns = [f"x{index}" for index in range(dimensions + _OVERSAMPLING_VECTORS)]
    random_init = [
        f"xxhash64('{column}', word) / pow(2, 63) AS {column}" for column in dim_columns
    ]
    vectors = edges.select("word").distinct().selectExpr("word", *random_init)
    sums = [F.expr(f"sum(weight * {column}) AS {column}") for column in dim_columns]
    top_values = np.zeros(dimensions)
    for _ in range(MAX_ITERATIONS):
        user_vectors = (
            join(weighted_edges, vectors, "word").groupBy("user_id").agg(*sums)
        )
        propagated = stage.keep(
            join(weighted_edges, user_vectors, "user_id").groupBy("word").agg(*sums)
        )
        vectors, singular_values = _orthonormalize(propagated, dim_columns)
        previous_values = top_values
        top_values = singular_values[:dimensions]
        if converged := bool(
            np.abs(top_values - previous_values).max() <= TOLERANCE * top_values[0]
        ):
            break
    else:
        logger.warning(
            "the word coordinates did not converge in %d passes", MAX_ITERATIONS
        )
    return vectors.select("word", *dim_columns[:dimensions]), converged


def _orthonormalize(
    vectors: DataFrame, dim_columns: list[str]
) -> tuple[DataFrame, np.ndarray]:
    """Return an orthonormal basis for the vectors and their singular values, largest first.

    Only the Gram matrix is collected to the driver.
    """
    gram = np.zeros((len(dim_columns), len(dim_columns)))
    by_position = vectors.select("*", F.posexplode(F.array(*dim_columns))).groupBy(
        "pos"
    )
    for position, *sums in by_position.agg(
        *[F.expr(f"sum(col * {x})") for x in dim_columns]
    ).collect():
        gram[position] = sums
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram)
    is_nonzero = eigenvalues > eigenvalues[0] * 1e-12
    projection = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )
    weights = F.from_json(
        F.lit(json.dumps(projection.T.tolist())), "array<array<double>>"
    )
    dot = " + ".join(
        f"weight[{position}] * {column}" for position, column in enumerate(dim_columns)
    )
    projected = vectors.withColumn("weights", weights)
    projected = with_columns_computed_once(
        projected, point=F.expr(f"transform(weights, weight -> {dot})")
    )
    coordinates = [
        f"point[{position}] AS {column}" for position, column in enumerate(dim_columns)
    ]
    return projected.selectExpr("word", *coordinates), np.sqrt(eigenvalues)


def _l2_normalize(vector: Column) -> Column:
    def divide_by_norm(squared_norm: Column) -> Column:
        return F.transform(
            vector, lambda x: F.zeroifnull(F.try_divide(x, F.sqrt(squared_norm)))
        )

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def _topic_labels(keyword_topics: DataFrame) -> DataFrame:
    top_keywords = top_per_group(
        keyword_topics, ["topic"], [F.desc("searchers"), "keyword"], LABEL_KEYWORDS
    )
    sorted_keywords = F.sort_array(F.collect_list(F.struct("place", "keyword")))[
        "keyword"
    ]
    return top_keywords.groupBy("topic").agg(
        F.array_join(sorted_keywords, ", ").alias("topic_label")
    )
