"""Shared utilities for MLlib model training, evaluation and reporting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.operators.ordered import with_running_aggregates
from daybook.session import run_concurrently
from daybook.storage import Stage, materialize
from daybook.warehouse.table import publish

logger = logging.getLogger(__name__)

_CATEGORY_HASH_BUCKETS = 256
_REGULARIZATION = 0.01
# Random initialization tends to be worse, but unlike k-means|| it always starts with k centroids.
_KMEANS_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random")
_KMEANS_MAX_ITERATIONS = 1000
# Number of chunks the probability range is split into when computing cumulative counts.
_PROBABILITY_CHUNKS = 100_000


@dataclass(frozen=True)
class ModelResult:
    """A model's `predictions` and a small DataFrame of `quality` metrics."""

    predictions: DataFrame
    quality: DataFrame

    def report(self, path: str) -> DataFrame:
        """Write the quality metrics to a table at `path`, log them, and return the predictions."""
        for row in publish(self.quality, path).collect():
            logger.info("%s: %s", path, row.asDict())
        return self.predictions


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on a boolean `label` and add its `probability` to `scoring_df`.

    The numeric features in `numbers` must not be null. If the training data has fewer than two
    classes, every row gets the Laplace-smoothed positive rate.
    """
    training_df = training_df.withColumn("label", F.col(label).cast("double"))
    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if(label)
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    encoder = PipelineModel(
        [
            FeatureHasher(
                numFeatures=_CATEGORY_HASH_BUCKETS,
                inputCols=[*categories],
                outputCol="hashed",
            ),
            VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
        ]
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(
        encoder.transform(training_df)
    )

    # The fitted model references the session, which cannot be serialized for tasks once it has
    # observed a query. Apply the coefficients as a column expression instead of calling `transform`.
    features = F.col("features")
    terms = [
        features[index] * float(w)
        for index, w in enumerate(model.coefficients.toArray())
        if w
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    encoded = encoder.transform(scoring_df).withColumn(
        "features", vector_to_array("features")
    )
    return encoded.select(*scoring_df.columns, probability.alias("probability"))


def evaluate_probabilities(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the sample count, actual positive rate, mean probability and ROC AUC."""
    thresholds = predictions.groupBy("probability").agg(
        *alias_columns(
            yes=F.count_if(label),
            no=F.count_if(~F.col(label)),
            expected=F.sum("probability"),
        )
    )
    positives, negatives = F.col("yes"), F.col("no")
    chunk = F.floor(F.col("probability") * _PROBABILITY_CHUNKS)
    thresholds = with_running_aggregates(
        thresholds.withColumn("up_to", negatives),
        {"up_to": F.sum},
        [],
        ["probability"],
        chunk,
    )
    return thresholds.withColumn("outranked", F.col("up_to") - negatives / 2).agg(
        total(positives + negatives).alias("cases"),
        F.try_divide(F.sum(positives), F.sum(positives + negatives)).alias(
            "true_share"
        ),
        F.try_divide(F.sum("expected"), F.sum(positives + negatives)).alias(
            "mean_probability"
        ),
        F.try_divide(
            F.sum(positives * F.col("outranked")),
            F.sum(positives) * F.sum(negatives * 1.0),
        ).alias("auc"),
    )


def cluster(points: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each distinct `point` (an array) to a `cluster` using k-means weighted by `weight`.

    k-means can reach a poor local optimum or leave a cluster empty, so the best of several runs is
    used. With at most `num_clusters` distinct points, each gets its own cluster. Training runs until
    the centroids converge, and a warning is logged if the best run reaches the iteration limit.
    """
    spark = points.sparkSession
    with Stage.temporary(spark) as stage:
        distinct_points, metrics = stage.keep_and_measure(
            points.groupBy("point").agg(F.sum("weight").alias("weight")),
            points=F.count("*"),
        )
        if metrics["points"] <= num_clusters:
            cluster_id = F.row_number().over(Window.orderBy("point")) - 1
            return materialize(
                distinct_points.select("point", cluster_id.alias("cluster"))
            )
        vectors = distinct_points.withColumn("features", array_to_vector("point"))

        def fit(seed: int) -> KMeansModel:
            kmeans = KMeans(k=num_clusters, weightCol="weight", predictionCol="cluster")
            kmeans.setParams(seed=seed, initMode=_KMEANS_INIT_MODES[seed], tol=0.005)
            return kmeans.setMaxIter(_KMEANS_MAX_ITERATIONS).fit(vectors)

        def selection_key(model: KMeansModel) -> tuple[int, float]:
            return model.summary.clusterSizes.count(0), model.summary.trainingCost

        best_model = min(
            run_concurrently(spark, fit, range(len(_KMEANS_INIT_MODES))),
            key=selection_key,
        )
        if best_model.summary.numIter >= _KMEANS_MAX_ITERATIONS:
            logger.warning(
                "k-means did not converge in %d steps", _KMEANS_MAX_ITERATIONS
            )
        return materialize(best_model.transform(vectors).select("point", "cluster"))
