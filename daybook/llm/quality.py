"""Document quality scoring with a small calibrated neural network over pooled word vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.llm.arrays import RaggedArray, matrix_to_list_array
from daybook.llm.batches import map_texts
from daybook.llm.ids import deduplicate_by_id
from daybook.llm.network import Network, fit_network
from daybook.llm.word_vectors import WordVectors, fit_word_vectors


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    vectors: WordVectors | None = None,
    max_examples: int = 20_000,
    hidden: int = 32,
    steps: int = 2000,
) -> QualityModel:
    """Fit word vectors on all `docs` unless provided, then train the network on the labelled ones.

    Training uses at most `max_examples` labelled ids, sampled by id hash. Labels other than 0 or 1
    and labels with a null id are ignored. Conflicting labels resolve to 0, and documents are
    deduplicated by id. With no labels, the model scores every text 0.5.
    """
    vectors = vectors or fit_word_vectors(docs, text=text)
    sampled_labels = (
        labels.select(*alias_columns(id=id_column, label=F.col(label).cast("int")))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .withColumn("lot", F.xxhash64("id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    pooled = map_texts(
        lambda texts: matrix_to_list_array(vectors.pooled(texts)),
        "text",
        "array<float>",
    )
    examples = (
        docs.select(*alias_columns(id=id_column, text=text))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "lot", "label", pooled.alias("features"))
    )
    examples = deduplicate_by_id(examples, "id", "features").toArrow().sort_by("lot")
    features = RaggedArray.from_arrow(examples["features"]).values.reshape(
        -1, vectors.pooled_size
    )
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), hidden, steps)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add `score`, the calibrated probability that the full text has label 1.

    Null and empty texts score the same as a text with no words. Rows are scored independently,
    without a shuffle.
    """

    def score_batch(texts):
        return model.network.probabilities(model.vectors.pooled(texts))

    return docs.withColumn("score", map_texts(score_batch, text, "double"))
