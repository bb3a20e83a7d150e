"""Preprocess raw documents into token sequences in training order.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Its result is checkpointed to Parquet, so losing an executor recomputes at most one stage's tasks.
All stages but the last preserve their input columns, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.jaccard import drop_near_duplicates
from daybook.llm.language import is_known_language, fit_language_profiles
from daybook.llm.mixing import mix_sources
from daybook.llm.personal_data import redact_personal_data, fit_weakly_supervised_tagger
from daybook.llm.piece_model import read_piece_model
from daybook.llm.pieces import encode_pieces
from daybook.llm.queries import read_table, standard_curriculum
from daybook.llm.stored_order import with_stored_order
from daybook.session import start_session
from daybook.storage import Stage, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language profile.

    Profiles are fitted on documents with a `lang` label. Unlabeled documents are also evaluated.
    """
    return docs.filter(is_known_language("text", fit_language_profiles(docs)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Identical rows are deduplicated and rows with a null id are dropped. Texts without words are
    never matched as duplicates.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped."""
    redacted = redact_personal_data(docs, fit_weakly_supervised_tagger(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice, in training order. Texts without words are excluded."""
    return mix_sources(docs, standard_curriculum(docs), position=None)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, both of which are null for null text.

    `sequence` is the row's position in the training order, as written by the mix stage.
    """
    encoded = encode_pieces(with_stored_order(docs, "sequence"), read_piece_model())
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("mix", mix_by_curriculum),
    ("pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output stays on disk."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_transforms, final_transform = (transform for _, transform in STAGES)
    with Stage.temporary(spark) as stage:
        for transform in intermediate_transforms:
            docs = stage.keep(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(start_session("corpus-pipeline"), tables).write.parquet(output)
