"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.llm import personal_rules, secret_scan
from daybook.llm.embeddings import near_duplicate_vectors
from daybook.llm.jaccard import jaccard_join
from daybook.llm.language import identify_language, fit_language_profiles
from daybook.llm.mixing import Curriculum, plan_mix
from daybook.llm.personal_data import find_personal_data, fit_weakly_supervised_tagger
from daybook.llm.piece_model import read_piece_model
from daybook.llm.pieces import round_trip_pieces
from daybook.llm.quality import fit_quality, score_quality
from daybook.llm.search import quantize_vectors, top_k
from daybook.llm.stored_order import exclusive_prefix_sum
from daybook.llm.urls import Rule, apply_url_rules, rule_table

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Weights at the start, middle and end of training. The schedules average 3, 1 and 2 over the run.
SCHEDULES = ((4.0, 3.0, 2.0), (0.25, 0.75, 2.25), (1.75, 2.25, 1.75))
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def standard_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum of 1.5 times the corpus size, capped at two epochs per source.

    `SCHEDULES` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    sources = docs.select(
        "source", *alias_columns(unnamed=F.isnull("source"), turn=F.lit(1))
    ).distinct()
    sources = exclusive_prefix_sum(sources, "turn", ["unnamed", "source"])
    schedules = F.array(*[F.lit(list(weights)) for weights in SCHEDULES])
    weights = schedules[F.col("turn") % len(SCHEDULES)].alias("weights")
    return Curriculum(sources.select("source", weights), 1.5, 2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by quantized inner product for every 50th id."""
    vectors = quantize_vectors(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", 256
    )
    neighbours_df = top_k(
        vectors, vectors.filter(F.col("id") % 50 == 0), 5, exclude_own=True
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate links and cluster (word 5-gram Jaccard of 0.8)."""
    return jaccard_join(read_table(spark, folder, "documents"), words=5, threshold=0.8)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, directly or through an alias."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), rule_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of them when fitting the profiles."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions_df = identify_language(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a quarter held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", *alias_columns(held_out=held_out, score="score", predicted=predicted)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-document mix plan for the standard curriculum, sorted by first position."""
    docs = read_table(spark, folder, "documents")
    plan_df = plan_mix(docs, standard_curriculum(docs)).select(
        *("doc_id", "size", "source_size", "target", "taken", "source"),
        *alias_columns(
            first_position=F.array_min("positions"),
            last_position=F.array_max("positions"),
        ),
    )
    return plan_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label (cosine of 0.98)."""
    vectors = read_table(spark, folder, "embeddings")
    return near_duplicate_vectors(vectors, within="label", threshold=0.98)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets in each document, using formats learned from rule matches."""
    docs = read_table(spark, folder, "documents")
    formats = secret_scan.fit_secret_formats(secret_scan.label_tokens(docs))
    spans_df = secret_scan.find_secrets(docs, formats)
    return _span_report(spans_df, list(secret_scan.RULES), order=("start", "kind"))


def document_pieces(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    round_trip_df = round_trip_pieces(
        read_table(spark, folder, "documents"), read_piece_model(model_path)
    )
    return round_trip_df.select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, using a CRF fitted on rule matches."""
    docs = read_table(spark, folder, "documents")
    spans_df = find_personal_data(docs, fit_weakly_supervised_tagger(docs))
    return _span_report(spans_df, personal_rules.KINDS, order=("kind", "start"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _span_report(
    spans_df: DataFrame, kinds: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a SHA-256 digest of rule-based spans, plus a list of all spans.

    Spans are formatted as `kind:start:end`. Kinds sort in `kinds` order, with unlisted kinds last.
    """

    def to_sortable_struct(span: Column) -> Column:
        kind_rank = F.nullif(
            F.array_position(F.lit(list(kinds)), span["kind"]), F.lit(0)
        )
        sort_keys = {
            "kind": F.coalesce(kind_rank, F.lit(len(kinds) + 1)),
            "start": span["start"],
        }
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *[sort_keys[name].alias(name) for name in order], formatted.alias("written")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["written"], ","
        )

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return spans_df.select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in kinds],
        *alias_columns(
            base_sha256=F.sha2(format_spans(rule_spans), 256),
            spans=format_spans(F.col("spans")),
        ),
    )
