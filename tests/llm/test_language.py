import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.language import (
    identify_language,
    is_known_language,
    fit_language_profiles,
    decode_ngram,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, bag, get_executed_plan

TRAINING_DOCS = [
    (n, generate_text(300, n, lang), lang) for n, lang in enumerate([*SYLLABLES] * 3)
]


def build_ngram_profile(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(90, "nothing to learn", None), (91, None, "xx"), (92, "123", "yy")]
    return fit_language_profiles(
        with_conflicting_columns(documents(spark, TRAINING_DOCS + invalid_rows)),
        size=120,
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    predictions = queries.document_languages(spark, sample).collect()
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(correct) / len(predictions) < 0.42
    )
    assert sum(correct) >= 0.99 * len(correct) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_profiles_and_distances_match_reference_implementation(spark, profiles):
    expected_profiles = {
        lang: build_ngram_profile(
            " ".join(text for _, text, label in TRAINING_DOCS if label == lang), 120
        )
        for lang in profiles.languages
    }
    for lang, ranks in zip(profiles.languages, profiles.ranks.T):
        fitted = sorted(
            (rank, decode_ngram(int(ngram)))
            for ngram, rank in zip(profiles.grams, ranks)
        )
        assert [ngram for rank, ngram in fitted if rank >= 0] == expected_profiles[lang]

    def predict_language(text: str) -> tuple[str, float]:
        doc_profile = build_ngram_profile(text, 50)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(g) - n) if g in ngrams else 120
                    for n, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in expected_profiles.items()
        )
        return lang, 1 - distance / (120 * len(doc_profile))

    texts = [
        generate_text(size, -size, lang).title() + ", 42!"
        for lang in SYLLABLES
        for size in (1, 9, 200)
    ]
    actual = identify_language(
        documents(spark, enumerate(texts)), profiles, document_size=50
    )
    expected = [(doc_id, *predict_language(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(actual.select("doc_id", "lang_pred", "score").collect(), expected)


def test_handles_edge_case_rows(spark, profiles):
    mostly_german = generate_text(2000, 1, "en") + " " + generate_text(200_000, 2, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 🌱"),
        (None, mostly_german),
        (4, "Привет"),
        (4, "Привет"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = identify_language(docs, profiles)
    assert bag(actual.select("doc_id", "lang_pred", F.col("score") > 0)) == bag(
        [
            *[(key, "und", False) for key in (1, 2, 3)],
            (None, "de", True),
            *[(4, "de", False)] * 2,
        ]
    )
    assert bag(docs.filter(is_known_language("text", profiles)), "doc_id") == {
        (None,): 1
    }
    assert identify_language(docs.limit(0), profiles).isEmpty()
    untrained_predictions = identify_language(
        docs, fit_language_profiles(docs.limit(0))
    )
    assert bag(untrained_predictions, "lang_pred", "score") == {("und", 0.0): len(rows)}


def test_treats_invalid_utf8_bytes_as_non_letters(spark, profiles):
    # The text is deliberately malformed UTF-8.
    malformed_df = spark.sql("SELECT CAST(x'ff73636820756e67fe' AS STRING) AS text")
    assert bag(identify_language(malformed_df, profiles), "lang_pred") == {("de",): 1}


def test_prediction_uses_one_udf_call_and_no_shuffle(spark, sample, profiles):
    docs = queries.read_table(spark, sample, "documents")
    plan = get_executed_plan(
        identify_language(docs, profiles).select("lang_pred", "score")
    )
    assert plan.count("over_slices") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(documents(spark, TRAINING_DOCS), max_languages=2)
