import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.network import fit_network, fit_temperature
from daybook.llm.quality import fit_quality, score_quality
from daybook.llm.word_vectors import fit_word_vectors
from daybook.operators.frames import local_frame
from tests.brute_force import area_under_roc
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    predictions = queries.document_quality(spark, sample).collect()
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    is_positive = [labels[row.doc_id] == 1 for row in held_out]
    assert area_under_roc(is_positive, [row.score for row in held_out]) >= 0.95
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.95
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = [
        "the old cat sat down",
        "the old dog sat down",
        "prices rose sharply in May",
        None,
    ]
    docs = documents(spark, enumerate(texts * 3))
    vectors = fit_word_vectors(docs.repartition(5))
    cat, dog, sharply, unseen = vectors.pooled(["cat", "dog", "sharply", "unseen"])[
        :, :48
    ]
    assert (
        cat @ dog == pytest.approx(1) and abs(cat @ sharply) < 0.5 and not unseen.any()
    )
    assert np.array_equal(vectors.table, fit_word_vectors(docs.coalesce(1)).table)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:2000], labels[:2000], hidden=16, steps=2000)
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
    assert fit_temperature(logits, np.ones(len(logits))) == 1


def test_handles_edge_case_rows(spark):
    low_quality = [(n, generate_text(60, n).replace(" ", "!! ")) for n in range(30)]
    high_quality = [(n, generate_text(60, n)) for n in range(30, 60)]
    noisy_tail_text = (
        generate_text(200, 1) + " " + generate_text(100_000, 2).replace(" ", "!! ")
    )
    edge_cases = [
        (100, None),
        (101, ""),
        (102, noisy_tail_text),
        (None, generate_text(60, 99)),
        high_quality[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, low_quality + high_quality + edge_cases)
    )
    label_rows = [(n, int(n >= 30)) for n in range(60)]
    label_rows += [(0, 1), (1, None), (None, 1), (2, 7), (999, 1)]
    labels_df = with_conflicting_columns(local_frame(spark, label_rows, LABEL_SCHEMA))

    model = fit_quality(docs, labels_df)
    rows = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 65 and scores[100] == scores[101]
    assert max(scores[0], scores[102]) < 0.3 and scores[None] > 0.7
    assert score_quality(docs.limit(0), model).isEmpty()
    assert bag(score_quality(docs, fit_quality(docs.limit(0), labels_df)), "score") == {
        (0.5,): 65
    }
