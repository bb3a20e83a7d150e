"""Tests for the pipeline on a small corpus of known cases. All personal data is synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from daybook.llm.mixing import mix_sources
from daybook.llm.piece_model import read_piece_model
from daybook.llm.pieces import decode_pieces
from daybook.llm.queries import standard_curriculum
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import bag

CLEAN_DOCS = [
    (n, generate_text(90, n, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["en", "de"] * 15)
]
DOC_WITH_EMAIL = (
    40,
    f"{generate_text(30, 40)} someone@example.org {generate_text(30, 41)}",
    None,
    "s0",
)
DUPLICATE_DOCS = [
    (50, *CLEAN_DOCS[0][1:]),
    (51, CLEAN_DOCS[3][1] + " again", "de", "s1"),
    CLEAN_DOCS[6],
]
REJECTED_DOCS = [(60, None), (61, ""), (62, "12 34"), (63, "Совсем другой язык", None)]


def test_pipeline_applies_all_stages(spark, tmp_path):
    documents(
        spark, [*CLEAN_DOCS, DOC_WITH_EMAIL, *DUPLICATE_DOCS, *REJECTED_DOCS]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = decode_pieces(result, read_piece_model()).sort("sequence").collect()

    doc_id, text, *metadata = DOC_WITH_EMAIL
    retained_docs = documents(
        spark,
        [
            *CLEAN_DOCS,
            (doc_id, text.replace("someone@example.org", "[EMAIL]"), *metadata),
        ],
    )
    expected = mix_sources(retained_docs, standard_curriculum(retained_docs)).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == [
        (row.doc_id, row.text) for row in expected
    ]
    assert [row.sequence for row in rows] == list(range(len(rows)))
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.decoded), len(row.token_ids))
        for row in rows
    )
    assert Counter(row.doc_id for row in rows)[doc_id] == 2
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("_staging*"))


def test_filters_leave_clean_documents_unchanged(spark):
    docs = documents(spark, CLEAN_DOCS)
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert bag(stage(spark, docs, "unused")) == bag(docs)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language", [3, 3, 4, None]),
        ("near_copies", [1, 2, 3, 4]),
        ("personal_data", [1, 2, 3, 3, 4, None]),
        ("mix", [3, 3, 4]),
        ("pieces", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1, None, None, None),
        (2, ""),
        *[(3, generate_text(20, 3), None, None)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (4, generate_text(60_000, 4)), (None, generate_text(9, 5))]
        )
    )
    result = stage(spark, docs, "unused")
    assert bag(result, "doc_id") == bag([doc_id] for doc_id in kept)
    assert name == "pieces" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), "unused").isEmpty()
