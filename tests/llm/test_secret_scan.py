"""Tests for secret detection and redaction. All credentials are fake and randomly generated."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.automata import infer_automaton
from daybook.llm.secret_scan import (
    find_secrets,
    label_tokens,
    fit_secret_formats,
    redact_secrets,
    rule_spans,
)
from daybook.operators.frames import local_frame
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "API_Key",
    "paſſword",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "abc",
    "é",
    "🌱",
    "\n",
]
FRAGMENTS += ["AKIA", "Z9" * 4, "0f" * 6, "İ", "passwd'"]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def generate_random_tokens(
    prefix: str, alphabet: str, length: int, count: int, seed: int = 0
) -> list[str]:
    rng = random.Random(f"{prefix}{seed}")
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def generate_live_keys(count: int, seed: int = 0) -> list[str]:
    return generate_random_tokens(
        "zz_live_", string.ascii_letters + string.digits, 24, count, seed
    )


def generate_long_words(count: int, seed: int = 0) -> list[str]:
    return [
        generate_text(30, f"{seed}-{n}").replace(" ", "")[: 20 + n % 20]
        for n in range(count)
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    assert [span[:3] for span in rule_spans(text)] == find_reference_spans(text)


def test_query_reports_reference_spans(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.document_secrets(spark, sample).collect()
    }
    for document in read_table_rows(sample, "documents"):
        spans = sorted(find_reference_spans(document["text"]), key=lambda span: span[1])
        serialized, row = [":".join(map(str, span)) for span in spans], rows_by_id[
            document["doc_id"]
        ]
        assert row[1:4] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
    assert any(row.n_assign for row in rows_by_id.values())


def test_automaton_models_fixed_prefix_as_chain_and_random_suffix_as_loop():
    automaton = infer_automaton(generate_live_keys(300))
    assert len("zz_live_") < len(automaton.following) <= len("zz_live_") + 3
    assert np.exp(automaton.log_chances).sum(axis=1) == pytest.approx(1)
    (key,) = generate_live_keys(1, seed=1)
    valid_score, wrong_prefix_score = automaton.log_likelihoods(
        [key, key.replace("live", "evil")]
    )
    assert (
        valid_score == pytest.approx(-24 * np.log(62), rel=0.1)
        and valid_score > wrong_prefix_score + 20
    )


def test_detects_labeled_formats_without_keywords(spark):
    def generate_serials(count: int, seed: int = 0) -> list[str]:
        return generate_random_tokens(
            "QX-", string.ascii_uppercase + "234567", 29, count, seed
        )

    examples = [("live", key) for key in generate_live_keys(200)] + [
        ("serial", key) for key in generate_serials(200)
    ]
    examples += [(None, word) for word in generate_long_words(200)] + [
        ("live", None),
        ("other", ""),
    ]
    formats = fit_secret_formats(
        local_frame(spark, examples, "format string, value string")
    )
    kinds = dict.fromkeys(generate_live_keys(50, 1), "like_live")
    kinds |= dict.fromkeys(generate_serials(50, 1), "like_serial")
    kinds |= dict.fromkeys(
        [*generate_long_words(100, 1), "some_very_long_identifier_name_2", "1x" * 16]
    )

    docs = documents(spark, [(n, f"🌱 see {token}.") for n, token in enumerate(kinds)])
    actual = [row.spans for row in find_secrets(docs, formats).sort("doc_id").collect()]
    expected = [
        [(kind, 6, 6 + len(token))] if kind else [] for token, kind in kinds.items()
    ]
    assert [[span[:3] for span in spans] for spans in actual] == expected


def test_learns_formats_from_corpus_and_handles_edge_case_rows(spark):
    assignments = [
        f"{word} token = '{key}'"
        for word, key in zip(generate_long_words(80), generate_live_keys(80))
    ]
    (bare_key,), long_text = generate_live_keys(1, seed=2), "g" * 10**6
    edge_cases = [
        (100, None),
        (101, ""),
        (None, f"{long_text} {bare_key}"),
        (102, "clean"),
        (102, "clean"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(assignments), *edge_cases])
    )
    formats = fit_secret_formats(label_tokens(docs))

    redacted_rows = [
        (n, text.partition(" ")[0] + " [ASSIGN]'") for n, text in enumerate(assignments)
    ]
    edge_cases[2] = None, f"{long_text} [LIKE_ASSIGN]"
    assert bag(redact_secrets(docs, formats), "doc_id", "text") == bag(
        redacted_rows + edge_cases
    )
    empty_formats = fit_secret_formats(label_tokens(docs.limit(0)))
    assert find_secrets(docs, empty_formats).filter("size(spans) > 0").count() == len(
        assignments
    )
    assert find_secrets(docs.limit(0), formats).isEmpty()
