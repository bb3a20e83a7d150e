"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    label_by_rules,
    redact_personal_data,
    fit_weakly_supervised_tagger,
)
from daybook.llm.personal_rules import rule_matches
from daybook.llm.skip_chain import SkipChainCRF, build_token_graph
from daybook.llm.spans import Span, masked
from daybook.llm.tokens import tokenize
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "007",
    "1.2.",
    "🌱",
    "٣",
]
FRAGMENTS += ["4111 1111-1111", "1111", "+49 30", "_", "@x.y"]


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text: str) -> bool:
    doubled = [
        digit * (1 + n % 2) for n, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(doubled) <= 19
        and sum(value - 9 * (value > 9) for value in doubled) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def letter(seed: int) -> tuple[str, str]:
    """Return a synthetic text and the name of the person it mentions.

    Only a single "Dr." title distinguishes the person's name from a place name.
    """
    rng = random.Random(seed)
    person, place = ("".join(rng.choices("abcdefghik", k=7)).title() for _ in range(2))
    mentions = rng.sample([f"Dr. {person}", person, person, place, place, place], 6)
    return (
        " ".join(f"{generate_text(12, rng.random())} {mention}" for mention in mentions)
        + " end",
        person,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [letter(seed)[0] for seed in range(150)]
    texts += [
        f"{generate_text(20, n)} +1 (555) 555-{1000 + 37 * n} {generate_text(9, -n)}"
        for n in range(100)
    ]
    texts += [
        f"{generate_text(20, n)} in {1900 + n} {generate_text(20, -n)}"
        for n in range(60)
    ] + [None, ""]
    return fit_tagger(
        label_by_rules(with_conflicting_columns(documents(spark, enumerate(texts))))
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rules_match_reference_regexes(text):
    assert [
        span[:3] for span, is_valid in rule_matches(text) if is_valid
    ] == find_reference_spans(text)


def test_query_reports_reference_spans_and_ignores_clean_text(spark, sample):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_personal_data(spark, sample).collect()
    }
    for document in read_table_rows(sample, "documents"):
        spans, row = (
            find_reference_spans(document["text"]),
            rows_by_id[document["doc_id"]],
        )
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            spans
        )


@pytest.mark.parametrize(
    ("text", "error"), [("a b c d e f", 0.005), ("Aa b c d AA f", 0.03)]
)
def test_beliefs_approximate_exact_marginals_on_chain_and_loopy_graphs(text, error):
    rng = np.random.default_rng(4)
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(0, 0.7, (3, 3))
    crf = SkipChainCRF(None, transitions, skip=1.5 * np.eye(3))
    exact = np.zeros_like(scores)
    for labels in map(np.array, itertools.product(range(3), repeat=6)):
        skip_score = crf.skip[labels[0], labels[4]] if "AA" in text else 0
        total = (
            scores[range(6), labels].sum()
            + transitions[labels[:-1], labels[1:]].sum()
            + skip_score
        )
        exact[range(6), labels] += np.exp(total)
    beliefs = crf.marginals(
        build_token_graph(tokenize([text], marks_apart=True)), scores
    )
    assert beliefs == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=error)


def test_inactive_tokens_contribute_outside_label_messages():
    transitions = np.array([[0.0, 2.0], [-1.0, 0.0]])
    outside_scores = [20.0, 0.0]
    crf = SkipChainCRF(None, transitions, np.eye(2))
    graph = build_token_graph(tokenize(["a b"], marks_apart=True))
    messages = crf.messages(graph, np.array([outside_scores, outside_scores]))
    assert messages.sum(axis=0) == pytest.approx(np.array([[0, -1], [0, 2]]))


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    def exact_match_rate(scan) -> float:
        texts, people = zip(*map(letter, range(1000, 1100)))
        results = map(masked, texts, scan(texts))
        return np.mean(
            [r == t.replace(p, "[NAME]") for r, t, p in zip(results, texts, people)]
        )

    chain_only = SkipChainCRF(
        tagger.field.weights, tagger.field.chain, 0 * tagger.field.skip
    )
    assert exact_match_rate(tagger.scan) >= 0.9
    assert (
        exact_match_rate(type(tagger)(tagger.kinds, chain_only, tagger.confidence).scan)
        <= 0.1
    )


def test_labels_do_not_leak_across_documents(tagger):
    text, person = letter(2000)
    other = f"{generate_text(9, 1)} {person} {generate_text(9, 2)}"
    assert tagger.scan([text, other, text]) == [
        *tagger.scan([text]),
        [],
        *tagger.scan([text]),
    ]


def test_crf_detects_phone_number_missed_by_rules(tagger):
    text = f"{generate_text(9, 1)} +1 (555) 555-0199 {generate_text(50, 2)} (555) 555-0199 {generate_text(9, 3)} in 1984"
    (spans,) = tagger.scan([text])
    assert [
        (span.kind, text[span.start : span.end], span.by_rule) for span in spans
    ] == [
        ("phone", "+1 (555) 555-0199", True),
        ("phone", "(555) 555-0199", False),
    ]


def test_weakly_supervised_tagger_avoids_false_positives(spark, sample):
    tagger = fit_weakly_supervised_tagger(
        queries.read_table(spark, sample, "documents")
    )
    texts = [
        "version 1.2.3 of 2024-01-05",
        "it cost 1,234.56 at 12:30",
        "see www.example.com/en",
    ]
    assert tagger.scan(texts) == [[], [], []]


def test_masking_merges_overlapping_spans():
    spans = [
        Span("ip", 4, 6),
        Span("phone", 2, 5),
        Span("card", 2, 3),
        Span("email", 7, 8),
    ]
    assert masked("0123456789", spans) == "01[PHONE]6[EMAIL]89"


def test_handles_edge_case_rows(spark, tagger):
    long_text = " ".join(fragment * 200_000 for fragment in ("a", "1", "@", "Ab "))
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "clean"),
        (4, "clean"),
        (5, "4111111111111112"),
    ]
    rows += [(None, f"{long_text} 🌱 a@b.org"), (6, "10.0.0.1, 4111 1111 1111 1111")]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [*rows[:-2], (None, f"{long_text} 🌱 [EMAIL]"), (6, "[IP], [CARD]")]
    for model in (tagger, fit_tagger(label_by_rules(docs.limit(0)))):
        assert bag(redact_personal_data(docs, model), "doc_id", "text") == bag(expected)
    assert find_personal_data(docs.filter("doc_id = 1"), tagger).first().spans == []
    assert find_personal_data(docs.limit(0), tagger).isEmpty()
