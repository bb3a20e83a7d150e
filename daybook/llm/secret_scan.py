"""Detect credentials in text using regex rules and formats learned from known credentials.

Rules detect a secret by its context, as in `token = "..."`. One automaton per format is inferred
from labelled credentials, which may be the rule matches themselves. The automata then score every
long token in every text, which detects secrets of the same formats even without such context.
"""

import bisect
import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.llm.automata import Automaton, infer_automaton
from daybook.llm.batches import Texts, map_texts, sanitize_utf8
from daybook.llm.sampling import top_n_per_group
from daybook.llm.spans import SPANS_SCHEMA, Span, redact_spans

# Maps each kind to a pattern whose last group captures the secret, and that group's minimum length.
RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f][0-9a-f]{23,})"), 24),
}

_CANDIDATE = re.compile(r"(?<![\w+/-])[\w+/-][\w+/.-]{14,}[\w+/-]=*", re.ASCII)
# How far a match may score below its format's least likely example, in nats per character.
_LIKELIHOOD_TOLERANCE = 0.5


def _rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_len) in RULES.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(text)
            if len(match[1]) >= min_len
        )


def rule_spans(text: str) -> list[Span]:
    """Return each rule's full-match spans, left to right and non-overlapping within a kind."""
    return [Span(kind, *match.span()) for kind, match in _rule_matches(text)]


def _candidates(text: str, known_spans: Sequence[Span]) -> Iterator[re.Match]:
    """Yield tokens of at least 16 characters that are not contained in a known span."""
    bounds = sorted((span.start, span.end) for span in known_spans)
    starts = [start for start, _ in bounds]
    max_ends = list(itertools.accumulate((end for _, end in bounds), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        if max_ends[bisect.bisect(starts, match.start())] < match.end():
            yield match


@dataclass(frozen=True)
class SecretFormat:
    """A format's automaton, accepted lengths and minimum log-likelihood per character."""

    automaton: Automaton
    lengths: range
    floor: float


@dataclass(frozen=True)
class SecretFormats:
    """Secret formats by name, and a background model of non-secret long tokens (`ordinary`)."""

    formats: Mapping[str, SecretFormat]
    ordinary: Automaton
    margin: float

    def scan(self, texts: Texts) -> list[list[Span]]:
        spans_per_text = [rule_spans(text or "") for text in texts]
        candidates = [
            (spans, match)
            for text, spans in zip(texts, spans_per_text)
            for match in _candidates(text or "", spans)
        ]
        for i, name, log_odds in self._recognised(
            [match[0] for _, match in candidates]
        ):
            spans, match = candidates[i]
            spans.append(
                Span(f"like_{name}", *match.span(), by_rule=False, score=log_odds)
            )
        return spans_per_text

    def _recognised(self, tokens: Sequence[str]) -> list[tuple[int, str, float]]:
        """Return (token index, best format, log odds) for each token that matches a format."""
        lengths = np.array([len(token) for token in tokens], int)
        best = {}
        for name, fmt in self.formats.items():
            idx = np.flatnonzero(
                (lengths >= fmt.lengths.start) & (lengths < fmt.lengths.stop)
            )
            candidates = [tokens[i] for i in idx]
            log_likelihoods = fmt.automaton.log_likelihoods(candidates)
            log_odds = log_likelihoods - self.ordinary.log_likelihoods(candidates)
            accepted = (log_odds >= self.margin) & (
                log_likelihoods >= fmt.floor * lengths[idx]
            )
            for i, score in zip(idx[accepted].tolist(), log_odds[accepted].tolist()):
                best[i] = max(best.get(i, ()), (score, name))
        return [(i, name, log_odds) for i, (log_odds, name) in sorted(best.items())]


def label_tokens(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Extract training examples for `fit_secret_formats` from an unlabelled corpus.

    Each secret matched by a rule becomes a `value` whose `format` is the rule's kind. Every other
    long token becomes a negative example with a null format.
    """

    def extract_examples(doc: str) -> list[tuple[str | None, str]]:
        matches = list(_rule_matches(doc))
        negatives = _candidates(
            doc, [Span(kind, *match.span()) for kind, match in matches]
        )
        return [(kind, match[1]) for kind, match in matches] + [
            (None, m[0]) for m in negatives
        ]

    examples = map_texts(
        lambda texts: [extract_examples(doc or "") for doc in texts],
        text,
        "array<struct<format: string, value: string>>",
    )
    return docs.select(F.inline(examples))


def fit_secret_formats(
    examples: DataFrame,
    *,
    max_examples: int = 1000,
    max_length: int = 256,
    max_formats: int = 100,
    margin: float = 20.0,
) -> SecretFormats:
    """Infer an automaton for each `format` from its `value`s; a null format marks non-secrets.

    Each is fitted on at most `max_examples` distinct values of up to `max_length` characters,
    sampled by hash. More than `max_formats` formats raise ValueError. A token matches a format if
    its length is within the range of the examples, it is about as likely as they are, and it is
    e^`margin` times more likely under that format than under the background model. Null and empty
    values are ignored. Without examples, no format matches and only the rules apply.

    An automaton fitted on very few examples can leak them, so protect it like the credentials.
    """
    valid_df = examples.select(
        *alias_columns(format="format", value=sanitize_utf8("value"))
    )
    valid_df = valid_df.filter(F.length("value").between(1, max_length)).distinct()
    sample_df = top_n_per_group(
        valid_df, "format", [F.xxhash64("value"), "value"], max_examples
    )
    values = dict(
        sample_df.groupBy("format").agg(F.collect_list("value")).take(max_formats + 2)
    )
    background = infer_automaton(values.pop(None, []))
    if len(values) > max_formats:
        raise ValueError(f"the examples name more than {max_formats} formats")

    formats = {}
    for name, strings in sorted(values.items()):
        automaton = infer_automaton(strings)
        lengths = [len(value) for value in strings]
        floor = (
            automaton.log_likelihoods(strings) / lengths
        ).min() - _LIKELIHOOD_TOLERANCE
        formats[name] = SecretFormat(
            automaton, range(min(lengths), max(lengths) + 1), floor
        )
    return SecretFormats(formats, background, margin)


def find_secrets(
    docs: DataFrame, formats: SecretFormats, *, text: str = "text"
) -> DataFrame:
    """Add a `spans` column with the rule matches in the full text, followed by the format matches.

    Format matches have the kind `like_<format>` and their log odds as score. Ties go to the format
    that sorts last. A null or empty text has no spans. Each row is scanned independently, in linear
    time and without a shuffle.
    """
    return docs.withColumn("spans", map_texts(formats.scan, text, SPANS_SCHEMA))


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, *, text: str = "text"
) -> DataFrame:
    """Replace each `find_secrets` match with its kind. Other texts and nulls are unchanged."""
    return docs.withColumn(text, redact_spans(formats.scan, text))
