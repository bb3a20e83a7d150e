"""Personal data (PII) detection and redaction using rules and a skip-chain CRF.

Valid rule matches are always kept and are passed to the conditional random field (CRF) as evidence.
The CRF adds spans that resemble its training spans in form and context, and propagates labels to
other mentions in the same document, such as a name without its title or a phone number without its
country code.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.llm.arrays import is_run_start
from daybook.llm.batches import Texts, map_texts, sanitize_utf8
from daybook.llm.personal_rules import (
    meets_min_requirements,
    rule_matches,
    find_titled_names,
)
from daybook.llm.sampling import top_n_per_group
from daybook.llm.skip_chain import SkipChainCRF, fit_skip_chain, build_token_graph
from daybook.llm.spans import SPANS_SCHEMA, Span, redact_spans
from daybook.llm.tokens import MARK, Tokens, tokenize

# Log potential added to a kind's score for a valid rule match, and subtracted for an invalid one.
_RULE_EVIDENCE_WEIGHT = 30.0
_BATCH_DOCUMENTS = 16
# Matches the most likely false positives: dates, versions, prices and host names.
_PII_LOOKALIKE_PATTERN = r"[.,:/@-](?<=\w.)\w"


def _overlapping_tokens(tokens: Tokens, text_idx: int, span: Span) -> slice:
    """Return the slice of tokens that overlap `span` in the text at `text_idx`."""
    offset = tokens.text_starts[text_idx]
    first = np.searchsorted(tokens.ends, offset + span.start, side="right")
    return slice(first, np.searchsorted(tokens.starts, offset + span.end))


@dataclass(frozen=True)
class Tagger:
    """A PII tagger that combines the rules with a CRF (`field`).

    CRF labels from 1 onwards map to `kinds`. `confidence` is the minimum score for a CRF span.
    """

    kinds: tuple[str, ...]
    field: SkipChainCRF
    confidence: float

    def scan(self, texts: Texts) -> list[list[Span]]:
        tokens = tokenize(texts, marks_apart=True)
        graph = build_token_graph(tokens)
        scores = self.field.scores(graph)
        spans_by_text = [[] for _ in texts]
        candidate_mask = tokens.classes[tokens.starts] != MARK
        for text_idx, text in enumerate(texts):
            for span, is_valid in rule_matches(text or ""):
                token_slice = _overlapping_tokens(tokens, text_idx, span)
                if span.kind in self.kinds:
                    label = self.kinds.index(span.kind) + 1
                    scores[token_slice, label] += (
                        _RULE_EVIDENCE_WEIGHT if is_valid else -_RULE_EVIDENCE_WEIGHT
                    )
                if is_valid:
                    spans_by_text[text_idx].append(span)
                    candidate_mask[token_slice] = False
        for text_idx, span in self._entities(
            tokens, self.field.marginals(graph, scores), candidate_mask
        ):
            if meets_min_requirements(
                span.kind, texts[text_idx][span.start : span.end]
            ):
                spans_by_text[text_idx].append(span)
        return spans_by_text

    def _entities(
        self, tokens: Tokens, marginals: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each confident same-label run with a candidate token."""
        indices = np.flatnonzero(marginals[:, 0] < 0.5)
        if not len(indices):
            return
        labels = marginals[indices, 1:].argmax(axis=1)
        text_indices = (
            np.searchsorted(tokens.text_starts, tokens.starts[indices], side="right")
            - 1
        )
        is_start = (
            is_run_start(indices - np.arange(len(indices)))
            | is_run_start(labels)
            | is_run_start(text_indices)
        )
        runs = np.split(indices, np.flatnonzero(is_start)[1:])
        for run, label, text_idx in zip(
            runs, labels[is_start].tolist(), text_indices[is_start].tolist()
        ):
            if (
                candidate_mask[run].any()
                and (score := marginals[run, label + 1].mean()) >= self.confidence
            ):
                offset = tokens.text_starts[text_idx]
                start = int(tokens.starts[run[0]] - offset)
                end = int(tokens.ends[run[-1]] - offset)
                yield text_idx, Span(
                    self.kinds[label], start, end, by_rule=False, score=float(score)
                )


def label_by_rules(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add rule-based `spans` as weak labels for training on an unannotated corpus.

    Spans cover valid emails, IP addresses, card numbers and phone numbers. If a word follows a
    title such as "Dr." anywhere in a text, all its mentions in that text are labelled `name`.
    """

    def find_spans(doc: str) -> list[Span]:
        return find_titled_names(doc) + [
            span for span, is_valid in rule_matches(doc) if is_valid
        ]

    return docs.withColumn(
        "spans",
        map_texts(
            lambda texts: [find_spans(doc or "") for doc in texts], text, SPANS_SCHEMA
        ),
    )


def fit_tagger(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    documents_per_kind: int = 160,
    max_characters: int = 4000,
    max_kinds: int = 30,
    steps: int = 200,
    confidence: float = 0.8,
) -> Tagger:
    """Fit the CRF on texts with an array of `spans`, each with `kind`, `start` and `end`.

    Training uses a bounded, hash-based sample of distinct texts of up to `max_characters`,
    stratified by the kind of the first span. Texts without spans form two more strata: hard
    negatives with look-alikes such as dates, and plain texts. Each stratum contributes at most
    `documents_per_kind` texts.

    Raises ValueError if the sample has more than `max_kinds` kinds. Null texts and spans with a
    null field are ignored. With no labelled spans, the tagger applies only the rules.
    """
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[name] for name in Span._fields[:3]))
    )
    spans = spans.cast("array<struct<kind: string, start: int, end: int>>")
    spans = F.filter(
        spans, lambda span: span["kind"].isNotNull() & (span["start"] < span["end"])
    )
    eligible_df = labelled_df.filter(F.length(text).between(1, max_characters))
    eligible_df = eligible_df.select(
        *alias_columns(text=sanitize_utf8(text), spans=spans, lot=F.xxhash64(text))
    )
    lookalike_kind = F.when(F.col("text").rlike(_PII_LOOKALIKE_PATTERN), "")
    eligible_df = eligible_df.withColumn(
        "kind", F.coalesce(F.get("spans", 0)["kind"], lookalike_kind)
    )
    sample_df = top_n_per_group(
        eligible_df, "kind", ["lot", "spans"], documents_per_kind
    )
    sample = sample_df.take(documents_per_kind * (max_kinds + 2) + 1)
    sample = {
        row.text: row.spans or [] for row in sorted(sample, key=lambda row: row.lot)
    }
    kinds = tuple(sorted({span.kind for spans in sample.values() for span in spans}))
    if len(kinds) > max_kinds:
        raise ValueError(f"the spans have more than {max_kinds} kinds")

    examples = list(sample.items())
    num_batches = -(-len(sample) // _BATCH_DOCUMENTS)
    batches = [_batch(examples[i::num_batches], kinds) for i in range(num_batches)]
    return Tagger(
        kinds,
        fit_skip_chain(batches, len(kinds) + 1, steps if kinds else 0),
        confidence,
    )


def fit_weakly_supervised_tagger(docs: DataFrame, *, text: str = "text") -> Tagger:
    """Fit a tagger on an unannotated corpus, using rule matches as weak labels.

    The rules provide few hard negatives, so the confidence threshold is high. Reaching it usually
    requires another mention in the same document.
    """
    return fit_tagger(label_by_rules(docs, text=text), text=text, confidence=0.95)


def _batch(examples: Sequence[tuple[str, Iterable[Span]]], kinds: Sequence[str]):
    tokens = tokenize([text for text, _ in examples], marks_apart=True)
    labels = np.zeros(len(tokens.starts), int)
    for text_idx, (_, spans) in enumerate(examples):
        for span in spans:
            labels[_overlapping_tokens(tokens, text_idx, span)] = (
                kinds.index(span.kind) + 1
            )
    return build_token_graph(tokens), labels


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, text: str = "text"
) -> DataFrame:
    """Add `spans` with the valid rule matches in the full text, followed by the CRF predictions.

    A CRF span's score is the mean probability of its tokens. Null or empty text has no spans. Rows
    are scanned independently in linear time, without a shuffle.
    """
    return docs.withColumn("spans", map_texts(tagger.scan, text, SPANS_SCHEMA))


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, *, text: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with its kind.

    Null texts and texts without detections are unchanged.
    """
    return docs.withColumn(text, redact_spans(tagger.scan, text))
