"""Text spans detected by a scanner, and helpers to redact them."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.batches import Texts, map_texts

SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, by_rule: boolean, score: double>>"
)


class Span(NamedTuple):
    """The code point range [`start`, `end`). Model spans have a `score`; rule spans do not."""

    kind: str
    start: int
    end: int
    by_rule: bool = True
    score: float | None = None


SpanScanner = Callable[[Texts], list[list[Span]]]


def masked(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged under the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_spans(scanner: SpanScanner, text: str) -> Column:
    """Mask the spans `scanner` finds in a column. Only changed texts are sent back to Spark."""

    def redact_batch(texts: Texts) -> list[str | None]:
        return [
            masked(doc, spans) if spans else None
            for doc, spans in zip(texts, scanner(texts))
        ]

    return F.coalesce(map_texts(redact_batch, text, "string"), text)
