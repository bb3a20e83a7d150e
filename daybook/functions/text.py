"""String expressions. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace; Spark's `trim` leaves tabs and Unicode spaces."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def split_on_whitespace(text: ColumnOrName, limit: int) -> Column:
    """Split trimmed text on whitespace into at most `limit` tokens; the last holds the remainder.

    Blank text returns null, so tokens are never empty. Single-spaced ASCII text, which covers
    nearly all log lines, uses a path that is several times faster.
    """
    text = as_column(text)
    is_single_spaced_ascii = text.rlike(r"\A[ -~]*+\z") & ~text.contains("  ")
    ascii_tokens = F.split(null_if_any(F.trim(text), ""), " ", limit)
    unicode_tokens = F.split(null_if_any(trim_whitespace(text), ""), r"(?U)\s+", limit)
    return F.when(is_single_spaced_ascii, ascii_tokens).otherwise(unicode_tokens)


def null_if_any(text: ColumnOrName, *placeholders: str) -> Column:
    """Replace the given missing-value placeholders with null."""
    text = as_column(text)
    return F.when(~text.isin(*placeholders), text)


def extract_marked_section(
    text: ColumnOrName, start_marker: str, end_marker: str
) -> Column:
    """Extract the substring from the first `start_marker` to the first `end_marker`, inclusive.

    Return the text unchanged if either marker is missing or they are out of order.
    """
    text = as_column(text)
    prefix = F.substring_index(text, end_marker, 1)
    section = F.concat(
        F.substr(prefix, F.instr(prefix, start_marker)), F.lit(end_marker)
    )
    return F.when(
        text.contains(end_marker) & prefix.contains(start_marker), section
    ).otherwise(text)


def extract_between_tags(text: ColumnOrName) -> Column:
    """Extract the text between the first `]` and the last `[`, or an empty string if no match."""
    return F.regexp_extract(text, r"(?s)\A[^\]]*+\](.*)\[", 1)


def normal_keyword(text: ColumnOrName) -> Column:
    """Lowercase a keyword and collapse whitespace so equivalent searches group together."""
    return F.regexp_replace(F.lower(text), r"(?U)\s+", " ")


def words_of(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase alphanumeric words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
