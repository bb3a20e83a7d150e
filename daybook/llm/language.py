"""Language identification using rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams. Each document is assigned the language whose profile has
the smallest out-of-place distance (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

N-grams are one to three characters of a lowercased word, padded with a space on each side. Each is
packed into a long at 21 bits per character, so numeric order matches lexicographic order.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.llm.arrays import RaggedArray, lengths_to_offsets, is_run_start
from daybook.llm.batches import (
    Texts,
    map_texts,
    sanitize_utf8,
    split_text_batches,
    with_struct_fields,
)
from daybook.llm.tokens import LOWER, character_classes, code_points, lower_case
from daybook.operators.ordered import top_per_group

UNDETERMINED = "und"

_BITS_PER_CHAR = 21
_CHAR_MASK = (1 << _BITS_PER_CHAR) - 1
_SPACE = ord(" ")


def decode_ngram(ngram: int) -> str:
    """Decode a packed n-gram into a string."""
    return "".join(
        chr((ngram >> _BITS_PER_CHAR * pos) & _CHAR_MASK) for pos in (2, 1, 0)
    ).rstrip("\0")


def _trigram_windows(texts: Texts) -> RaggedArray:
    """Return each text's packed character trigrams, with non-letters replaced by spaces."""
    texts = [text or "" for text in texts]
    codes = code_points(" ".join(["", *texts, " "]))
    letters = np.where(character_classes(codes) >= LOWER, lower_case(codes), _SPACE)
    letters = letters.astype(np.int64)
    packed = (
        letters[:-2] << 2 * _BITS_PER_CHAR
        | letters[1:-1] << _BITS_PER_CHAR
        | letters[2:]
    )
    return RaggedArray(packed, lengths_to_offsets([len(text) + 1 for text in texts]))


def _count_ngrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' n-gram prefixes and their counts, using one sort for all lengths."""
    trigrams = np.sort(windows)
    starts = np.flatnonzero(is_run_start(trigrams))
    ngrams = [trigrams[starts]]
    counts = [np.append(starts[1:], len(trigrams)) - starts]
    for shift in (_BITS_PER_CHAR, 2 * _BITS_PER_CHAR):
        prefixes = ngrams[-1] >> shift << shift
        starts = np.flatnonzero(is_run_start(prefixes))
        ngrams.append(prefixes[starts])
        counts.append(np.add.reduceat(counts[-1], starts))
    ngrams = np.concatenate(ngrams)
    counts = np.concatenate(counts)
    first = ngrams >> 2 * _BITS_PER_CHAR
    second = (ngrams >> _BITS_PER_CHAR) & _CHAR_MASK
    third = ngrams & _CHAR_MASK
    is_within_word = (second > _SPACE) | ((first > _SPACE) & (third == 0))
    return ngrams[is_within_word], counts[is_within_word]


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    `grams` is sorted. `ranks[g, l]` is the zero-based rank of `grams[g]` in the profile of
    `languages[l]`, or -1 if it is absent.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, windows: np.ndarray, document_size: int) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(windows)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        # N-grams ranked beyond the profile size could never match their rank in a profile.
        document_size = min(document_size, self.size)
        if len(ngrams) > document_size:
            is_frequent = counts >= np.partition(counts, -document_size)[-document_size]
            ngrams = ngrams[is_frequent]
            counts = counts[is_frequent]
        top_ngrams = ngrams[np.lexsort((ngrams, -counts))[:document_size]]

        indices = np.searchsorted(self.grams, top_ngrams).clip(max=len(self.grams) - 1)
        ranks = self.ranks[indices]
        in_profile = (self.grams[indices] == top_ngrams)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(top_ngrams))[:, None])
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (self.size * len(top_ngrams))


def fit_language_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    size: int = 1000,
    max_languages: int = 500,
) -> LanguageProfiles:
    """Fit a profile of the `size` most frequent n-grams per language, counted over full texts.

    Ties are broken by n-gram sort order. Rows with a null language or no letters are ignored, and
    duplicate rows are counted each time. Raises `ValueError` if there are more than `max_languages`
    languages, which bounds the size of the profiles sent to every task.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "text"):
            texts_by_lang = defaultdict(list)
            for lang, doc_text in zip(
                batch["language"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_lang[lang].append(doc_text)
            for lang, texts in texts_by_lang.items():
                ngrams, counts = _count_ngrams(_trigram_windows(texts).values)
                labels = pa.repeat(lang, len(ngrams))
                yield pa.record_batch(
                    {"language": labels, "gram": ngrams, "count": counts}
                )

    labelled = docs.select(
        *alias_columns(language=sanitize_utf8(language), text=sanitize_utf8(text))
    ).dropna()
    counts = labelled.mapInArrow(
        count_batch_ngrams, "language string, gram long, count long"
    )
    counts = counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    top_df = top_per_group(counts, ["language"], [F.desc("count"), "gram"], size)
    profile = F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"]
    profiles = dict(
        top_df.groupBy("language").agg(profile).limit(max_languages + 1).collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(f"column {language} names more than {max_languages} languages")

    languages = tuple(sorted(profiles))
    vocab = np.array(
        sorted({ngram for ngrams in profiles.values() for ngram in ngrams}), np.int64
    )
    ranks = np.full((len(vocab), len(languages)), -1, np.min_scalar_type(-size))
    for lang_idx, lang in enumerate(languages):
        ranks[np.searchsorted(vocab, profiles[lang]), lang_idx] = range(
            len(profiles[lang])
        )
    return LanguageProfiles(languages, vocab, ranks, size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    document_size: int = 300,
) -> DataFrame:
    """Add `lang_pred` and `score` based on each full text's `document_size` most frequent n-grams.

    An n-gram's distance is the difference between its ranks in the document and in the language
    profile, or the profile size if it is missing from the profile. The score is 1 if all ranks
    match and 0 if the profile contains none of the n-grams. Ties are broken by language sort order.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if `profiles`
    has no languages. Rows are scored independently, without a shuffle.
    """
    return with_struct_fields(docs, _predict_language(text, profiles, document_size))


def is_known_language(
    text: str,
    profiles: LanguageProfiles,
    *,
    min_score: float = 0.35,
    document_size: int = 300,
) -> Column:
    """Return a filter predicate for texts whose `identify_language` score exceeds `min_score`.

    With profiles of 1,000 n-grams, even a single word in a known language scores about 0.5. Random
    letters score about 0.3, and text in an unseen script scores about 0.
    """
    return _predict_language(text, profiles, document_size)["score"] > min_score


def _predict_language(
    text: str, profiles: LanguageProfiles, document_size: int
) -> Column:
    def predict_batch(texts: Texts) -> list[tuple[str, float]]:
        return [
            profiles.closest(windows, document_size)
            for windows in _trigram_windows(texts).each()
        ]

    return map_texts(predict_batch, text, "lang_pred string, score double")
