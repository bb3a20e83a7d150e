"""Tokenize a batch of texts into arrays of code point offsets and token hashes."""

from dataclasses import dataclass

import numpy as np

from daybook.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64
from daybook.llm.batches import Texts

# Character class bit flags. Whitespace is 0, and uncased letters count as lowercase.
MARK, DIGIT, LOWER, UPPER = 1, 2, 4, 8


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_classes(codes: np.ndarray) -> np.ndarray:
    alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
    lookup = np.full(len(alphabet), MARK, np.uint8)
    is_letter = np.strings.isalpha(alphabet)
    lookup[is_letter] = LOWER
    lookup[is_letter & np.strings.isupper(alphabet)] = UPPER
    lookup[np.strings.isdecimal(alphabet)] = DIGIT
    lookup[np.strings.isspace(alphabet)] = 0
    return lookup.take(codes)


def lower_case(codes: np.ndarray) -> np.ndarray:
    """Lowercase each code point to exactly one code point, so that offsets are preserved."""
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(unique_codes.max(initial=0) + 1, np.uint32)
    lookup[unique_codes] = [ord(chr(code).lower()[0]) for code in unique_codes.tolist()]
    return lookup.take(codes)


@dataclass(frozen=True)
class Tokens:
    """Token offsets into `codes`, which concatenates the texts with newlines around each."""

    codes: np.ndarray
    classes: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, *, ignore_case: bool) -> RaggedArray:
        """Return 64-bit token hashes per text, based on position-weighted sums of code points."""
        codes = lower_case(self.codes) if ignore_case else self.codes
        strides = np.diff(self.starts, prepend=0, append=len(codes))
        positions = np.arange(len(codes)) - np.repeat(
            np.append(0, self.starts), strides
        )
        terms = splitmix64(np.arange(strides.max())).take(positions)
        terms *= codes * (self.classes != 0)
        sums = np.add.reduceat(terms, self.starts)
        return RaggedArray(
            splitmix64(sums), np.searchsorted(self.starts, self.text_starts)
        )


def tokenize(texts: Texts, *, marks_apart: bool) -> Tokens:
    """Split texts on whitespace; a null text has no tokens.

    With `marks_apart`, every punctuation mark or other symbol becomes a separate token.
    """
    texts = [text or "" for text in texts]
    codes = code_points("\n".join(["", *texts, ""]))
    classes = character_classes(codes)
    is_word_char = classes > (MARK if marks_apart else 0)
    is_boundary = ~(is_word_char[:-1] & is_word_char[1:])
    return Tokens(
        codes,
        classes,
        text_starts=lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
        starts=np.flatnonzero(is_boundary & (classes[1:] != 0)) + 1,
        ends=np.flatnonzero(is_boundary & (classes[:-1] != 0)) + 1,
    )
