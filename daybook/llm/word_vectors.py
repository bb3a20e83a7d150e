"""Word vectors built with random indexing and pooled into one vector per document.

Each word has a sparse random index vector for each position in the context window. A word's
embedding is the sum of its neighbours' index vectors over the whole corpus (Sahlgren, "An
introduction to random indexing", 2005). The integer sums take one pass and are order-independent.

Words are hashed to a fixed number of slots (the hashing trick), so there is no vocabulary to build
or truncate, and the table sent to tasks has the same size for any corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.arrays import RaggedArray, is_run_start, matrix_to_list_array
from daybook.llm.batches import Texts, sanitize_utf8, split_text_batches
from daybook.llm.tokens import tokenize

_SLOTS_PER_BLOCK = 64
_BLOCK_SCHEMA = "slab long, sums array<long>"
_SIGNS = (1, -1, 1, -1)
_NUM_SUMMARY_FEATURES = 4


def _hash_tokens(texts: Texts, slots: int) -> RaggedArray:
    """Hash each text's words and punctuation to slots, preserving case since capitals carry signal."""
    hashes = tokenize(texts, marks_apart=True).hashes(ignore_case=False)
    return RaggedArray(
        (hashes.values % np.uint64(slots)).astype(np.int32), hashes.offsets
    )


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per slot, or zeros if the slot had no context words."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 2 * self.table.shape[1] + _NUM_SUMMARY_FEATURES

    def pooled(self, texts: Texts) -> np.ndarray:
        """Return the mean and standard deviation of each text's word vectors (zeros if it has none).

        The mean does not capture token counts or their distribution, so four summary features are
        appended: the log token count, the log distinct token count, the relative frequency of the
        most common token, and the fraction of tokens that occur only once.
        """
        features = np.zeros((len(texts), self.pooled_size), np.float32)
        for row, slot_ids in zip(features, _hash_tokens(texts, len(self.table)).each()):
            if not len(slot_ids):
                continue
            slot_ids = np.sort(slot_ids)
            run_starts = np.flatnonzero(is_run_start(slot_ids))
            counts = np.append(run_starts[1:], len(slot_ids)) - run_starts
            freqs = (counts / len(slot_ids)).astype(np.float32)
            vectors = self.table[slot_ids[run_starts]]
            mean = freqs @ vectors
            std = np.sqrt(freqs @ np.square(vectors - mean))
            log_counts = np.log([len(slot_ids), len(run_starts)])
            freq_stats = [freqs.max(), freqs[counts == 1].sum()]
            np.concatenate([mean, std, log_counts, freq_stats], out=row)
        return features


def fit_word_vectors(
    docs: DataFrame,
    *,
    text: str = "text",
    dimensions: int = 48,
    slots: int = 1 << 15,
    window: int = 2,
) -> WordVectors:
    """Fit word vectors using a context of `window` tokens on either side of each token.

    Each task aggregates into a local table, then blocks of those tables are shuffled and merged.
    Null texts are ignored, duplicate rows count each time, and empty input produces zero vectors.
    """
    if slots % _SLOTS_PER_BLOCK:
        raise ValueError(f"slots must be a multiple of {_SLOTS_PER_BLOCK}")

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indices = np.random.RandomState(0).randint(
            dimensions, size=(window, 2, len(_SIGNS), slots)
        )
        indices = indices.astype(np.int32)
        sums = np.zeros(slots * dimensions, np.int64)
        for batch in split_text_batches(batches, "text"):
            tokens = _hash_tokens(batch["text"].to_pylist(), slots)
            doc_ids = tokens.owners
            for offset, indices_by_side in enumerate(indices, start=1):
                same_doc = doc_ids[:-offset] == doc_ids[offset:]
                pair = (
                    tokens.values[:-offset][same_doc],
                    tokens.values[offset:][same_doc],
                )
                for (target, context), indices_by_sign in zip(
                    (pair, pair[::-1]), indices_by_side
                ):
                    for sign, dim_by_slot in zip(_SIGNS, indices_by_sign):
                        np.add.at(
                            sums, target * dimensions + dim_by_slot.take(context), sign
                        )
        blocks = sums.reshape(-1, _SLOTS_PER_BLOCK * dimensions)
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            {"slab": nonzero_ids, "sums": matrix_to_list_array(blocks[nonzero_ids])}
        )

    def sum_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(as_matrix(batch["sums"]).sum(axis=0) for batch in batches)
        yield pa.record_batch(
            {"slab": [key[0].as_py()], "sums": matrix_to_list_array(sums[None])}
        )

    def as_matrix(sums: pa.Array) -> np.ndarray:
        return RaggedArray.from_arrow(sums).values.reshape(
            len(sums), _SLOTS_PER_BLOCK * dimensions
        )

    partial_sums = docs.select(sanitize_utf8(text).alias("text")).mapInArrow(
        sum_contexts, _BLOCK_SCHEMA
    )
    blocks = (
        partial_sums.groupBy("slab").applyInArrow(sum_block, _BLOCK_SCHEMA).toArrow()
    )
    table = np.zeros((slots // _SLOTS_PER_BLOCK, _SLOTS_PER_BLOCK * dimensions))
    table[blocks["slab"].to_numpy()] = as_matrix(blocks["sums"])
    table = table.reshape(slots, dimensions)
    table /= np.linalg.norm(table, axis=1, keepdims=True).clip(min=1)
    return WordVectors(table.astype(np.float32))
