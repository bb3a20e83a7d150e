"""Jaccard similarity join on the word n-grams of documents, using MinHash LSH banding."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, quoted
from daybook.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    intersection_sizes,
    matrix_to_list_array,
    splitmix64,
)
from daybook.llm.batches import Texts, map_texts, sanitize_utf8, slices_by_size
from daybook.llm.buckets import find_similarity_groups
from daybook.llm.ids import deduplicate_by_id
from daybook.llm.tokens import tokenize

_BLOCK_BYTES = 1 << 22


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of bands and rows per band that achieve `recall` at `threshold`.

    With b bands of r rows, a pair with similarity s collides with probability 1 - (1 - s^r)^b. More
    rows mean fewer false positives, so this picks the largest r whose bands fit in `max_hashes`.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - math.pow(1 - threshold**rows, bands) >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def ngram_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes."""
    hashes = tokenize(texts, marks_apart=False).hashes(ignore_case=True)
    # Zero padding stops n-grams from spanning texts and completes a short text's only n-gram.
    padded = np.zeros(len(hashes.values) + words * (len(texts) + 1), np.uint64)
    padded[np.arange(len(hashes.values)) + words * hashes.owners] = hashes.values
    multipliers = splitmix64(np.arange(words)) | np.uint64(1)
    ngrams = splitmix64(
        sum(padded[pos : pos - words] * multipliers[pos] for pos in range(words))
    )

    starts = hashes.offsets[:-1] + words * np.arange(len(texts))
    counts = np.maximum(hashes.lengths - words + 1, np.minimum(hashes.lengths, 1))
    sorted_ngrams = (
        np.sort(ngrams[start : start + count]) for start, count in zip(starts, counts)
    )
    return [text_ngrams[is_run_start(text_ngrams)] for text_ngrams in sorted_ngrams]


@dataclass(frozen=True)
class _MinHashLSH:
    words: int
    threshold: float
    bands: int
    rows: int

    def sketch(self, texts: Texts) -> pa.StructArray:
        """Return a fingerprint of each text's n-gram set and a bucket key per signature band."""
        sets = ngram_sets(texts, self.words)
        sizes = np.array([len(ngram_set) for ngram_set in sets])
        ngrams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        # The hashes are already well mixed, so an odd multiplier is a sufficient permutation.
        multipliers = splitmix64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        signatures = np.zeros((len(multipliers), len(sets)), np.uint64)
        signatures[:, sizes > 0] = [
            np.minimum.reduceat(ngrams * m, starts) for m in multipliers
        ]

        keys = splitmix64(np.arange(self.bands))[:, None]
        for row in signatures.reshape(self.rows, self.bands, len(sets)):
            keys = splitmix64(keys ^ row)
        digests = [
            hashlib.blake2b(ngram_set, digest_size=16).digest() for ngram_set in sets
        ]
        fields = [
            pa.array(digests, mask=sizes == 0),
            matrix_to_list_array(keys.T.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "buckets"])

    def similar(
        self, texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        slices = slices_by_size(pc.binary_length(texts))
        ngrams = [
            s
            for rows in slices
            for s in ngram_sets(texts[rows].to_pylist(), self.words)
        ]
        sets = RaggedArray(
            np.concatenate(ngrams), lengths_to_offsets([len(s) for s in ngrams])
        )
        intersection = intersection_sizes(sets, left, right)
        union = sets.lengths[left, None] + sets.lengths[right] - intersection
        return intersection / union >= self.threshold


def jaccard_join(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_documents: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Group documents by linking pairs with an n-gram Jaccard similarity of at least `threshold`.

    Returns one row per id with `n_links` (the number of direct matches, including exact
    duplicates), `component_id` (the smallest id in the connected component) and `kept` (whether the
    row has that id). A pair at the threshold is found with probability `recall`, and more similar
    pairs with higher probability. Candidates are verified on their full n-gram sets, so there are
    no false positives. See `daybook.llm.buckets` for how skewed buckets are split into blocks of
    `block_documents`, and for the work saved by disabling `count_links`.

    Words are split on whitespace and lowercased. A text with fewer than `words` words forms a
    single n-gram. Null texts and texts without words are excluded from matching. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored. Empty input
    produces empty output.
    """
    lsh = _MinHashLSH(words, threshold, *choose_bands(threshold, recall, max_hashes))
    sketch = map_texts(lsh.sketch, text, "fingerprint binary, buckets array<long>")
    items = docs.select(
        *alias_columns(id=F.col(id_column).cast("long"), content=sanitize_utf8(text)),
        *alias_columns(fingerprint=sketch["fingerprint"], buckets=sketch["buckets"]),
        F.array().cast("array<long>").alias("probes"),
        (F.octet_length(text) / _BLOCK_BYTES).alias("load"),
    )
    groups = find_similarity_groups(items, lsh.similar, block_documents, count_links)
    return groups.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", **kwargs
) -> DataFrame:
    """Keep one row with the smallest id from each `jaccard_join` group, preserving all columns."""
    groups = jaccard_join(
        docs, id_column=id_column, text=text, count_links=False, **kwargs
    )
    duplicate_ids = groups.filter(~F.col("kept")).select(id_column)
    deduped = deduplicate_by_id(docs, id_column, F.xxhash64(sanitize_utf8(text)))
    return deduped.join(duplicate_ids, id_column, "left_anti").select(
        *map(quoted, docs.columns)
    )
