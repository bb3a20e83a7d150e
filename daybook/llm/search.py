"""Exact top-k search by inner product, with block-max pruning.

Documents are grouped into blocks of adjacent ids. Each block stores the min and max weight of every
term, so summing a query's maximum term contributions gives an upper bound on the block's scores.
Blocks are scored through a forward index in descending order of upper bound, until a bound falls
below the current k-th best score (Mallia, Suel and Tonellotto, "Faster learned sparse retrieval
with block-max pruning", 2024).

Neither side is broadcast. Documents are hash-partitioned into shards and queries into batches, both
of bounded size, and each UDF call searches one shard for one batch.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.llm.arrays import RaggedArray, is_run_start, concat_ranges
from daybook.llm.embeddings import is_finite
from daybook.llm.ids import deduplicate_by_id
from daybook.operators.ordered import top_per_group

# Low id bits ignored when sharding, so that adjacent ids end up in the same shard and block.
_RANGE_BITS = 8
_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema([(name, pa.int64()) for name in ("query_id", "id", "score")])


class BlockIndex:
    """Block-max index over the documents of one shard, sorted by id.

    The forward index has one entry per (term, block) pair that occurs, holding the term's weight in
    each of the block's documents. Entries are sorted by term; the last is an all-zero sentinel for
    missing pairs.
    """

    def __init__(
        self, ids: np.ndarray, terms: RaggedArray, weights: np.ndarray, block_size: int
    ):
        self.ids, self.block_size = ids, block_size
        self.blocks = math.ceil(len(ids) / block_size)
        order = np.argsort(terms.values, kind="stable")
        sorted_terms = terms.values[order]
        block, offset = np.divmod(terms.owners[order], block_size)
        is_entry_start = is_run_start(sorted_terms) | is_run_start(block)
        self.entry_terms = sorted_terms[is_entry_start]
        self.entry_blocks = block[is_entry_start]
        self.forward = np.zeros((len(self.entry_terms) + 1, block_size), np.int64)
        np.add.at(self.forward, (np.cumsum(is_entry_start) - 1, offset), weights[order])
        self.extremes = np.stack([self.forward.min(axis=1), self.forward.max(axis=1)])
        self.largest = np.abs(self.extremes.astype(float)).max()

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top `k` documents, and the number of blocks scored."""
        entries = self._entries(terms)
        bound_weights = self.extremes[(weights > 0).astype(int)[:, None], entries]
        upper_bounds = self._summed(weights, bound_weights)
        pending = np.argsort(-upper_bounds.astype(float), kind="stable")

        ids = scores = np.zeros(0, np.int64)
        num_scored = 0
        while len(pending):
            # Doubling the step size keeps the call count low and at most doubles the blocks scored.
            blocks = pending[: num_scored + 1]
            pending = pending[num_scored + 1 :]
            num_scored += len(blocks)
            new_scores = self._summed(weights, self.forward[entries[:, blocks]]).ravel()
            idx = (
                blocks[:, None] * self.block_size + np.arange(self.block_size)
            ).ravel()
            mask = (idx < len(self.ids)) & (
                self.ids.take(idx, mode="clip") != excluded_id
            )
            if len(scores) == k:
                mask &= new_scores >= scores[-1]
            ids = np.append(ids, self.ids[idx[mask]])
            scores = np.append(scores, new_scores[mask])
            top_idx = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_idx], scores[top_idx]
            if len(scores) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores, num_scored

    def _entries(self, terms: np.ndarray) -> np.ndarray:
        """Look up the forward index entry for each term in each block."""
        starts = np.searchsorted(self.entry_terms, terms)
        counts = np.searchsorted(self.entry_terms, terms, side="right") - starts
        matched = concat_ranges(starts, counts)
        entries = np.full((len(terms), self.blocks), len(self.entry_terms))
        entries[
            np.repeat(np.arange(len(terms)), counts), self.entry_blocks[matched]
        ] = matched
        return entries

    def _summed(self, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum over axis 0, using Python ints if int64 could overflow."""
        if np.abs(weights.astype(float)).sum() * self.largest < 2.0**62:
            return np.einsum("t,t...->...", weights, values)
        exact = np.tensordot(weights.astype(object), values.astype(object), 1)
        return exact.clip(_LONG.min, _LONG.max).astype(np.int64)


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Convert dense vectors to `top_k` input: term i has weight floor(`scale` * component i).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    return df.filter(is_finite(vector_column)).select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda _, i: i).alias("terms"),
        F.transform(vector_column, lambda x: F.floor(scale * x.cast("double"))).alias(
            "weights"
        ),
    )


def top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own: bool = False,
    block_size: int = 16,
    shard_postings: int = 1 << 19,
) -> DataFrame:
    """Return up to `k` top-scoring documents per query as `query_id`, `rank`, `id` and `score`.

    Both inputs have an `id`, and integer arrays of `terms` and their `weights`, which may be
    negative. The score is the inner product, clamped to the range of a long, and is 0 if there is
    no common term. Ties go to the smaller id. With `exclude_own`, a query never matches the
    document with the same id. A shard or batch holds about `shard_postings` weights.

    Pruning is effective when weights are sparse and documents with adjacent ids are similar.
    Otherwise nearly all blocks are scored; the result is exact either way.

    Rows with a null id, array or element, or with arrays of different lengths, are dropped. Rows
    are deduplicated by id, other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    documents = _filter_valid_vectors(documents)
    queries = _filter_valid_vectors(queries)
    num_shards = _shard_count(documents, shard_postings)
    num_batches = _shard_count(queries, shard_postings)
    documents = deduplicate_by_id(documents, "id", "terms", "weights").select(
        "*",
        _hash_shard_id(num_shards, F.shiftright("id", _RANGE_BITS), "shard"),
        _explode_shard_ids(num_batches, "batch"),
    )
    queries = deduplicate_by_id(queries, "id", "terms", "weights").select(
        "*",
        _explode_shard_ids(num_shards, "shard"),
        _hash_shard_id(num_batches, F.col("id"), "batch"),
    )

    def search_shard(shard: pa.Table, batch: pa.Table) -> pa.Table:
        if not len(shard) or not len(batch):
            return _HITS_SCHEMA.empty_table()
        ids, terms, weights = _to_arrays(shard.sort_by("id"))
        index = BlockIndex(ids, terms, weights.values, block_size)
        ids, terms, weights = _to_arrays(batch)
        hits = []
        for query_id, *vector in zip(ids.tolist(), terms.each(), weights.each()):
            doc_ids, scores, _ = index.search(
                *vector, k, query_id if exclude_own else None
            )
            hits.append(np.stack([np.full(len(doc_ids), query_id), doc_ids, scores]))
        return pa.table(list(np.hstack(hits)), _HITS_SCHEMA)

    hits = (
        documents.groupBy("shard", "batch")
        .cogroup(queries.groupBy("shard", "batch"))
        .applyInArrow(search_shard, "query_id long, id long, score long")
    )
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    terms, weights = (F.col(name).cast("array<long>") for name in ("terms", "weights"))
    is_valid = (F.size(terms) == F.size(weights)) & F.forall(
        F.concat(terms, weights), F.isnotnull
    )
    columns = alias_columns(id=F.col("id").cast("long"), terms=terms, weights=weights)
    return df.filter(is_valid).select(*columns)


def _shard_count(df: DataFrame, shard_postings: int) -> int:
    return max(
        1, math.ceil(df.agg(total(F.size("terms") + 1)).first()[0] / shard_postings)
    )


def _hash_shard_id(num_shards: int, key: Column, name: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int").alias(name)


def _explode_shard_ids(num_shards: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias(name)


def _to_arrays(table: pa.Table) -> tuple[np.ndarray, RaggedArray, RaggedArray]:
    return (
        table["id"].to_numpy(),
        RaggedArray.from_arrow(table["terms"]),
        RaggedArray.from_arrow(table["weights"]),
    )
