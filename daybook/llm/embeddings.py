"""Near-duplicate detection for embeddings using multi-probe cross-polytope LSH.

Each hash function randomly rotates a vector and returns the nearest signed axis. The rotation is
approximated by three rounds of sign flips and fast Hadamard transforms (Andoni et al., "Practical
and optimal LSH for angular distance", 2015).
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, alias_columns
from daybook.llm.arrays import RaggedArray, matrix_to_list_array, splitmix64
from daybook.llm.buckets import find_similarity_groups

_MIN_DIMENSIONS = 64
_SLICE_COMPONENTS = 1 << 16
_BLOCK_COMPONENTS = 1 << 20


def is_finite(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(d log d) time."""
    result = matrix / np.float32(len(matrix) ** 0.5)
    dim = len(matrix)
    for level in range(dim.bit_length() - 1):
        upper, lower = result.reshape(dim >> (level + 1), 2, -1).swapaxes(0, 1)
        upper[...], lower[...] = upper + lower, upper - lower
    return result


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to roughly unit magnitude so that squaring cannot overflow.

    The scale factor is a power of two, which avoids rounding error.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class _CrossPolytopeLSH:
    threshold: float
    tables: int
    hashes: int
    probes: int

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket keys, ordered by probe rank (primary first), then table."""
        ragged = RaggedArray.from_arrow(vectors)
        keys = np.zeros((len(vectors), self.probes, self.tables), np.uint64)
        for dim in np.unique(ragged.lengths[ragged.lengths > 0]).tolist():
            indices = np.flatnonzero(ragged.lengths == dim)
            batch_size = max(1, _SLICE_COMPONENTS // max(dim, _MIN_DIMENSIONS))
            for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
                matrix = _rescale_vectors(
                    ragged.values[ragged.offsets[rows, None] + np.arange(dim)]
                )
                padded_dim = max(_MIN_DIMENSIONS, 1 << (dim - 1).bit_length())
                padded = np.zeros((padded_dim, len(rows)), np.float32)
                padded[:dim] = matrix.T
                for table in range(self.tables):
                    keys[rows, :, table] = self._likeliest_buckets(padded, table).T
        return matrix_to_list_array(
            keys.reshape(len(vectors), self.probes * self.tables).view(np.int64)
        )

    def _likeliest_buckets(self, matrix: np.ndarray, table: int) -> np.ndarray:
        """Return the keys of the `probes` lowest-cost buckets for each column vector.

        A bucket is defined by one axis per hash. Its cost is the sum of the squared differences
        between the absolute projections onto those axes and onto the nearest axes.
        """
        combinations = itertools.product(range(1, self.probes + 1), repeat=self.hashes)
        ranks = (
            np.array([combo for combo in combinations if np.prod(combo) <= self.probes])
            - 1
        )
        keys, costs = splitmix64(np.array([[table]])), 0
        for hash_idx in range(self.hashes):
            rotated = matrix
            signs = np.random.RandomState([table, hash_idx]).choice(
                [-1, 1], (3, len(matrix), 1)
            )
            for flips in signs.astype(np.float32):
                rotated = hadamard(rotated * flips)
            axes = np.argsort(-np.abs(rotated), axis=0)[ranks[:, hash_idx]]
            projections = np.take_along_axis(rotated, axes, axis=0)
            keys = splitmix64(keys ^ (2 * axes + (projections < 0)).astype(np.uint64))
            costs = costs + (np.abs(projections[0]) - np.abs(projections)) ** 2
        return np.take_along_axis(
            keys, np.argsort(costs, 0, kind="stable")[: self.probes], axis=0
        )

    def similar(
        self, contents: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        values = RaggedArray.from_arrow(
            contents.combine_chunks().field("vector")
        ).values
        vectors = _rescale_vectors(values.reshape(len(contents), -1))
        norms = np.linalg.norm(vectors, axis=1)
        similarities = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        )
        return similarities >= self.threshold


def near_duplicate_vectors(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    tables: int = 8,
    hashes: int = 4,
    probes: int = 4,
    block_vectors: int = 1024,
) -> DataFrame:
    """Group vectors by linking pairs with a cosine similarity of at least `threshold`.

    Returns one row per id with `n_links` (the number of direct matches), `component_id` (the
    smallest id in the connected component) and `kept` (whether the row has that id). If `within`
    names a label column, only vectors with the same label can match.

    Each of the `tables` hash tables indexes a vector by a key combining `hashes` hashes, and is
    searched in the `probes` most likely buckets. The defaults give over 99.9% recall at a cosine
    similarity of 0.98; a lower threshold needs more tables or fewer hashes. Candidates are verified
    in double precision, so there are no false positives. See `daybook.llm.buckets` for how skewed
    buckets are split into blocks of `block_vectors`.

    Identical vectors always match, and vectors of different dimensions never do. A vector is
    excluded from matching if it is null, empty or all zeros, contains a null or non-finite element,
    or has a null label. Rows are deduplicated by id, rows with a null id are dropped, and other
    columns are ignored. Empty input produces empty output.
    """
    lsh = _CrossPolytopeLSH(threshold, tables, hashes, probes)

    @F.arrow_udf("array<long>")
    def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
        return lsh.keys(vectors)

    df = df.select(
        *alias_columns(
            id=F.col(id_column).cast("long"), vector=vector, label=within or F.lit(0)
        )
    )
    is_valid = (
        is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
        & F.col("label").isNotNull()
    )
    df = df.withColumn("vector", F.when(is_valid, F.col("vector")))
    df = df.withColumn("keys", compute_lsh_keys("vector"))
    keys = F.transform("keys", lambda key: F.xxhash64(key, "label", F.size("vector")))
    content = F.struct("label", "vector")
    fingerprint = F.array(*[F.xxhash64(F.lit(seed), content) for seed in (1, 2)])
    items = df.withColumn("keys", keys).select(
        "id",
        *alias_columns(
            content=content,
            fingerprint=F.when(F.col("vector").isNotNull(), fingerprint),
        ),
        F.slice("keys", 1, tables).alias("buckets"),
        F.slice("keys", tables + 1, tables * (probes - 1)).alias("probes"),
        (F.size("vector") / _BLOCK_COMPONENTS).alias("load"),
    )
    return find_similarity_groups(items, lsh.similar, block_vectors).withColumnRenamed(
        "id", id_column
    )
