"""NumPy helpers for hashing, sorted runs and ragged arrays."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

_MATMUL_CHUNK_COLUMNS = 2048


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute well-mixed 64-bit hashes of integers using the SplitMix64 finalizer."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    run_starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=run_starts[1:])
    return run_starts


class RaggedArray(NamedTuple):
    """Variable-length lists in a flat array: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> Self:
        """Convert an Arrow list array, treating null lists as empty."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def each(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets indexed by `left` and `right`.

    Incidence matrices are multiplied in column chunks of bounded size. Values that occur in only
    one set are excluded, so the result for a set paired with itself is not meaningful.
    """
    sort_indices = np.argsort(sets.values)
    run_starts = is_run_start(sets.values[sort_indices])
    is_shared = ~(run_starts & np.append(run_starts[1:], True))
    set_indices = sets.owners[sort_indices][is_shared]
    columns = np.cumsum(run_starts[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, _MATMUL_CHUNK_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATMUL_CHUNK_COLUMNS]))
        incidence = np.zeros(
            (len(sets.offsets) - 1, columns[chunk][-1] - start + 1), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes
