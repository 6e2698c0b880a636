"""NumPy helpers shared by the operators' executor-side code.

Ragged sequences, such as the words of many texts, are stored as one flat array plus an array of
offsets called *bounds*: span i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert span lengths to start offsets, followed by the end offset of the last span."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_span_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the span that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_spans(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each span, returning 0 for empty ones. The spans must cover all of ``values``."""
    is_nonempty = bounds[1:] > bounds[:-1]
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype or values.dtype)
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and bounds. The input must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().to_numpy()
    )


def iter_matrices(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[np.ndarray]:
    """Combine batches of numeric columns into matrices of roughly ``target_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, buffer)) >= target_rows:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def hash_spans(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per span by summing the hashes of its (position, code point) pairs."""
    keys = np.arange(1, len(code_points) + 1) - np.repeat(bounds[:-1], np.diff(bounds))
    keys <<= 21
    keys |= code_points
    return sum_spans(mix64(keys.view(np.uint64)), bounds)


def hash_ngrams(
    values: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each span, in order, and their bounds.

    A span shorter than ``n`` yields a single n-gram, and an empty span yields none.
    """
    lengths = np.diff(bounds)
    padded = np.concatenate([values, np.zeros(n, np.uint64)])
    hashes = padded[: len(values)].copy()
    is_start = np.ones(len(values), bool)
    for step in range(1, n):
        short_span_starts = bounds[:-1][(lengths > 0) & (lengths <= step)]
        short_span_hashes = hashes[short_span_starts]
        hashes *= _GOLDEN_GAMMA
        hashes += padded[step : step + len(values)]
        hashes[short_span_starts] = short_span_hashes
        is_start[bounds[1:][lengths > step] - step] = False
    counts = np.maximum(lengths - (n - 1), lengths > 0)
    return mix64(hashes[is_start]), lengths_to_bounds(counts)


def distinct_in_spans(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each span, in ascending order, and their bounds."""
    sorted_values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sorted_values[start:end].sort()
    is_new = np.ones(len(sorted_values) + 1, bool)
    is_new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_new[bounds] = True
    return sorted_values[is_new[:-1]], lengths_to_bounds(
        sum_spans(is_new[:-1], bounds, np.int64)
    )


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each index pair using union-find. A set's label is its smallest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels
