"""Vectorized HyperMinHash sketches (Yu and Weber, 2020) for batches of sets.

The first 8 bits of a hash select one of 256 buckets. Each bucket's 16-bit register encodes its
minimum hash as the number of leading zeros in the remaining bits and the 10 bits after the first
set bit. This takes a quarter of the space of a full hash, but different minima can collide. The
similarity estimate corrects for these collisions.
"""

import numpy as np

from rankgauge.llm.arrays import mix64, get_span_indices

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 1 << BUCKET_BITS
# Marks an empty bucket whose register was copied from another bucket to allow LSH banding.
DENSIFIED_FLAG = 1 << 15

_MAX_LEADING_ZEROS = 30
# Expected collisions per bucket for two large sets of equal size, scaled by 2 ** MANTISSA_BITS.
_COLLISION_CONSTANT = 0.169919487159739
# Row r holds the source bucket that each bucket probes on its r-th densification attempt.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(N_BUCKETS, -1)
    .argsort(axis=0)
).astype(np.uint8)


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. Each set's hashes must be sorted in ascending order."""
    flat_indices = get_span_indices(bounds) * N_BUCKETS + (
        hashes >> 64 - BUCKET_BITS
    ).astype(np.int64)
    is_min = np.diff(flat_indices, prepend=-1) > 0
    # Scale each hash to a float in (0, 1) so that frexp yields its exponent and mantissa.
    fraction, exponent = np.frexp(
        ((hashes[is_min] << BUCKET_BITS >> 11) | 1) * 2.0**-53
    )
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int64) - (1 << MANTISSA_BITS)
    registers = np.zeros((len(bounds) - 1, N_BUCKETS), np.uint16)
    registers.flat[flat_indices[is_min]] = (
        np.minimum(-exponent, _MAX_LEADING_ZEROS) + 1
    ) << MANTISSA_BITS | mantissa
    return _densify_buckets(registers)


def _densify_buckets(sparse_registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed probe order (Shrivastava, 2017)."""
    registers = sparse_registers.copy()
    rows, buckets = np.nonzero(
        (sparse_registers == 0) & sparse_registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_values = sparse_registers[rows, source_buckets[buckets]]
        registers[rows, buckets] = source_values | DENSIFIED_FLAG
        rows = rows[source_values == 0]
        buckets = buckets[source_values == 0]
    return registers


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's estimated Jaccard similarity to each other set, and the number of buckets used.

    The estimate is the fraction of matching registers among buckets that are non-empty in either
    set, after subtracting the collisions expected for disjoint sets of these sizes.
    """
    is_original = registers < DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & is_original, axis=1)
    n_occupied = np.count_nonzero(
        (other_registers < DENSIFIED_FLAG) | is_original, axis=1
    )
    return (n_matches - expected_collisions(size, other_sizes)) / n_occupied, n_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate collisions using the paper's approximation, corrected for empty buckets in small sets."""
    total_size = size + other_sizes
    balance_factor = 4 * (size / total_size) * (other_sizes / total_size)
    occupancy_factor = 1 - (1 + total_size / N_BUCKETS) * np.exp(
        -total_size / N_BUCKETS
    )
    return (
        _COLLISION_CONSTANT
        * 2.0 ** (BUCKET_BITS - MANTISSA_BITS)
        * balance_factor
        * occupancy_factor
    )
