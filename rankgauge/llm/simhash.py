"""128-bit SimHash fingerprints (Charikar, 2002) and near-duplicate search.

By the pigeonhole principle, two fingerprints within Hamming distance 7 match on at least one of
their eight 16-bit blocks. Likewise, they match on at least one of the eight 14-bit sub-blocks that
the remaining bits are split into. Fingerprints are *close* if they match on such a block and
sub-block and are within distance 24. This holds for all pairs within distance 7 and most within 14.
"""

import numpy as np

from rankgauge.llm.arrays import union_labels, mix64, sum_spans

N_BLOCKS = 8
SURE_DISTANCE, MAX_DISTANCE = N_BLOCKS - 1, 24

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE_VALUE = 255


def _build_key_masks(block: int) -> np.ndarray:
    """Build bitmasks that combine ``block`` with each sub-block, as rows of two 64-bit words."""
    bits = np.tile(np.arange(128) // 16 == block, (N_BLOCKS, 1))
    np.put_along_axis(
        bits, np.flatnonzero(~bits[0]).reshape(N_BLOCKS, -1), True, axis=1
    )
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


_MASKS = np.stack([_build_key_masks(block) for block in range(N_BLOCKS)])


def compute_fingerprints(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each span's SimHash (two 64-bit words) by bitwise majority of its feature hashes."""
    # Count eight bits at once, one per byte of a word, over runs short enough to avoid overflow.
    run_bounds = np.union1d(bounds, np.arange(0, len(features), _MAX_BYTE_VALUE))
    packed_counts = np.empty((len(run_bounds) - 1, 2, 8), np.uint64)
    hashes, lanes = ~features, np.empty_like(features)
    for half in range(2):
        hashes = mix64(hashes)
        for bit in range(8):
            np.right_shift(hashes, bit, out=lanes)
            lanes &= _LOW_BIT_OF_EACH_BYTE
            packed_counts[:, half, bit] = np.add.reduceat(lanes, run_bounds[:-1])
    run_counts = packed_counts.view(np.uint8).reshape(-1, 128)
    counts = sum_spans(run_counts, np.searchsorted(run_bounds, bounds), np.int32)
    majority = (
        (counts > np.diff(bounds)[:, None] // 2).reshape(-1, 2, 8, 8).swapaxes(2, 3)
    )
    return np.packbits(majority.reshape(-1, 128), axis=1, bitorder="little").view(
        np.uint64
    )


def split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16)


def are_close(fingerprint: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    diff_bits = candidates ^ fingerprint
    masks = _MASKS.reshape(-1, 2)
    key_mismatches = diff_bits[:, :1] & masks[:, 0] | diff_bits[:, 1:] & masks[:, 1]
    return ~key_mismatches.all(axis=1) & _within_hamming_distance(
        candidates, fingerprint
    )


def group_by_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    """Label the connected components formed by close pairs that match on the given block.

    Sorting by each key puts candidate pairs in the same run. Every member of a run is compared
    with the first, and only those still unconnected to it are compared with the rest.
    """
    labels = np.arange(len(fingerprints))
    for mask in _MASKS[block]:
        keys = mix64(fingerprints[:, 0] & mask[0]) ^ fingerprints[:, 1] & mask[1]
        order = np.argsort(keys)
        is_same_key = keys[order[1:]] == keys[order[:-1]]
        order = order[np.append(is_same_key, False) | np.append(False, is_same_key)]
        run_keys = keys[order]
        heads = order[np.searchsorted(run_keys, run_keys)]
        ends = np.searchsorted(run_keys, run_keys, side="right")
        labels = _union_near_pairs(labels, fingerprints, order, heads)
        is_connected = labels[order] == labels[heads]
        unconnected_first = np.lexsort((is_connected, ends))
        order = order[unconnected_first]
        positions = np.flatnonzero(~is_connected[unconnected_first])
        offset = 1
        while len(positions := positions[positions + offset < ends[positions]]):
            labels = _union_near_pairs(
                labels, fingerprints, order[positions], order[positions + offset]
            )
            offset += 1
    return labels


def _within_hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(left ^ right)
    return counts[:, 0] + counts[:, 1] <= MAX_DISTANCE


def _union_near_pairs(
    labels: np.ndarray, fingerprints: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    is_near = _within_hamming_distance(
        fingerprints.take(a, axis=0), fingerprints.take(b, axis=0)
    )
    return union_labels(labels, a[is_near], b[is_near])
