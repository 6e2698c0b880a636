"""Blocking keys for edit similarity joins: sufficiently similar word sequences always share a key.

Implements the prefix filter of Ed-Join (Xiao, Wang and Lin, 2008). Each word and its neighbours form
a *window*, whose *rank* depends only on those words. For a sequence that can be k edits from a
match, the keys are all windows up to the lowest rank that gives k + 1 non-overlapping windows.

An edit changes at most one of those k + 1 windows. Given two matching sequences, the one with the
lower rank cutoff therefore has a key that is unchanged in the other, where it is also a key. This
holds for any ranking; ranking rare windows first only reduces false positives.

Sequences that share a key by chance are pruned using 256-bit *parity signatures*, in which each word
flips one bit. An insertion or deletion changes one bit and a substitution at most two, so the
Hamming distance gives a lower bound on the edit distance.
"""

from functools import cache

import numpy as np

from rankgauge.llm.arrays import (
    lengths_to_bounds,
    union_labels,
    mix64,
    get_span_indices,
    sum_spans,
)

# Size of the hash table used to count words and windows.
N_SLOTS = 1 << 22

_RANK_BITS = 6
_OFF_CENTRE_PENALTY = 6
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def hash_windows(
    words: np.ndarray, bounds: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Hash the window around each word. All spans must be non-empty."""
    hashes = words
    for neighbours in _get_window_neighbours(
        words, bounds, _choose_window_width(min_similarity), 0
    ):
        hashes = hashes * _HASH_MULTIPLIER + neighbours
    return mix64(hashes)


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & N_SLOTS - 1


def compute_frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Convert slot counts to log-scale levels, with 0 for counts at or below the median.

    In a large corpus many rare windows collide in every slot; the median estimates that baseline.
    """
    return (2 * np.log2(np.maximum(counts / max(np.median(counts), 1), 1))).astype(
        np.uint8
    )


def select_blocking_keys(
    words: np.ndarray, bounds: np.ndarray, min_similarity: float, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's blocking keys and their bounds. Compared spans must use the same ``levels``."""
    width = _choose_window_width(min_similarity)
    lengths = np.diff(bounds)
    hashes = hash_windows(words, bounds, min_similarity)
    word_levels = levels.take(hashes_to_slots(words)).astype(np.int16)
    # Windows centred on their rarest word rarely overlap, so preferring them yields fewer keys.
    is_off_centre = (
        np.minimum.reduce(
            [word_levels, *_get_window_neighbours(word_levels, bounds, width, 255)]
        )
        < word_levels
    )
    ranks = (
        word_levels
        + levels.take(hashes_to_slots(hashes))
        + np.int16(_OFF_CENTRE_PENALTY) * is_off_centre
    )

    # The longest possible match determines the maximum edit distance.
    max_edits = _max_match_length(lengths, min_similarity) - lengths
    ranks = np.minimum(ranks, (1 << _RANK_BITS) - 1).astype(np.uint8)
    cutoffs = _find_rank_cutoffs(ranks, bounds, width, max_edits)
    key_indices = np.flatnonzero(ranks <= cutoffs.repeat(lengths))
    return hashes.take(key_indices), np.searchsorted(key_indices, bounds)


def compute_parity_signatures(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return 256-bit parity signatures as an int64 array of shape (4, n_spans)."""
    flip_counts = np.zeros(256 * (len(bounds) - 1), np.uint8)
    np.add.at(
        flip_counts,
        get_span_indices(bounds) << 8 | words.view(np.int64) & 255,
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, 4).T


def group_within_runs(
    run_bounds: np.ndarray,
    lengths: np.ndarray,
    signatures: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Label the connected components formed by pairs that pass the length and parity filters.

    Pairs are compared within each run delimited by ``run_bounds``. Every member is compared with the
    first in its run; only those left unconnected are compared with other members of similar length.
    """

    def union_candidates(
        labels: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        lengths_a = lengths.take(a)
        lengths_b = lengths.take(b)
        max_lengths = np.maximum(lengths_a, lengths_b)
        doubled_min_edits = abs(lengths_a - lengths_b)
        for row in signatures.view(np.uint64):
            doubled_min_edits += np.bitwise_count(row.take(a) ^ row.take(b))
        is_candidate = (
            max_lengths - (doubled_min_edits >> 1)
        ) / max_lengths >= min_similarity
        return union_labels(labels, a[is_candidate], b[is_candidate])

    members = np.arange(len(lengths))
    run_ids = get_span_indices(run_bounds)
    run_starts = run_bounds[run_ids]
    labels = union_candidates(members.copy(), members, run_starts)
    is_connected = labels == labels[run_starts]
    # Partition each run into unconnected then connected members, each sorted by length.
    sort_keys = (2 * run_ids + is_connected) << 32 | lengths
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    probe_positions = np.flatnonzero(~is_connected[order])
    probes = order[probe_positions]
    key_prefixes = np.stack([2 * run_ids[probes], 2 * run_ids[probes] + 1]) << 32
    shortest = (lengths[probes] * min_similarity).astype(np.int64)
    longest = np.minimum(
        _max_match_length(lengths[probes], min_similarity), (1 << 32) - 1
    )
    cursors = np.append(
        probe_positions + 1, np.searchsorted(sort_keys, key_prefixes[1] | shortest)
    )
    probes = np.tile(probes, 2)
    ends = np.searchsorted(sort_keys, key_prefixes | longest, "right").ravel()
    while len(active := np.flatnonzero(cursors < ends)):
        probes = probes.take(active)
        cursors = cursors.take(active)
        ends = ends.take(active)
        labels = union_candidates(labels, probes, order.take(cursors))
        cursors += 1
    return labels


def _max_match_length(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum match length in words, with a tolerance so rounding cannot drop a word."""
    return (lengths / min_similarity * (1 + 1e-12)).astype(np.int64)


def _choose_window_width(min_similarity: float) -> int:
    """Return the largest width, up to three words, at which a window must survive the allowed edits."""
    return next((width for width in (3, 2) if min_similarity > width / (width + 1)), 1)


def _get_window_neighbours(
    values: np.ndarray, bounds: np.ndarray, width: int, fill_value: int
) -> list[np.ndarray]:
    """Return the neighbouring values in each window, padded with ``fill_value`` at span boundaries."""
    before = np.roll(values, 1)
    after = np.roll(values, -1)
    before[bounds[:-1]] = after[bounds[1:] - 1] = fill_value
    return [before, after][: width - 1]


def _find_rank_cutoffs(
    ranks: np.ndarray, bounds: np.ndarray, width: int, max_edits: np.ndarray
) -> np.ndarray:
    """Binary search for each span's lowest rank with more than ``max_edits`` non-overlapping windows."""
    # Pad spans to whole bytes, leaving a gap so that no window extends into the next span.
    lengths = np.diff(bounds)
    n_bytes = (lengths + width + 6) // 8
    byte_bounds = lengths_to_bounds(n_bytes)
    padded = np.full(8 * byte_bounds[-1], 255, np.uint8)
    padded[np.arange(len(ranks)) + (8 * byte_bounds - bounds)[:-1].repeat(lengths)] = (
        ranks
    )
    cutoffs = np.zeros(len(lengths), np.uint8)
    for bit in reversed(range(_RANK_BITS)):
        packed_mask = np.packbits(padded < (cutoffs + (1 << bit)).repeat(8 * n_bytes))
        counts = _count_non_overlapping(packed_mask, width, int(n_bytes.max(initial=0)))
        cutoffs[sum_spans(counts, byte_bounds) <= max_edits] += 1 << bit
    return cutoffs


def _count_non_overlapping(
    packed_mask: np.ndarray, width: int, max_span_bytes: int
) -> np.ndarray:
    """Count the set bits per byte selected by a greedy scan that skips ``width`` - 1 bits after each.

    A byte's *transition* maps the number of bits left to skip on entry to the number left on exit.
    Transitions are composed in a prefix scan whose stride doubles until it covers ``max_span_bytes``.
    """
    counts, transitions, compositions = _build_transition_tables(width)
    packed_mask = packed_mask.astype(np.intp)
    prefixes = transitions.take(packed_mask)
    for stride in 1 << np.arange(max_span_bytes.bit_length()):
        prefixes[stride:] = compositions.take(
            prefixes[:-stride] << 6 | prefixes[stride:]
        )
    packed_mask[1:] |= (prefixes[:-1] & 3) << 8
    return counts.take(packed_mask)


@cache
def _build_transition_tables(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables of counts by (bits to skip, byte), byte transitions and their compositions.

    Each transition is packed as three 2-bit values.
    """
    to_skip, byte_values = np.indices((3, 256))
    counts = np.zeros_like(byte_values)
    for bit in reversed(range(8)):
        is_selected = byte_values >> bit & (to_skip == 0)
        counts += is_selected
        to_skip = np.where(is_selected, width - 1, np.maximum(to_skip - 1, 0))
    first, second = np.indices((64, 64))
    compositions = sum(
        (second >> 2 * (first >> shift & 3) & 3) << shift for shift in (0, 2, 4)
    )
    return counts, to_skip[0] | to_skip[1] << 2 | to_skip[2] << 4, compositions
