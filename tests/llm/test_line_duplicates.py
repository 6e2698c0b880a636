"""Test line deduplication against a brute-force pairwise comparison."""

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankgauge.llm import edit_keys, line_duplicates, linking, queries, simhash
from rankgauge.llm.arrays import lengths_to_bounds, mix64
from rankgauge.llm.line_duplicates import drop_repeated_lines, edit_similarity
from rankgauge.llm.scanning import Texts
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    replace_random_words,
    generate_text,
    reference_connected_components,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

sequences = st.lists(st.integers(0, 3), min_size=1, max_size=80)


def _edit_similarity(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        row = [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    max_length = max(len(left), len(right))
    return (max_length - prev_row[-1]) / max_length


def _tokenize(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def _brute_force_deduplicate(rows):
    rows = sorted(rows)
    lines = list(
        dict.fromkeys(
            w for _, text in rows for w in map(_tokenize, text.split("\n")) if w
        )
    )
    lengths = np.array([len(line) for line in lines])
    edges, inverted_index = [], defaultdict(list)
    for i, line in enumerate(lines):
        # Each word missing from the other line costs an edit, so word overlap prunes most pairs.
        overlap = np.zeros(i, int)
        for word, count in Counter(line).items():
            overlap[inverted_index[word]] += count
            inverted_index[word].append(i)
        candidates = np.flatnonzero(overlap / np.maximum(lengths[:i], len(line)) >= 0.8)
        edges += [(i, j) for j in candidates if _edit_similarity(line, lines[j]) >= 0.8]
    unseen_representatives = {
        lines[root] for root in reference_connected_components(len(lines), edges)
    }
    for doc_id, text in rows:
        output_lines = []
        for line in text.split("\n"):
            if not _tokenize(line) or _tokenize(line) in unseen_representatives:
                unseen_representatives.discard(_tokenize(line))
                output_lines.append(line)
        yield doc_id, text.count("\n") + 1, text.count("\n") + 1 - len(
            output_lines
        ), "\n".join(output_lines)


def _make_tile_batch(groups):
    """Build a record batch with one tile per group of lines and sequential component IDs."""
    hashed_groups = [
        [Texts.of([line]).words().hashes.view(np.int64) for line in group]
        for group in groups
    ]
    tiles = [
        [
            {"component": n, "words": words, "is_later": False}
            for n, words in enumerate(group, start)
        ]
        for group, start in zip(
            hashed_groups, lengths_to_bounds(list(map(len, groups)))[:-1], strict=True
        )
    ]
    return pa.record_batch({"members": tiles})


@settings(deadline=None)
@given(sequences, sequences)
def test_bit_parallel_edit_similarity_matches_reference(left, right):
    assert edit_similarity(left, right) == _edit_similarity(left, right)


@settings(deadline=None)
@given(sequences, sequences)
def test_similarity_bounds_agree_with_exact_edit_distance(left, right):
    for other in (right, left[:3] + right[:2] + left[3:]):
        similarity = _edit_similarity(left, other)
        pair = (np.array(left), np.array(other))
        assert line_duplicates._are_similar(*pair, similarity)
        assert not line_duplicates._are_similar(*pair, np.nextafter(similarity, 2))


def test_matcher_is_built_once_and_skips_edit_distance_for_clear_cases(monkeypatch):
    line = generate_text("line", 400)
    matcher_sizes = []
    similarities = []
    variants = [
        replace_random_words(line, 1, 60),
        f"{generate_text(2, 9)} {replace_random_words(line, 2, 30)}",
        replace_random_words(line, 3, 90),
    ]

    def build_matcher_spy(members):
        matcher_sizes.append(len(members))
        return line_duplicates._build_matcher(0.8, members)

    def edit_similarity_spy(left, right):
        similarities.append(edit_similarity(left, right))
        return similarities[-1]

    monkeypatch.setattr(line_duplicates, "edit_similarity", edit_similarity_spy)
    (edges,) = linking._link_tiles(
        build_matcher_spy, [_make_tile_batch([[line, variant] for variant in variants])]
    )
    assert reference_connected_components(6, zip(*edges.to_pydict().values())) == [
        0,
        0,
        2,
        2,
        4,
        5,
    ]
    assert (matcher_sizes, similarities) == ([6], [])


def test_repeated_phrase_yields_no_duplicate_keys():
    levels = SimpleNamespace(value=np.zeros(edit_keys.N_SLOTS, np.uint8))
    *_, keys = line_duplicates._extract_line_features(
        0.8, levels, Texts.of(["on and " * 50] * 2)
    )
    assert list(map(len, keys)) == [4 * line_duplicates._KEY_BYTES] * 2


@pytest.mark.parametrize("width", [1, 2, 3])
def test_cutoff_is_lowest_rank_with_more_disjoint_ngrams_than_edits(width):
    def count_disjoint(positions):
        selected = []
        for pos in positions:
            if not selected or pos >= selected[-1] + width:
                selected.append(pos)
        return len(selected)

    rng = np.random.default_rng(0)
    spans = [
        rng.integers(0, high, n, np.uint8)
        for n in [*range(1, 70), 999]
        for high in (1, 3, 64)
    ]
    edits = rng.integers([len(s) // 2 + 1 for s in spans])
    bounds = lengths_to_bounds([*map(len, spans)])
    expected = [
        next(
            (
                rank
                for rank in range(63)
                if count_disjoint(np.flatnonzero(span <= rank)) > max_edits
            ),
            63,
        )
        for span, max_edits in zip(spans, edits, strict=True)
    ]
    actual = edit_keys._find_rank_cutoffs(np.concatenate(spans), bounds, width, edits)
    assert actual.tolist() == expected


def test_group_within_runs_agrees_with_pairwise_comparison():
    rng = np.random.default_rng(0)
    run_bounds = lengths_to_bounds([1, 2, *[4, 9] * 30, 60])
    lengths = rng.integers(4, 31, run_bounds[-1])
    signatures = rng.integers(0, 4, (4, run_bounds[-1]))

    def is_candidate(a, b):
        hamming = int(np.bitwise_count(signatures[:, a] ^ signatures[:, b]).sum())
        max_length = lengths[[a, b]].max()
        return (
            max_length - (abs(lengths[a] - lengths[b]) + hamming) // 2
        ) / max_length >= 0.8

    pairs = [
        pair for run in pairwise(run_bounds) for pair in combinations(range(*run), 2)
    ]
    candidates = [list(pair) for pair in pairs if is_candidate(*pair)]
    similar_length_pairs = [
        pair for pair in candidates if lengths[pair].min() / lengths[pair].max() >= 0.8
    ]
    labels = edit_keys.group_within_runs(run_bounds, lengths, signatures, 0.8)
    candidate_components = np.array(
        reference_connected_components(run_bounds[-1], candidates)
    )
    assert all(labels[a] == labels[b] for a, b in similar_length_pairs)
    assert np.array_equal(candidate_components[labels], candidate_components)


def test_fingerprints_match_bitwise_majority_for_any_feature_count():
    bounds = lengths_to_bounds([1, 2, 255, 256, 3, 2000])
    features = np.arange(bounds[-1], dtype=np.uint64)
    hashes = np.column_stack([mix64(~features), mix64(mix64(~features))])
    bits = np.split(np.unpackbits(hashes.view(np.uint8), axis=1), bounds[1:-1])
    expected = np.packbits([span.mean(axis=0) > 0.5 for span in bits], axis=1).view(
        np.uint64
    )
    assert np.array_equal(simhash.compute_fingerprints(features, bounds), expected)


def test_simhash_blocking_matches_pairwise_comparison():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (12, 128)).repeat(40, axis=0) ^ (
        rng.random((480, 128)) < 0.09
    )
    for row in range(0, 480, 2):
        bits[row + 1] = bits[row] ^ (rng.permutation(128) < simhash.SURE_DISTANCE)
    fingerprints = np.packbits(bits, axis=1).view(np.uint64)
    close_pairs = list(
        zip(
            *np.nonzero([simhash.are_close(fp, fingerprints) for fp in fingerprints]),
            strict=True,
        )
    )
    assert {(row, row + 1) for row in range(0, 480, 2)} <= set(close_pairs)
    labels_by_block = [
        simhash.group_by_block(fingerprints, block) for block in range(simhash.N_BLOCKS)
    ]
    edges = [edge for labels in labels_by_block for edge in enumerate(labels)]
    assert reference_connected_components(480, edges) == reference_connected_components(
        480, close_pairs
    )


@pytest.mark.parametrize(
    "min_similarity", [0.3, 0.5, 2 / 3, 0.7, 0.75, 0.76, 0.8, 0.9, 1]
)
def test_similar_sequences_are_candidates_regardless_of_ranks(min_similarity):
    rng = np.random.default_rng(0)
    levels = rng.integers(0, 40, edit_keys.N_SLOTS, np.uint8)
    for _ in range(1500):
        vocab_size = rng.choice([3, 1000])
        left = rng.integers(1, vocab_size, rng.integers(1, 30)).tolist()
        right = list(left)
        for _ in range(int(len(left) * (1 - min_similarity)) + rng.integers(2)):
            pos, (n_deleted, n_inserted) = rng.integers(len(right) + 1), rng.integers(
                2, size=2
            )
            right[pos : pos + n_deleted] = rng.integers(
                1, vocab_size, n_inserted | 1 - n_deleted
            )
        if right and _edit_similarity(left, right) >= min_similarity:
            hashes = mix64(np.array(left + right, np.uint64))
            bounds = lengths_to_bounds([len(left), len(right)])
            keys, (_, right_start, _) = edit_keys.select_blocking_keys(
                hashes, bounds, min_similarity, levels
            )
            assert set(keys[:right_start]) & set(keys[right_start:])
            run_bounds = lengths_to_bounds([2])
            signatures = edit_keys.compute_parity_signatures(hashes, bounds)
            assert not edit_keys.group_within_runs(
                run_bounds, np.diff(bounds), signatures, min_similarity
            ).any()


def test_frequency_levels_count_words_from_all_documents(spark):
    words = [f"word{n}" for n in range(3000)]
    levels = line_duplicates._broadcast_frequency_levels(
        make_texts_df(spark, list(enumerate(words * 2))), 0.8
    ).value
    assert levels[edit_keys.hashes_to_slots(Texts.of(words).words().hashes)].min() == 2


def test_drops_lines_at_edit_limit_and_keeps_lines_above_it(spark):
    rows, expected = [], []
    for length in [*range(5, 41), 100, 400]:
        line = generate_text(("line", length), length)
        indexed_words = list(enumerate(line.split(), start=1))
        with_substitutions = " ".join(
            word if pos % 5 else f"new{pos}" for pos, word in indexed_words
        )
        with_deletions = " ".join(word for pos, word in indexed_words if pos % 5)
        with_insertions = " ".join(
            word if pos % 4 else f"also {word}" for pos, word in indexed_words
        )
        over_limit = replace_random_words(line, length, length // 5 + 1)
        rows.append(
            (
                length,
                "\n".join(
                    [
                        line,
                        with_substitutions,
                        with_deletions,
                        with_insertions,
                        over_limit,
                    ]
                ),
            )
        )
        expected.append((length, f"{line}\n{over_limit}"))
    assert_same_rows(
        drop_repeated_lines(make_texts_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_many_lines_near_similarity_threshold_match_brute_force(spark, as_if_huge):
    passage = generate_text("passage", 20)
    rows = [
        (n, f"{replace_random_words(passage, n, 1 + n % 4)} {generate_text(n, n % 5)}")
        for n in range(150)
    ]
    deduplicated = drop_repeated_lines(make_texts_df(spark, rows))
    assert_same_rows(
        deduplicated.select("doc_id", "n_lines", "n_removed", "text"),
        _brute_force_deduplicate(rows),
    )


def test_deduplicates_hot_key_in_split_cell(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "_CELL_BYTES", 40_000)
    rows = [(n, generate_text(n, 10)) for n in range(100)]
    variants = [(100 + n, replace_random_words(text, n, 2)) for n, text in rows]
    hot_key_rows = [(n, f"{generate_text('notice', 4)} {n}") for n in range(200, 2700)]
    deduplicated = drop_repeated_lines(
        make_texts_df(spark, rows + variants + hot_key_rows).repartition(8)
    )
    assert_same_rows(
        deduplicated.where("n_removed = 0").select("doc_id", "text"),
        [*rows, hot_key_rows[0]],
    )


def test_frequent_lines_variants_and_reordered_words_match_brute_force(
    spark, as_if_huge
):
    notice = generate_text("notice", 30)
    tokens = generate_text("shuffled", 12).split()
    rows = []
    for n in range(90):
        rotated = " ".join(tokens[n % 12 :] + tokens[: n % 12])
        lines = [
            "Cookie policy!",
            generate_text(n, 9),
            "",
            replace_random_words(notice, n, n % 4),
            "---",
            rotated,
        ]
        rows.append((n * 37 % 101, "\n".join([*lines, lines[1].upper()])))
    deduplicated = drop_repeated_lines(make_texts_df(spark, rows))
    expected = list(_brute_force_deduplicate(rows))
    assert_same_rows(
        deduplicated.select("doc_id", "n_lines", "n_removed", "text"), expected
    )
    counts_by_length = Counter(
        len(line.split()) for *_, text in expected for line in text.split("\n")
    )
    assert (counts_by_length[2], counts_by_length[9], counts_by_length[1]) == (
        1,
        90,
        90,
    )
    assert counts_by_length[30] < 30


def test_handles_edge_case_rows(spark):
    long_line = generate_text("long", 20_000)
    repeated_lines = "\n".join(["again"] * 100_000)
    cases = [
        (None, "no id\nshared", "no id\nshared", 0),
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "Shared.", "", 1),
        (4, "twice\r\nshared", "twice\r", 1),
        (4, "twice\r\nshared", "twice\r", 1),
        (4, "shared\nother text", "other text", 1),
        (5, long_line, long_line, 0),
        (6, replace_random_words(long_line, 1, 5) + "\nend", "end", 1),
        (7, repeated_lines, "again", 99_999),
    ]
    documents = with_clashing_columns(
        make_texts_df(spark, [case[:2] for case in cases]), "n_removed"
    )
    deduplicated = drop_repeated_lines(documents).collect()
    expected = [(doc_id, text, n_removed) for doc_id, _, text, n_removed in cases]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed) for row in deduplicated], expected
    )
    assert_clashing_columns_preserved(deduplicated)


def test_handles_empty_input_and_lines_without_words(spark):
    assert drop_repeated_lines(make_texts_df(spark, [])).collect() == []
    assert drop_repeated_lines(make_texts_df(spark, [(1, "?\n?")])).collect() == [
        (1, "?\n?", 2, 0)
    ]


def test_sample_documents_match_brute_force(spark, sample, on_sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(on_sample["deduplicated_lines"], _brute_force_deduplicate(rows))
