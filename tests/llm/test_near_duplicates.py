"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rankgauge.llm import hyperminhash, linking, queries
from rankgauge.llm.arrays import lengths_to_bounds
from rankgauge.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    replace_random_words,
    generate_text,
    reference_connected_components,
    make_texts_df,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_same_rows


def _brute_force_deduplicate(rows, n, threshold):
    ids, texts = zip(*sorted(rows))
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + n])
                for i in range(max(len(tokens) - n + 1, bool(tokens)))
            }
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if min(len(a), len(b)) > 0.7 * max(len(a), len(b))
        and (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(len(ids), edges)
    return [
        (ids[i], len(shingle_sets[i]), ids[root], root == i)
        for i, root in enumerate(roots)
    ]


def _build_sketches(*hash_sets):
    hashes = np.concatenate([np.sort(hash_set) for hash_set in hash_sets])
    return hyperminhash.sketch(hashes, lengths_to_bounds(list(map(len, hash_sets))))


@pytest.mark.parametrize("size", [30, 600, 30_000])
def test_jaccard_estimate_is_unbiased(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(100):
        hashes = rng.integers(0, 2**64, size * 4 // 3, np.uint64)
        registers = _build_sketches(hashes[:size], hashes[-size:])
        sizes = np.array([size])
        estimate, _ = hyperminhash.estimate_jaccard(
            registers[0], size, registers[1:], sizes
        )
        estimates.append(estimate[0])
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.012)


@pytest.mark.parametrize("size", [100, 5000])
def test_collision_correction_removes_bias_for_disjoint_sets(size):
    registers = _build_sketches(
        *np.random.default_rng(1).integers(0, 2**64, (400, size), np.uint64)
    )
    sizes = np.full(200, size)
    probes, candidates = np.split(registers, 2)
    estimates = [
        hyperminhash.estimate_jaccard(probe, size, candidates, sizes)
        for probe in probes
    ]
    excess_collisions = np.mean([estimate * buckets for estimate, buckets in estimates])
    assert (
        abs(excess_collisions) < 0.2 * hyperminhash.expected_collisions(size, sizes)[0]
    )


def test_groups_match_brute_force_for_borderline_chained_and_short_texts(
    spark, as_if_huge
):
    base = generate_text("base", 150)
    chain_words = words("chain", 400)
    boundary_words = words("edge", 22)
    texts = [replace_random_words(base, n, 1 + n % 7) for n in range(260)] + [
        base.upper()
    ] * 40
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text('quoted', 80)} {generate_text(n, 2 + n % 30)}"
        for n in range(90)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    texts += [
        None,
        "",
        " \t",
        "a",
        "A\n",
        "a b",
        "a\x0bb",
        "a\xa0b",
        "É",
        "é",
        "a a a",
        "a a a a",
    ]
    rows = [(n * 37 % 1009, text) for n, text in enumerate(texts)]
    groups = group_near_duplicates(make_texts_df(spark, rows), 3, 0.85)
    assert_same_rows(
        groups.drop("document"), _brute_force_deduplicate(rows, 3, Fraction(85, 100))
    )


def test_hot_groups_skip_pairwise_comparison(spark, monkeypatch):
    probe_counts = []
    original_compare = linking._compare

    def compare_spy(members, *args):
        probe_counts.append(members.where("is_probe").count())
        return original_compare(members, *args)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    base = generate_text("base", 200)
    texts = [base, *(replace_random_words(base, n, 1) for n in range(300))]
    texts += [
        f"{generate_text('quoted', 150)} {generate_text(n, 40)}" for n in range(300)
    ]
    groups = group_near_duplicates(make_texts_df(spark, enumerate(texts)))
    assert groups.where("kept").count() == 301
    assert probe_counts[1] == 0


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    long_text = generate_text("long", 120_000)
    text = generate_text("text", 50)
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (4, long_text),
        (6, text),
        (None, "no id at all"),
    ]
    expected.append((7, generate_text("other", 50)))
    duplicates = [
        (5, replace_random_words(long_text, 1, 100)),
        (6, text),
        (7, text),
        (8, "No id at all"),
    ]
    documents = with_clashing_columns(
        make_texts_df(spark, expected + duplicates), "kept", "digest"
    )
    deduplicated_rows = drop_near_duplicates(documents).collect()
    assert_same_rows([row[:2] for row in deduplicated_rows], expected)
    assert_clashing_columns_preserved(deduplicated_rows)


def test_sample_groups_match_brute_force(spark, sample, on_sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = _brute_force_deduplicate(rows, 3, Fraction(85, 100))
    assert_same_rows(on_sample["near_duplicate_groups"], expected)
