"""Check p-values, paired tests and rank correlations against known and brute-force results."""

import math
import random
from itertools import combinations, permutations, product

import numpy as np
import pytest

from rankgauge.functions import distributions
from rankgauge.metric import Metric
from rankgauge.operators.correlation import correlate_metrics
from rankgauge.operators.resampling import (
    compute_bootstrap_intervals,
    run_randomization_tests,
)
from rankgauge.operators.signed_rank import SINGLE_BAND_LIMIT, signed_rank_tests
from rankgauge.operators.significance import (
    SIGNIFICANCE_COLUMNS,
    compare_systems,
    count_significant_after_bonferroni,
    with_required_sample_size,
    with_significance_flags,
)
from rankgauge.workspace import create_dataframe
from tests.support import brute_force
from tests.support.builders import by_topic, make_scores_df
from tests.support.compare import assert_same_rows, collect_rows


def _make_scores_with_differences(spark, cases):
    """Build scores with one metric per case, where run a minus run b gives its differences."""
    return make_scores_df(
        spark,
        {
            name: {"a": by_topic(d), "b": by_topic([0] * len(d))}
            for name, d in cases.items()
        },
    )


def test_normal_p_values_are_accurate_in_extreme_tails(spark):
    z_scores = [0.0, -0.3, 1.96, 2.999, 3.0, 4.5, 8.0, 20.0, 37.0, math.inf]
    df = create_dataframe(spark, [(z,) for z in z_scores], "z double")
    for z, p in collect_rows(df.select("z", distributions.normal_two_sided("z"))):
        assert p == pytest.approx(2 * brute_force.normal_sf(abs(z)), rel=1e-11, abs=0)


def test_student_t_p_values_are_accurate_across_degrees_of_freedom(spark):
    cases = list(
        product(
            [0.0, -0.02, 1.0, 2.04, 3.5, 7.0, 1e9], [1, 2, 3, 4, 49, 500, 501, 2000]
        )
    )
    expected = [(t, dof, brute_force.student_t_two_sided_p(t, dof)) for t, dof in cases]
    expected += [(2.0, 10**12, 2 * brute_force.normal_sf(2.0)), (-math.inf, 900, 0.0)]
    expected += [(None, 5, None), (1.0, 0, None), (1.0, None, None)]
    df = create_dataframe(
        spark, [row[:2] for row in expected], "t double, freedom long"
    )
    p_values_df = df.withColumn("p", distributions.student_two_sided("t", "freedom"))
    assert_same_rows(p_values_df, expected, tolerance=1e-11)


def test_exact_distributions_match_enumeration(spark):
    weights = [2, 5, 5, 8, 11]
    sums = [sum(subset) for size in range(6) for subset in combinations(weights, size)]
    inversions = [
        sum(a > b for a, b in combinations(order, 2))
        for order in permutations(range(6))
    ]
    cdf_df = (
        spark.range(32)
        .withColumn("shares", distributions.subset_sum_pmf(f"array{tuple(weights)}"))
        .select(
            "id",
            distributions.cdf_from_pmf("shares", "id"),
            distributions.inversion_count_cdf("6", "id"),
        )
    )
    expected = [
        (
            bound,
            np.mean(np.array(sums) <= bound),
            np.mean(np.array(inversions) <= bound),
        )
        for bound in range(32)
    ]
    assert_same_rows(cdf_df, expected)


def test_paired_tests_match_known_values(spark):
    cases = {
        "exact": [0.1, 0.2, -0.05, 0.3, 0.15, 0.25],
        "all zero": [0, 0, 0],
        "constant": [-0.1, -0.1, -0.1],
        "one topic": [0.4],
    }
    result_df = with_significance_flags(
        compare_systems(_make_scores_with_differences(spark, cases))
    )
    assert_same_rows(
        result_df.select("metric", *SIGNIFICANCE_COLUMNS),
        [
            ("exact", 3.123581, 0.026146, True, 1, 0.0625, False),
            ("all zero", None, None, False, None, None, False),
            ("constant", -math.inf, 0, True, 0, 0.25, False),
            ("one topic", None, None, False, 0, 1, False),
        ],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "single_band_limit", [SINGLE_BAND_LIMIT, 0], ids=["one band", "banded"]
)
def test_signed_rank_matches_reference_around_exact_test_thresholds(
    spark, single_band_limit
):
    rng = random.Random(5)
    samplers = {
        "untied": lambda: rng.uniform(-1, 1.3),
        "tied": lambda: rng.choice([-0.2, -0.1, 0.1, 0.2, 0.3]),
        "zeros": lambda: rng.choice([0, 1, 1]) * rng.uniform(-1, 1),
        "crowded": lambda: rng.randrange(-40, 60) * 1e-7,
    }
    cases = {
        f"{kind} {n}": [round(sampler(), 12) for _ in range(n)]
        for (kind, sampler), n in product(samplers.items(), [2, 7, 13, 14, 50, 51, 400])
    }
    result_df = signed_rank_tests(
        _make_scores_with_differences(spark, cases), single_band_limit
    )
    expected = {name: brute_force.PairTests(diffs) for name, diffs in cases.items()}
    assert_same_rows(
        result_df.select("metric", "w_plus", "w_stat", "w_p", "w_p_greater"),
        [
            (name, t.w_plus, t.w_stat, t.w_p, t.w_p_greater)
            for name, t in expected.items()
        ],
    )


def test_known_p_values_on_fifty_topics(spark):
    expected = [
        (2.039063, 450, 0.046857, 0.070826),
        (1.954467, 374, 0.056365, 0.010262),
        (-0.02203, 636, 0.982513, 0.992367),
    ]
    df = create_dataframe(spark, [row[:2] for row in expected], "t double, w int")
    p_values_df = df.withColumn(
        "pmf", distributions.subset_sum_pmf("sequence(1, 50)")
    ).select(
        "t",
        "w",
        distributions.student_two_sided("t", "49"),
        2 * distributions.cdf_from_pmf("pmf", "w"),
    )
    assert_same_rows(p_values_df, expected, tolerance=1e-6)


def test_required_sample_size_achieves_target_power(spark):
    comparisons_df = create_dataframe(
        spark, [(5.0, 100), (-2.0, 100)], "t_stat double, n_topics long"
    )
    rng = np.random.default_rng(3)
    for _, _, effect_size, n in collect_rows(with_required_sample_size(comparisons_df)):
        samples = rng.normal(effect_size, 1, (4000, n))
        t_stats = samples.mean(axis=1) / samples.std(axis=1, ddof=1) * math.sqrt(n)
        is_significant = [
            brute_force.student_t_two_sided_p(t, n - 1) < 0.05 for t in t_stats
        ]
        assert np.mean(is_significant) == pytest.approx(0.8, abs=0.03)


def test_bonferroni_counts_are_zero_for_single_system(spark):
    comparisons_df = compare_systems(
        make_scores_df(spark, {"P@1": {"only": by_topic([1, 0])}})
    )
    counts_df = count_significant_after_bonferroni(comparisons_df, [Metric("P", 1)])
    assert collect_rows(counts_df) == [("P@1", 0, None, 0, 0.0, 0, 0.0)]


def _compute_correlations(spark, score_vectors):
    metrics = [Metric("P", depth) for depth in range(1, len(score_vectors) + 1)]
    scores = {
        metric.label: {f"run{n}": {"t": value} for n, value in enumerate(values)}
        for metric, values in zip(metrics, score_vectors, strict=True)
    }
    correlations_df = correlate_metrics(
        make_scores_df(spark, scores), combinations(metrics, 2)
    )
    output_columns = ["spearman", "spearman_p", "kendall_tau", "kendall_p"]
    return collect_rows(
        correlations_df.orderBy("metric_a", "metric_b").select(output_columns)
    )


def test_correlations_match_known_values(spark):
    untied = [[1, 2, 3, 4, 5], [2, 1, 4, 3, 5]]
    tied = [[1, 2, 2, 4, 5], [1, 3, 2, 4, 4]]
    correlations = _compute_correlations(spark, untied + tied)
    assert correlations[0] == pytest.approx((0.8, 0.104088, 0.6, 0.233333), abs=1e-6)
    assert correlations[-1] == pytest.approx(
        (0.947368, 0.014380, 0.888889, 0.037356), abs=1e-6
    )


@pytest.mark.parametrize("n_systems", [1, 2, 3, 33, 34, 130])
def test_correlations_with_and_without_ties(spark, n_systems):
    rng = random.Random(n_systems)
    ascending = list(range(n_systems))
    score_vectors = [
        ascending,
        ascending[::-1],
        ascending[1::-1] + ascending[2:],
        rng.sample(ascending, n_systems),
        rng.choices(range(4), k=n_systems),
        rng.choices(range(9), k=n_systems),
        [0.3 + 1e-16 * (n % 2) for n in ascending],
    ]
    expected = [
        brute_force.RankCorrelation(x, y).shown
        for x, y in combinations(score_vectors, 2)
    ]
    assert _compute_correlations(spark, score_vectors) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


@pytest.fixture(scope="module")
def many_topics():
    rng = np.random.default_rng(2)
    return {run: rng.beta(1, 3, 1200).round(12) for run in "ab"}


def test_bootstrap_over_multiple_blocks_is_accurate_and_deterministic(
    spark, many_topics
):
    scores_df = make_scores_df(
        spark, {"m": {run: by_topic(v) for run, v in many_topics.items()}}
    )
    intervals, repartitioned_intervals = (
        sorted(
            collect_rows(compute_bootstrap_intervals(df, seed=4, topics_per_block=300))
        )
        for df in (scores_df, scores_df.repartition(5))
    )
    assert [row[4:] for row in intervals] == [
        row[4:] for row in repartitioned_intervals
    ]
    for (*_, mean, low, high), values in zip(
        intervals, many_topics.values(), strict=True
    ):
        std_error = values.std() / math.sqrt(len(values))
        assert (mean - low, high - mean) == pytest.approx(
            [1.96 * std_error] * 2, abs=std_error / 5
        )


def test_randomization_over_multiple_blocks_is_accurate_and_deterministic(
    spark, many_topics
):
    scores_df = make_scores_df(
        spark, {"m": {run: by_topic(v) for run, v in many_topics.items()}}
    )
    p_value, repartitioned_p_value = (
        run_randomization_tests(df, seed=4, topics_per_block=300).first().p_value
        for df in (scores_df, scores_df.repartition(5))
    )
    diffs = many_topics["a"] - many_topics["b"]
    assert p_value == repartitioned_p_value
    z = abs(diffs.sum()) / np.linalg.norm(diffs)
    assert p_value == pytest.approx(2 * brute_force.normal_sf(z), abs=0.015)
