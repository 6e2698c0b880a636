"""Check queries with no SQL equivalent against Python references built on SQL-computed scores."""

import math
import statistics
from itertools import combinations, permutations, product

import numpy as np
import pytest

from rankgauge.metric import ALL_METRICS, DEPTHS
from rankgauge.queries import differences, effectiveness
from rankgauge.queries.catalog import all_queries
from rankgauge.queries.file_jobs_sql import REPAIRED_FILES_CTES
from rankgauge.queries.inputs_sql import (
    ASSESSMENT_CTES,
    FILE_SOURCE_CTES,
    WITH_SCORED_TABLES,
)
from tests.support import brute_force
from tests.support.brute_force import (
    PairTests,
    compute_rank_correlation,
    means,
    pair_tests,
    six,
    under,
)
from tests.support.compare import assert_same_rows, collect_rows

METRIC_LABELS = sorted(metric.label for metric in ALL_METRICS)
MAP = "MAP@1000"

EXPECTED_ROWS = {}


def expected_of_query(function):
    """Register a function that computes the expected rows for the query of the same name."""
    EXPECTED_ROWS[function.__name__] = function
    return function


@expected_of_query
def spearman_between_metrics(campaign):
    for pair in combinations(METRIC_LABELS, 2):
        correlation = compute_rank_correlation(campaign.scores, *pair)
        yield *pair, len(correlation.x), six(correlation.spearman), six(
            correlation.spearman_p
        )


@expected_of_query
def kendall_between_metrics(campaign):
    for pair in combinations(METRIC_LABELS, 2):
        correlation = compute_rank_correlation(campaign.scores, *pair)
        yield *pair, correlation.concordant, correlation.discordant, *correlation.shown[
            2:
        ]


@expected_of_query
def same_depth_correlation(campaign):
    for k, (a, b) in product(DEPTHS, combinations(["P", "MAP", "nDCG"], 2)):
        yield f"{a}@{k} vs {b}@{k}", k, *compute_rank_correlation(
            campaign.scores, f"{a}@{k}", f"{b}@{k}"
        ).shown


@expected_of_query
def base_metric_correlation(campaign):
    for metric in set(METRIC_LABELS) - {MAP}:
        yield f"{MAP} vs {metric}", *compute_rank_correlation(
            campaign.scores, MAP, metric
        ).shown


@expected_of_query
def paired_t_test(campaign):
    for pair, test in pair_tests(campaign.scores[MAP]).items():
        yield *pair, len(test.differences), six(test.t_stat), six(test.t_p)


@expected_of_query
def wilcoxon_test(campaign):
    for pair, test in pair_tests(campaign.scores[MAP]).items():
        yield *pair, len(test.differences), len(test.nonzero), test.w_stat, six(
            test.w_p
        )


@expected_of_query
def pairwise_significance(campaign):
    return [
        (*pair, *test.verdicts)
        for pair, test in pair_tests(campaign.scores[MAP]).items()
    ]


@expected_of_query
def significant_pairs(campaign):
    for pair, test in pair_tests(campaign.scores[MAP]).items():
        if under(test.t_p):
            yield "t", *pair, six(test.t_stat), six(test.t_p)
        if under(test.w_p):
            yield "wilcoxon", *pair, test.w_stat, six(test.w_p)


@expected_of_query
def p_value_matrix(campaign):
    yield from ((run, run, 1.0, 1.0) for run in campaign.scores[MAP])
    for pair, test in pair_tests(campaign.scores[MAP]).items():
        for ordered_pair in permutations(pair):
            yield *ordered_pair, six(test.t_p), (
                1.0 if test.w_p is None else six(test.w_p)
            )


@expected_of_query
def bonferroni_significance(campaign):
    tests = pair_tests(campaign.scores[MAP])

    def apply_correction(p):
        return (
            (None, False)
            if p is None
            else (six(min(1, p * len(tests))), p <= 0.05 / len(tests))
        )

    for pair, test in tests.items():
        yield *pair, six(test.t_stat), *apply_correction(
            test.t_p
        ), test.w_stat, *apply_correction(test.w_p)


def _count_significant_pairs(tests, is_significant, decimals):
    for attr_name in ("t_p", "w_p"):
        p_values = [getattr(test, attr_name) for test in tests.values()]
        count = sum(p is not None and is_significant(p) for p in p_values)
        yield from (count, round(100 * count / max(len(tests), 1), decimals))


@expected_of_query
def bonferroni_summary(campaign):
    for metric in METRIC_LABELS:
        tests = pair_tests(campaign.scores[metric])
        alpha = 0.05 / len(tests) if tests else None
        yield metric, len(tests), alpha, *_count_significant_pairs(
            tests, lambda p, alpha=alpha: p <= alpha, 2
        )


def _uncorrected_counts(scores):
    for metric in METRIC_LABELS:
        tests = pair_tests(scores[metric])
        yield metric, len(tests), *_count_significant_pairs(tests, under, 1)


@expected_of_query
def significance_report(campaign):
    return _uncorrected_counts(campaign.scores_from(FILE_SOURCE_CTES))


@expected_of_query
def significance_sweep(campaign):
    return _uncorrected_counts(campaign.scores)


@expected_of_query
def stepwise_significance(campaign):
    tests = pair_tests(campaign.scores[MAP])
    ranked_p_values = list(
        enumerate(sorted(t.t_p for t in tests.values() if t.t_p is not None))
    )
    for pair, test in tests.items():
        if test.t_p is None:
            yield *pair, None, None, None
        else:
            holm = max(
                p * (len(tests) - i) for i, p in ranked_p_values if p <= test.t_p
            )
            fdr = min(
                p * len(tests) / (i + 1) for i, p in ranked_p_values if p >= test.t_p
            )
            yield *pair, six(test.t_p), six(min(holm, 1)), six(min(fdr, 1))


@expected_of_query
def one_sided_significance(campaign):
    for pair in permutations(campaign.scores[MAP], 2):
        test = PairTests(brute_force.differences(campaign.scores[MAP], *pair))
        t_p = test.t_p
        if t_p is not None:
            t_p = t_p / 2 if test.t_stat > 0 else 1 - t_p / 2
        wilcoxon_result = test.w_plus, six(test.w_p_greater), under(test.w_p_greater)
        yield *pair, six(test.t_stat), six(t_p), under(t_p), *wilcoxon_result


@expected_of_query
def topics_needed(campaign):
    z_alpha, z_beta = map(statistics.NormalDist().inv_cdf, [0.975, 0.8])
    for pair, test in pair_tests(campaign.scores[MAP]).items():
        n_topics = len(test.differences)
        effect_size = None
        n_required = None
        if test.t_stat is not None:
            effect_size = test.t_stat / math.sqrt(n_topics)
        if effect_size and abs(effect_size) > 3e-6:
            n_required = math.ceil(
                ((z_alpha + z_beta) / effect_size) ** 2 + z_alpha**2 / 2
            )
        yield *pair, n_topics, effect_size, n_required


@expected_of_query
def significance_from_saved_matrices(campaign):
    for metric in ("P@10", "MAP@10", "nDCG@10"):
        for pair, test in pair_tests(campaign.scores[metric]).items():
            yield metric, *pair, len(test.differences), *test.verdicts


@expected_of_query
def significance_tiers(campaign):
    return brute_force.compute_tiers(campaign.scores[MAP])


@expected_of_query
def repair_and_evaluate_campaign(campaign):
    scores = campaign.scores_from(f"{REPAIRED_FILES_CTES}, results AS (FROM repaired)")
    provenance_sql = (
        f"WITH {REPAIRED_FILES_CTES} SELECT DISTINCT run_id, from_backup FROM repaired"
    )
    from_backup = dict(campaign.sql(provenance_sql).fetchall())
    metric_means = [means(scores[metric]) for metric in ("P@10", MAP, "nDCG@10")]
    winners = [winner for winner, _ in brute_force.significant_wins(scores[MAP])]
    leaderboard = sorted(
        scores[MAP], key=lambda run: (-round(metric_means[1][run], 12), run)
    )
    for rank, run in enumerate(leaderboard, start=1):
        values = [run_means[run] for run_means in metric_means]
        yield run, from_backup[run], len(
            scores[MAP][run]
        ), *values, rank, winners.count(run)


@expected_of_query
def system_strengths(campaign):
    scores = campaign.scores[MAP]
    runs = sorted(scores)
    wins = np.zeros((len(runs), len(runs)))
    for (i, a), (j, b) in permutations(enumerate(runs), 2):
        common_topics = scores[a].keys() & scores[b].keys()
        margins = [
            round(scores[a][topic], 12) - round(scores[b][topic], 12)
            for topic in common_topics
        ]
        wins[i, j] = sum((np.sign(margin) + 1) / 2 for margin in [*margins, 0])
    strengths = np.ones(len(runs))
    for _ in range(20_000 if len(runs) > 1 else 0):
        weighted_comparisons = (wins + wins.T) / np.add.outer(strengths, strengths)
        strengths = wins.sum(axis=1) / weighted_comparisons.sum(axis=1)
        strengths /= strengths.sum()
    return zip(runs, wins.sum(axis=1), strengths, strict=True)


@expected_of_query
def representative_topics(campaign):
    scores, selected = campaign.scores[MAP], []
    full_means = means(scores)
    topics = {topic for run_scores in scores.values() for topic in run_scores}

    def squared_error(subset):
        subset_scores = {
            run: [scores[run][t] for t in subset if t in scores[run]] or [0]
            for run in scores
        }
        return round(
            sum(
                (statistics.fmean(subset_scores[run]) - full_means[run]) ** 2
                for run in scores
            ),
            12,
        )

    for step in range(1, min(10, len(topics)) + 1):
        min_error, topic = min(
            (squared_error([*selected, topic]), topic)
            for topic in topics - set(selected)
        )
        selected.append(topic)
        yield step, topic, min_error


@expected_of_query
def impute_missing_scores(campaign):
    cells = campaign.sql(
        f"{WITH_SCORED_TABLES} SELECT run_id, topic_id, ap FROM aps WHERE r > 0"
    )
    observed = {(run, topic): ap for run, topic, ap in cells.fetchall()}
    runs, topics = (sorted({cell[axis] for cell in observed}) for axis in (0, 1))
    effect_indices = {
        (run, topic): [i, len(runs) + j]
        for (i, run), (j, topic) in product(enumerate(runs), enumerate(topics))
    }
    mean = statistics.fmean(observed.values() or [0])
    normal_matrix = np.eye(len(runs) + len(topics))
    rhs = np.zeros(len(runs) + len(topics))
    for cell, ap in observed.items():
        normal_matrix[np.ix_(effect_indices[cell], effect_indices[cell])] += 1
        rhs[effect_indices[cell]] += ap - mean
    effects = np.linalg.solve(normal_matrix, rhs)
    for cell in effect_indices.keys() - observed.keys():
        yield *cell, np.clip(mean + effects[effect_indices[cell]].sum(), 0, 1)


@expected_of_query
def relevance_calibration(campaign):
    examples = campaign.sql(
        f"""{WITH_SCORED_TABLES} SELECT run_id, list([1, ln(pos), (grade > 0)::DOUBLE]) FROM ranked
        WHERE judged AND pos <= 1000 GROUP BY ALL"""
    )
    for run, rows in examples.fetchall():
        design = np.array(rows)[:, :2]
        labels = np.array(rows)[:, 2]
        # Newton steps with a fixed upper bound on the Hessian converge slowly but cannot overshoot.
        inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
        weights = np.zeros(2)
        step = np.ones(2)
        while np.abs(step).max() > 1e-14:
            step = inv_hessian_bound @ (
                design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) + weights
            )
            weights -= step
        for pos in DEPTHS:
            yield run, pos, len(rows), 1 / (1 + math.exp(-weights @ [1, math.log(pos)]))


@expected_of_query
def consensus_judgments(campaign):
    votes = {}
    for assessor, *doc_key, vote in campaign.sql(
        f"WITH {ASSESSMENT_CTES} FROM votes"
    ).fetchall():
        votes.setdefault(tuple(doc_key), {})[assessor] = vote > 0
    posteriors = {
        doc_key: np.mean(list(doc_votes.values()))
        for doc_key, doc_votes in votes.items()
    }
    for _ in range(20):
        prior, confusion_matrices = np.mean(list(posteriors.values())), {}
        for doc_key, doc_votes in votes.items():
            for assessor, voted_relevant in doc_votes.items():
                class_probs = [1 - posteriors[doc_key], posteriors[doc_key]]
                confusion_matrices.setdefault(assessor, np.ones((2, 2)))[
                    int(voted_relevant)
                ] += class_probs
        rates = {
            assessor: matrix / matrix.sum(axis=0)
            for assessor, matrix in confusion_matrices.items()
        }
        for doc_key, doc_votes in votes.items():
            lik_neg, lik_pos = np.prod(
                [rates[assessor][int(vote)] for assessor, vote in doc_votes.items()],
                axis=0,
            )
            posteriors[doc_key] = (
                prior * lik_pos / (prior * lik_pos + (1 - prior) * lik_neg)
            )
    return [
        (*doc_key, len(votes[doc_key]), p, int(round(p, 9) > 0.5))
        for doc_key, p in posteriors.items()
    ]


@expected_of_query
def score_variance_analysis(campaign):
    for metric, scores_by_run in campaign.scores.items():
        cells = [
            (run, *cell)
            for run, run_scores in scores_by_run.items()
            for cell in run_scores.items()
        ]
        runs, topics, values = zip(*cells, strict=True)
        run_dummies, topic_dummies = (
            np.equal.outer(ids, list(set(ids))) * 1.0 for ids in (runs, topics)
        )
        designs = (
            np.ones((len(values), 1)),
            topic_dummies,
            np.hstack([topic_dummies, run_dummies]),
        )
        fits = [np.linalg.lstsq(design, values, rcond=1e-9) for design in designs]
        ss_total, ss_within, ss_resid = (
            np.sum((x @ fit[0] - values) ** 2) for x, fit in zip(designs, fits)
        )
        dof_runs, dof_resid = fits[2][2] - fits[1][2], len(values) - fits[2][2]
        f_stat = (ss_within - ss_resid) / dof_runs / (ss_resid / dof_resid)

        def integrate_beta(upper_limit):
            angles = (np.arange(200_000) + 0.5) / 200_000 * upper_limit
            return upper_limit * np.sum(
                np.sin(angles) ** (dof_resid - 1) * np.cos(angles) ** (dof_runs - 1)
            )

        p_value = integrate_beta(
            np.arcsin(np.sqrt(ss_resid / ss_within))
        ) / integrate_beta(np.pi / 2)
        shares = np.round(
            [
                1 - ss_within / ss_total,
                (ss_within - ss_resid) / ss_total,
                ss_resid / ss_total,
            ],
            6,
        )
        yield metric, len(values), *shares, dof_runs, dof_resid, *np.round(
            [f_stat, p_value], 6
        )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_matches_brute_force(campaign, answers, name):
    _, rows = answers[name].result()
    assert_same_rows(rows, EXPECTED_ROWS[name](campaign))


def test_sampled_scores_match_reference_without_duplicate_rankings(spark, campaign):
    scores = campaign.scores["P@10"]
    sample = collect_rows(effectiveness.sample_topic_scores(spark, campaign.folder))
    assert (
        len({row[:2] for row in sample})
        == len(sample)
        == min(15, sum(map(len, scores.values())))
    )
    assert all(value == scores[run][topic] for run, topic, value in sample)


def test_bootstrap_intervals_approximate_numpy_resampling(spark, campaign):
    scores = campaign.scores[MAP]
    rng = np.random.default_rng(1)
    intervals = collect_rows(
        differences.bootstrap_map_intervals(spark, campaign.folder)
    )
    assert sorted(row[0] for row in intervals) == sorted(scores)
    for run, n_topics, mean, *bounds in intervals:
        values = np.array(list(scores[run].values()))
        resampled_means = rng.choice(values, (20_000, len(values))).mean(axis=1)
        std_error = values.std(ddof=1) / math.sqrt(n_topics) if n_topics > 1 else 0
        assert (n_topics, mean) == (len(values), pytest.approx(values.mean()))
        assert bounds == pytest.approx(
            np.percentile(resampled_means, [2.5, 97.5]), abs=std_error / 2 + 1e-12
        )


def test_randomization_p_values_approximate_numpy_sign_flipping(spark, campaign):
    scores = campaign.scores[MAP]
    rng = np.random.default_rng(1)
    signs = rng.choice([-1.0, 1.0], (60_000, max(map(len, scores.values()), default=0)))
    tests = collect_rows(differences.randomization_test(spark, campaign.folder))
    assert sorted(row[:2] for row in tests) == list(combinations(sorted(scores), 2))
    for run_a, run_b, n_topics, mean, p_value in tests:
        diffs = np.array(brute_force.differences(scores, run_a, run_b))
        assert n_topics == len(diffs)
        if n_topics:
            expected_p = np.mean(
                np.abs(signs[:, :n_topics] @ diffs) >= abs(diffs.sum()) - 1e-13
            )
            assert (mean, p_value) == (
                pytest.approx(diffs.mean()),
                pytest.approx(expected_p, abs=0.02),
            )
            assert diffs.any() or p_value == 1
        else:
            assert (mean, p_value) == (None, None)


def test_approx_run_profile_is_within_error_bounds(spark, campaign):
    exact = campaign.sql(
        f"{WITH_SCORED_TABLES} SELECT run_id, count(DISTINCT doc_id), list(score) FROM valid GROUP BY 1"
    )
    profiles = sorted(
        collect_rows(all_queries()["approx_run_profile"](spark, campaign.folder))
    )
    for profile, (run, n_documents, scores) in zip(
        profiles, sorted(exact.fetchall()), strict=True
    ):
        assert profile[:3] == (
            run,
            len(scores),
            pytest.approx(n_documents, rel=0.05, abs=2),
        )
        for quantile, estimate in zip([0.05, 0.5, 0.95], profile[3:], strict=True):
            assert estimate in scores
            assert np.mean(np.array(scores) < estimate) <= quantile + 0.01
            assert np.mean(np.array(scores) <= estimate) >= quantile - 0.01


def test_approx_run_overlap_is_close_to_exact_jaccard(spark, campaign):
    run_results = campaign.sql(
        f"{WITH_SCORED_TABLES} SELECT run_id, list(row(topic_id, doc_id)) FROM valid GROUP BY ALL"
    )
    result_sets = {run: set(results) for run, results in run_results.fetchall()}
    exact = [
        (
            a,
            b,
            len(result_sets[a] & result_sets[b]) / len(result_sets[a] | result_sets[b]),
        )
        for a, b in combinations(sorted(result_sets), 2)
    ]
    estimates = all_queries()["approx_run_overlap"](spark, campaign.folder)
    assert_same_rows(estimates, exact, tolerance=0.02)


def test_stepwise_corrections_propagate_across_slices(spark, odd_campaign, monkeypatch):
    monkeypatch.setattr("rankgauge.operators.significance._STEPS_PER_SLICE", 7)
    corrected = all_queries()["stepwise_significance"](spark, odd_campaign.folder)
    assert_same_rows(corrected, EXPECTED_ROWS["stepwise_significance"](odd_campaign))
