"""Tests that solvers converge to the optimum and trained models generalize to held-out topics."""

import random
import statistics
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankgauge.models import relevance
from rankgauge.models.difficulty import DifficultyModel
from rankgauge.models.expected_scores import expected_average_precision
from rankgauge.models.solvers import solve_fixed_point
from rankgauge.models.strengths import rate_systems
from rankgauge.models.tiers import assign_tiers
from rankgauge.operators.judgments import get_document_grades
from rankgauge.operators.rankings import get_top_results
from rankgauge.operators.skew import MAX_BROADCAST_ROWS_CONF, MIN_HOT_KEY_ROWS_CONF
from rankgauge.operators.topic_groups import group_related_topics
from rankgauge.plans import learning
from rankgauge.queries.inputs import load_runs_and_qrels
from rankgauge.queries.inputs_sql import WITH_SCORED_TABLES
from rankgauge.workspace import create_dataframe, materialize
from tests.support import brute_force
from tests.support.builders import (
    by_topic,
    read_csv_rows,
    make_qrels_df,
    make_runs_df,
    make_scores_df,
    settings,
)
from tests.support.compare import assert_same_rows, get_query_plan, collect_rows

HELD_OUT_FILTER = "r > 0 AND NOT regexp_matches(topic_id, '[02468]$')"


def test_fitted_strengths_reproduce_win_counts_for_imbalanced_systems(spark):
    rng = np.random.default_rng(0)
    values = np.arange(12)[:, None] + rng.normal(size=(12, 400)) / 2
    scores_by_run = {f"r{n:02d}": by_topic(row) for n, row in enumerate(values)}
    _, wins, strengths = zip(
        *sorted(rate_systems(make_scores_df(spark, {"m": scores_by_run})).collect())
    )
    win_probs = np.array(strengths)[:, None] / np.add.outer(strengths, strengths)
    assert 401 * (win_probs.sum(axis=1) - 0.5) == pytest.approx(wins, rel=1e-9)


def test_fixed_point_solver_converges_on_long_chain():
    adjacency = np.eye(80, k=1) + np.eye(80, k=-1)
    degree = adjacency.sum(axis=1)
    expected = np.random.default_rng(0).normal(size=80)
    target = degree * expected - adjacency @ expected
    solution = solve_fixed_point(
        lambda x: x + 0.8 * (target + adjacency @ x - degree * x) / degree, 80
    )
    assert solution - solution.mean() == pytest.approx(
        expected - expected.mean(), abs=1e-7
    )


def test_systems_in_win_cycle_share_last_tier(spark):
    scores = defaultdict(dict)
    for (winner, loser), n in product(["ab", "bc", "cd", "de", "ec", "ef"], range(2)):
        scores[winner][f"{winner}{loser}{n}"], scores[loser][f"{winner}{loser}{n}"] = (
            1,
            0,
        )
    expected = brute_force.compute_tiers(scores)
    assert sorted(row[1] for row in expected) == [1, 2, 3, 3, 3, 3]
    tiers = assign_tiers(make_scores_df(spark, {"m": scores}))
    assert_same_rows(tiers, expected)


def test_topic_grouping_handles_long_chains_and_hot_keys(spark):
    chain = random.Random(1).sample([f"c{n:03d}" for n in range(150)], 150)
    grades = defaultdict(dict, {f"s{n}": {"popular": 1} for n in range(200)})
    for a, b in pairwise(chain):
        grades[a][a + b] = grades[b][a + b] = 1
    grades["alone"] = {"popular": 0}
    groups = {"c": ("c000", 150), "s": ("s0", 200), "a": ("alone", 1)}
    expected = [(topic, *groups[topic[0]]) for topic in grades]
    with settings(spark, {MAX_BROADCAST_ROWS_CONF: 0, MIN_HOT_KEY_ROWS_CONF: 10}):
        groups = group_related_topics(make_qrels_df(spark, grades))
    assert "Union" in get_query_plan(groups)
    assert_same_rows(groups, expected)


def _perturb_held_out_judgments(qrels):
    """Reassign the grades of held-out topics to document IDs that no run retrieved."""
    training_doc_id = F.when(learning.is_training_topic(), F.col("doc_id"))
    return qrels.withColumn(
        "doc_id", training_doc_id.otherwise(F.concat("doc_id", F.lit("-moved")))
    )


def test_learned_fusion_outperforms_every_run_on_held_out_topics(
    spark, sample_campaign, tmp_path
):
    runs, qrels = load_runs_and_qrels(spark, sample_campaign.folder)
    fused = sorted(
        collect_rows(learning.learn_fusion(runs, qrels, str(tmp_path)).table)
    )
    pool_clause = f"FROM ranked WHERE pos <= 100 AND {HELD_OUT_FILTER}"
    documents = sample_campaign.sql(
        f"{WITH_SCORED_TABLES} SELECT DISTINCT topic_id, doc_id, grade > 0, r {pool_clause} ORDER BY ALL"
    ).fetchall()
    assert [row[:2] for row in fused] == [row[:2] for row in documents]

    rankings = defaultdict(list)
    for (topic, doc, score, pos), (_, _, is_relevant, n_relevant) in zip(
        fused, documents, strict=True
    ):
        rankings[topic].append((-score, doc, pos, is_relevant, n_relevant))
    total_ap = 0
    for ranking in map(sorted, rankings.values()):
        assert [row[2] for row in ranking] == list(range(1, len(ranking) + 1))
        hits = [
            (pos, n_relevant)
            for _, _, pos, is_relevant, n_relevant in ranking
            if is_relevant
        ]
        total_ap += sum(
            n / pos / n_relevant for n, (pos, n_relevant) in enumerate(hits, start=1)
        )
    run_ap_totals = sample_campaign.sql(
        f"{WITH_SCORED_TABLES} SELECT sum(hits / pos / r) {pool_clause} AND grade > 0 GROUP BY run_id"
    )
    assert total_ap > max(run_ap_totals.fetchall())[0]
    _, best_row, *_ = read_csv_rows(next(tmp_path.glob("v*/held_out_map.csv")))
    assert (best_row[1], float(best_row[2])) == (
        "true",
        pytest.approx(total_ap / len(rankings)),
    )


def test_difficulty_model_outperforms_constant_baseline(
    spark, sample_campaign, tmp_path
):
    runs, qrels = load_runs_and_qrels(spark, sample_campaign.folder)
    result = learning.learn_difficulty(runs, qrels, str(tmp_path))
    labels = sample_campaign.sql(
        f"{WITH_SCORED_TABLES} SELECT {HELD_OUT_FILTER}, topic_id, avg(ap) FROM aps WHERE r > 0 GROUP BY ALL"
    ).fetchall()
    predictions = collect_rows(result.table)
    assert_same_rows(
        [row[:2] for row in predictions], [row[1:] for row in labels if row[0]]
    )
    baseline = statistics.fmean(
        label for is_held_out, _, label in labels if not is_held_out
    )
    actual, predicted = np.array([row[1:] for row in predictions]).T
    assert np.linalg.norm(predicted - actual) < 0.8 * np.linalg.norm(baseline - actual)


@pytest.mark.parametrize(
    ("learn", "apply", "value"),
    [
        (learning.learn_fusion, learning.apply_fusion, "fused_score"),
        (learning.learn_difficulty, learning.apply_difficulty, "predicted_ap"),
    ],
)
def test_saved_model_is_independent_of_held_out_grades_and_row_order(
    spark, odd_campaign, tmp_path, learn, apply, value
):
    runs, qrels = load_runs_and_qrels(spark, odd_campaign.folder)
    original = learn(runs, qrels, str(tmp_path / "original")).table.drop("actual_ap")
    learn(
        runs.repartition(3), _perturb_held_out_judgments(qrels), str(tmp_path / "other")
    )
    held_out_runs = runs.join(original, "topic_id", "left_semi")
    assert_same_rows(
        apply(held_out_runs, str(tmp_path / "other")), original, tolerance=0
    )
    values = np.array(collect_rows(original.select(value)))
    assert values.size and np.isfinite(values).all()


@pytest.mark.parametrize("learn", [learning.learn_fusion, learning.learn_difficulty])
def test_returns_predictions_without_training_topics(spark, tmp_path, caplog, learn):
    runs = make_runs_df(spark, {("r", "401"): ["d"]})
    qrels = make_qrels_df(spark, {"401": {"d": 1}})
    assert learn(runs, qrels, str(tmp_path)).table.count() == 1
    assert "to learn from" in caplog.text


def test_systems_beyond_coefficient_limit_share_coefficients(spark, monkeypatch):
    monkeypatch.setattr(relevance, "DEPARTURES", 2)
    runs = make_runs_df(
        spark, {(run, "t"): docs for run, docs in zip("abc", ["xyz", "zyx", "yxz"])}
    )
    signals = relevance.compute_document_signals(get_top_results(runs, 10))
    examples = materialize(signals.withColumn("label", F.expr("double(doc_id = 'x')")))
    model = relevance.RelevanceModel.fit(examples)
    run_coefficients = dict(model.departures.collect())
    assert run_coefficients["a"] == run_coefficients["c"] != run_coefficients["b"]
    # At the logistic regression optimum, the sum of the probabilities equals the sum of the labels.
    (total,) = model.predict(examples).agg(F.sum("probability")).first()
    assert total == pytest.approx(1, abs=1e-5)


def test_difficulty_features_use_deep_results_and_full_ranking_lengths(spark, tmp_path):
    norms = "run_id string, usual_spread double, usual_lead double"
    norms = create_dataframe(
        spark, [], f"{norms}, variation_spread double, variation_lead double"
    )
    DifficultyModel(0.0, [0, 0.5, 0.01, 0, 0], norms).save(f"{tmp_path}/model")
    docs = [f"d{n}" for n in range(1500)]
    runs = make_runs_df(
        spark, {("a", "t"): docs, ("b", "t"): docs[500:1000] + docs[:500] + docs[1000:]}
    )
    predictions = learning.apply_difficulty(runs, str(tmp_path))
    assert_same_rows(predictions, [("t", 0.5 + 0.01 * np.log(1500))], tolerance=1e-8)


def test_expected_average_precision_averages_over_possible_judgments(spark):
    ranked = get_top_results(
        make_runs_df(spark, {("r", "t"): ["u", "hit", "miss", "v"]}), 10
    )
    grades = get_document_grades(
        make_qrels_df(spark, {"t": {"hit": 1, "miss": 0, "unseen": 2}})
    )
    prediction_rows = [("t", "u", 0.25), ("t", "v", 0.5), ("t", "miss", 0.9)]
    prediction_schema = "topic_id string, doc_id string, probability double"
    predictions = create_dataframe(spark, prediction_rows, prediction_schema)
    precision_sum = 0
    for u, v in product([0, 1], repeat=2):
        hits = np.flatnonzero([u, 1, 0, v]) + 1
        precision_sum += (
            (0.25 if u else 0.75) * 0.5 * sum(np.arange(1, len(hits) + 1) / hits)
        )
    assert_same_rows(
        expected_average_precision(ranked, grades, predictions),
        [("r", "t", 4, 2, 0.25, precision_sum / 2.75)],
    )


def test_predicted_judgments_outperform_base_rate_on_held_out_data(
    spark, sample_campaign, tmp_path
):
    inputs = load_runs_and_qrels(spark, sample_campaign.folder)
    rescored = learning.rescore_with_predictions(*inputs, str(tmp_path))
    _, (_, model_error, baseline_error) = read_csv_rows(
        f"{rescored.folder}/held_out_error.csv"
    )
    assert float(model_error) < 0.9 * float(baseline_error)
    expected_map = brute_force.means(sample_campaign.scores["MAP@1000"])
    assert_same_rows(rescored.table.select("run_id", "mean_ap"), expected_map.items())


def test_predicted_map_is_consistent_with_published_predictions(
    spark, odd_campaign, tmp_path
):
    inputs = load_runs_and_qrels(spark, odd_campaign.folder)
    rescored = learning.rescore_with_predictions(*inputs, str(tmp_path))
    expected = odd_campaign.sql(f"""{WITH_SCORED_TABLES},
        beliefs AS (
            SELECT topic_id, doc_id, (grade > 0)::DOUBLE AS p FROM grades
            UNION ALL FROM '{rescored.folder}/predicted_judgments.parquet/*.parquet'),
        terms AS (
            SELECT run_id, topic_id, judged,
                p * (1 - p + sum(p) OVER (PARTITION BY run_id, topic_id ORDER BY pos)) / pos AS term
            FROM ranked JOIN beliefs USING (topic_id, doc_id) WHERE pos <= 1000)
        SELECT run_id, avg((NOT judged)::DOUBLE),
            sum(if(total > 0, term / total, 0)) / count(DISTINCT topic_id)
        FROM terms NATURAL JOIN (SELECT topic_id, sum(p) AS total FROM beliefs GROUP BY ALL)
        GROUP BY ALL""")
    actual = rescored.table.select("run_id", "unjudged_share", "predicted_mean_ap")
    assert_same_rows(actual, expected.fetchall())
