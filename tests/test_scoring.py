"""Tests for the metrics, using hand-computed examples and property-based invariants."""

import math

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from rankgauge import schema
from rankgauge.metric import Metric, build_metrics
from rankgauge.operators.ranking_analysis import score_without_depth
from rankgauge.operators.rankings import rank_by_score
from rankgauge.operators.scoring import (
    compute_measures_by_depth,
    score_topics,
    score_full_rankings,
)
from rankgauge.operators.summaries import sample_scores
from rankgauge.workspace import create_dataframe
from tests.support.builders import by_topic, make_qrels_df, make_runs_df, make_scores_df
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def example(spark):
    """Return runs and qrels with ranks 1 and 3 relevant, rank 4 unjudged and one relevant document unretrieved."""
    runs = make_runs_df(spark, {("r", "t"): ["d1", "d2", "d3", "d4"]})
    return runs, make_qrels_df(spark, {"t": {"d1": 2, "d2": 0, "d3": 1, "d9": 1}})


def test_measures_at_each_depth(example):
    columns = [
        "k",
        "binary_precision",
        "graded_precision",
        "ap",
        "graded_dcg",
        "dcg",
        "ndcg",
    ]
    ndcg = 1.5 / (1.5 + 1 / math.log2(3))
    assert_same_rows(
        compute_measures_by_depth(*example, depths=[1, 3, 10]).select(columns),
        [
            (1, 1, 2, 1 / 3, 2, 1, 1),
            (3, 2 / 3, 1, 5 / 9, 2.5, 1.5, ndcg),
            (10, 0.2, 0.3, 5 / 9, 2.5, 1.5, ndcg),
        ],
    )


def test_full_ranking_measures(example):
    assert_same_rows(score_full_rankings(*example, [2]), [("r", "t", 2, 5 / 6, 1)])
    assert_same_rows(score_without_depth(*example), [("r", "t", 1, 2 / 3, 1 / 3)])


def test_supports_depths_beyond_1000(spark):
    runs = make_runs_df(spark, {("r", "t"): map(str, range(1, 1600))})
    qrels = make_qrels_df(spark, {"t": {"1250": 1, "1501": 1}})
    scores = score_topics(runs, qrels, build_metrics([1000, 1500], ["MAP"]))
    assert_same_rows(
        scores, [("r", "t", "MAP@1000", 0), ("r", "t", "MAP@1500", 1 / 2500)]
    )


def test_ties_can_be_broken_by_line_number(spark):
    rows = [("t", "z", 1.0, 1.0, "r", 1), ("t", "a", 1.0, 1.0, "r", 2)]
    runs = create_dataframe(spark, rows, f"{schema.RESULTS_SCHEMA}, line_no long")
    for tie_break, expected_top_doc in [("doc_id", "a"), ("line_no", "z")]:
        assert (
            rank_by_score(runs, tie_break).where("pos = 1").first().doc_id
            == expected_top_doc
        )


_DOCS = strategies.sampled_from("abcdef")
_GRADES = strategies.integers(0, 2)
_RESULTS = strategies.tuples(
    strategies.sampled_from("tu"),
    _DOCS,
    strategies.just(1.0),
    strategies.sampled_from([-0.0, 0.0, 1.0, math.inf]),
    strategies.sampled_from("rs"),
)


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(strategies.lists(_RESULTS, min_size=8), strategies.dictionaries(_DOCS, _GRADES))
def test_scores_ignore_row_order_and_satisfy_invariants(spark, results, grades):
    qrels = make_qrels_df(spark, {"t": grades, "u": {"a": 1}})
    metrics = build_metrics([1, 2, 5])
    forward, backward = (
        collect_rows(
            score_topics(
                create_dataframe(spark, rows, schema.RESULTS_SCHEMA), qrels, metrics
            )
        )
        for rows in (results, results[::-1])
    )
    assert sorted(forward) == sorted(backward)
    for ranking_key in {row[:2] for row in forward}:
        scores = {
            metric: value
            for *key, metric, value in forward
            if tuple(key) == ranking_key
        }
        assert scores["P@1"] == scores["nDCG@1"]
        assert scores["MAP@1"] <= scores["MAP@2"] <= scores["MAP@5"]


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    scores = make_scores_df(spark, {"P@10": {"r": by_topic(range(100))}})
    sample = collect_rows(sample_scores(scores, 5, seed=1))
    assert collect_rows(sample_scores(scores.repartition(7), 5, seed=1)) == sample
    assert collect_rows(sample_scores(scores, 5, seed=2)) != sample


def test_metric_labels_are_parsed_and_validated():
    assert Metric.parse("nDCG@10") == Metric("nDCG", 10)
    for label in ["nDCG", "ndcg@10", "P@0", "P@-1"]:
        with pytest.raises(ValueError, match="metric"):
            Metric.parse(label)
