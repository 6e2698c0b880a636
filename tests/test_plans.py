"""Tests for physical plan properties that affect scalability: scans, shuffles, joins and pushdown."""

import re

import pytest

from rankgauge.operators.colocation import REQUIRE_ALL_CLUSTER_KEYS_CONF
from rankgauge.operators.judgments import judged_results
from rankgauge.operators.pooling import judging_queue
from rankgauge.operators.ranking_analysis import score_without_depth
from rankgauge.operators.scoring import score_topics
from rankgauge.operators.significance import compare_systems, with_bonferroni_correction
from rankgauge.plans.evaluation import fuse_runs
from rankgauge.queries import (
    agreement,
    collection,
    differences,
    effectiveness,
    profiles,
    run_files,
)
from rankgauge.queries.inputs import load_runs_and_qrels
from rankgauge.workspace import materialize
from tests.support.builders import (
    CLUSTER_LIKE_CONF,
    with_read_counter,
    make_scores_df,
    settings,
)
from tests.support.compare import get_query_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
VERBOSE_PLAN_CONF = {"spark.sql.maxMetadataStringLength": 10_000}


def _find_runs_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/runs.parquet" in line
    ]


def test_all_metrics_share_one_scan_and_one_shuffle_of_runs(spark, sample_campaign):
    with settings(spark, VERBOSE_PLAN_CONF):
        plan = get_query_plan(effectiveness.topic_scores(spark, sample_campaign.folder))
    (scan,) = _find_runs_scans(plan)
    assert "logged_at" not in scan
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*run_id", plan)) == 1


def test_full_rankings_shuffle_only_by_topic_when_broadcast_is_disabled(
    spark, sample_campaign
):
    with settings(spark, NO_BROADCAST_CONF | {REQUIRE_ALL_CLUSTER_KEYS_CONF: "false"}):
        for query in (profiles.judge_runs, effectiveness.running_precision):
            plan = get_query_plan(query(spark, sample_campaign.folder))
            shuffle_keys = re.findall(
                r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
            )
            assert set(shuffle_keys) == {"topic_id"}


@pytest.mark.parametrize(
    ("operator", "most_scans"),
    [
        (score_topics, 1),
        (judging_queue, 1),
        (judged_results, 3),
        (score_without_depth, 3),
    ],
)
def test_scan_count_stays_bounded_with_skewed_topics(
    spark, odd_campaign, operator, most_scans
):
    runs, qrels = load_runs_and_qrels(spark, odd_campaign.folder)
    instrumented_runs, rows_read = with_read_counter(runs)
    with settings(spark, CLUSTER_LIKE_CONF):
        operator(instrumented_runs, qrels).collect()
    assert runs.count() <= rows_read.value <= most_scans * runs.count()


def test_fusion_scans_runs_once(spark, odd_campaign, tmp_path):
    runs, qrels = load_runs_and_qrels(spark, odd_campaign.folder)
    instrumented_runs, rows_read = with_read_counter(runs)
    fuse_runs(instrumented_runs, qrels, str(tmp_path)).table.collect()
    assert rows_read.value == runs.count()


def test_significance_tests_share_one_join_and_bonferroni_uses_no_window(spark):
    scores = materialize(make_scores_df(spark, {"m": {"a": {"t": 1}, "b": {"t": 0}}}))
    comparisons = compare_systems(scores)
    assert len(re.findall(r"run_a#\d+ < run_b", get_query_plan(comparisons))) == 1
    assert "Window" not in get_query_plan(with_bonferroni_correction(comparisons))


def test_judgment_joins_do_not_force_broadcast(spark, sample_campaign):
    with settings(spark, NO_BROADCAST_CONF):
        for query in (
            effectiveness.leaderboard,
            profiles.judge_runs,
            collection.unjudged_pool,
        ):
            assert "Broadcast" not in get_query_plan(
                query(spark, sample_campaign.folder)
            )


def test_filters_are_pushed_down_to_scans(spark, sample_campaign):
    with settings(spark, VERBOSE_PLAN_CONF):
        topic_slice_plan = get_query_plan(
            profiles.topic_slice(spark, sample_campaign.folder)
        )
        short_rankings_plan = get_query_plan(
            run_files.short_rankings(spark, sample_campaign.folder)
        )
    assert topic_slice_plan.count("EqualTo(topic_id,401)") == 2
    assert "StringStartsWith(file_name,input.)" in short_rankings_plan


def test_each_line_is_split_once(spark, sample_campaign):
    plan = get_query_plan(run_files.short_rankings(spark, sample_campaign.folder))
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query",
    [
        run_files.coverage_grid,
        run_files.incomplete_runs,
        profiles.dataset_summary,
        profiles.approx_run_overlap,
        agreement.kendall_between_metrics,
        differences.bonferroni_significance,
        collection.pool_depth_stability,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_campaign, query):
    plan = get_query_plan(query(spark, sample_campaign.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
