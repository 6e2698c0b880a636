"""Tests that jobs scale their partition counts with input size and avoid unnecessary shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from rankgauge import schema
from rankgauge.models.relevance import RelevanceModel, compute_document_signals
from rankgauge.operators.rankings import rank_by_score, get_top_results
from rankgauge.operators.signed_rank import signed_rank_tests
from rankgauge.operators.skew import MIN_HOT_KEY_ROWS_CONF
from rankgauge.plans import campaign, evaluation, exporting, learning, maintenance
from rankgauge.queries.inputs import load_runs_and_qrels, materialize_scores
from rankgauge.sources.run_files import RunFolder
from rankgauge.tuning import TASK_BYTES_SETTING, limit_task_size
from rankgauge.workspace import create_dataframe, materialize, get_size_in_bytes
from tests.support.builders import (
    make_qrels_df,
    make_run_text,
    make_runs_df,
    make_scores_df,
    settings,
    write_files,
)
from tests.support.compare import get_query_plan
from tests.support.watching import written_plans

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module")
def tables(spark):
    """Return materialized runs and qrels DataFrames."""
    topics = ["401", "402", "403", "404"]
    runs_df = make_runs_df(
        spark, {(run, topic): run for run in ("xyzx", "zy") for topic in topics}
    )
    return materialize(runs_df), materialize(
        make_qrels_df(spark, dict.fromkeys(topics, {"x": 1, "y": 0}))
    )


@pytest.fixture
def folder(spark, tmp_path):
    text = make_run_text("a", dict.fromkeys(range(401, 405), 1000))
    return RunFolder.open(spark, write_files(tmp_path / "runs", {"input.a": text}))


def _assert_partitions_scale_with_input(job, run_folder, *args):
    small_task_conf = {TASK_BYTES_SETTING: get_size_in_bytes(run_folder.lines) // 10}
    with settings(
        run_folder.lines.sparkSession, small_task_conf
    ), written_plans() as plans:
        job(run_folder, *args)
    (profile_plan,) = [
        plan for plan in plans if "Expand" in plan and " doc_id#" in plan
    ]
    assert (
        min(
            map(
                int,
                re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", profile_plan),
            )
        )
        >= 10
    )


def _extract_shuffle_keys(plan):
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_overlapping_jobs_keep_task_size_limit_and_restore_session_conf(spark, tables):
    with settings(spark, {TASK_BYTES_SETTING: get_size_in_bytes(tables) // 20}):
        original_conf = spark.conf.getAll
        first_context = limit_task_size(*tables)
        first_context.__enter__()
        with limit_task_size(*tables):
            first_context.__exit__(None, None, None)
            assert int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)) >= 20
            assert sum(df.select("*").rdd.getNumPartitions() for df in tables) >= 20
        assert spark.conf.getAll == original_conf


def test_features_and_predictions_do_not_shuffle_signals(tables):
    signals_df = materialize(compute_document_signals(get_top_results(tables[0], 10)))
    with written_plans() as plans:
        model = RelevanceModel.fit(
            signals_df.withColumn("label", F.expr("double(doc_id = 'x')"))
        )
    for plan in [*plans, get_query_plan(model.predict(signals_df))]:
        assert "topic_id, doc_id" not in _extract_shuffle_keys(plan)


def test_ranking_feature_extraction_and_labelling_share_one_shuffle(
    spark, tables, tmp_path
):
    with settings(spark, NO_BROADCAST_CONF), written_plans() as plans:
        learning.rescore_with_predictions(*tables, str(tmp_path))
    (ranking_plan,) = [plan for plan in plans if "WindowGroupLimit" in plan]
    assert "prominence" in ranking_plan and "label" in ranking_plan
    assert _extract_shuffle_keys(ranking_plan) == ["topic_id"] * 2


def test_initial_store_scoring_shuffles_only_by_topic(spark, tables, tmp_path):
    with settings(spark, NO_BROADCAST_CONF), written_plans() as plans:
        maintenance.CampaignStore(spark, str(tmp_path)).load(*tables)
    (scoring_plan,) = [plan for plan in plans if "WindowGroupLimit" in plan]
    assert set(_extract_shuffle_keys(scoring_plan)) == {"topic_id"}


def test_ranking_and_output_ordering_share_one_sort(spark):
    runs_df = make_runs_df(
        spark, {("a", "1"): "xy", ("a", "2"): "xyz" * 30, ("b", "1"): "zz"}
    )
    runs_df = materialize(runs_df.withColumn("score", F.rint(F.col("score") / 25)))
    expected = sorted(rank_by_score(runs_df).collect())
    assert get_query_plan(rank_by_score(runs_df, in_order=True)).count("Exchange") == 1
    for hot_key_rows in (7, 1000):
        conf = {
            MIN_HOT_KEY_ROWS_CONF: hot_key_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with settings(spark, conf):
            assert rank_by_score(runs_df, in_order=True).collect() == expected


def test_fusion_shuffles_ranked_results_only_by_topic(spark, tables, tmp_path):
    with settings(spark, NO_BROADCAST_CONF), written_plans() as plans:
        evaluation.fuse_runs(*tables, str(tmp_path))
    (weighting_plan,) = [plan for plan in plans if "min(pos" in plan]
    (scoring_plan,) = [plan for plan in plans if "max(ap" in plan]
    assert _extract_shuffle_keys(weighting_plan) == ["topic_id"]
    assert set(_extract_shuffle_keys(scoring_plan)) == {"topic_id"}


def test_differences_are_shuffled_once_for_multiple_metrics(spark):
    scores_by_run = {"a": {"t": 1, "u": 0.25}, "b": {"t": 0, "u": 0.5}}
    scores_df = materialize(make_scores_df(spark, dict.fromkeys("lmn", scores_by_run)))
    tests_df = signed_rank_tests(scores_df, single_band_limit=2)
    assert (
        sum("run_a" in keys for keys in _extract_shuffle_keys(get_query_plan(tests_df)))
        == 1
    )
    assert tests_df.select("w_plus", "w_minus").collect() == [(2, 1)] * 3


def test_comparison_scoring_partitions_scale_with_input(spark, odd_campaign):
    task_bytes = (
        get_size_in_bytes(load_runs_and_qrels(spark, odd_campaign.folder)) // 10
    )
    with settings(spark, {TASK_BYTES_SETTING: task_bytes}), written_plans() as plans:
        materialize_scores(spark, odd_campaign.folder)
    assert (
        min(map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plans[-1])))
        >= 10
    )


def test_evaluation_partitions_scale_with_input(folder, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    _assert_partitions_scale_with_input(
        evaluation.evaluate_files, folder, tables[1], output_dir, [10]
    )


def test_export_shuffles_once_and_computes_file_names_once_per_run(tables, tmp_path):
    with written_plans() as plans:
        exporting.export_campaign(*tables, str(tmp_path))
    (write_plan,) = [plan for plan in plans if "Q0" in plan]
    assert len(re.findall(r"Exchange \w+partitioning", write_plan)) == 1
    assert "md5" not in write_plan
    part_files = sorted(tmp_path.rglob("input.xyzx.*"))
    lines = [
        line.split()
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert "".join(doc + pos for _, _, doc, pos, _, _ in lines) == "x1y2z3x4" * 4


def test_scoreboard_partitions_scale_with_input(folder, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    _assert_partitions_scale_with_input(
        evaluation.precision_scoreboard, folder, tables[1], output_dir, [10]
    )


def test_campaign_partitions_scale_with_input(spark, folder, tables, tmp_path):
    inputs = folder, tables[1], create_dataframe(spark, [], schema.REPLACEMENTS_SCHEMA)
    _assert_partitions_scale_with_input(
        campaign.run_campaign, *inputs, str(tmp_path / "out")
    )
