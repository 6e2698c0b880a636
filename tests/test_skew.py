"""Skew handling: hot keys are distributed across tasks without changing the results."""

import random

import pytest
from pyspark.sql import functions as F

from rankgauge.operators.skew import (
    MIN_HOT_KEY_ROWS_CONF,
    filter_by_keys,
    find_hot_keys,
    top_n_per_group,
    lookup_join,
    number_rows,
    filter_by_values,
    sort_rows,
)
from rankgauge.queries.catalog import all_queries
from rankgauge.workspace import create_dataframe
from tests.support.builders import CLUSTER_LIKE_CONF, settings
from tests.support.campaigns import SQL_STATEMENTS
from tests.support.compare import assert_same_rows, get_query_plan


def _make_skewed_rows():
    rng = random.Random(3)
    groups = ["hot"] * 900 + [None] * 600 + [f"cold{n % 40}" for n in range(300)]
    rows = [(group, rng.randrange(200)) for group in groups] + [("copies", 6)] * 900
    rng.shuffle(rows)
    return rows


def _reference_row_numbers(rows):
    for group in {group for group, _ in rows}:
        values = sorted((value for key, value in rows if key == group), reverse=True)
        n_even = 0
        for pos, value in enumerate(values, start=1):
            n_even += value % 2 == 0
            yield group, value, pos, n_even


@pytest.mark.parametrize("min_rows", [10, 1_000_000], ids=["sliced", "whole"])
def test_number_rows_follows_sort_order(spark, min_rows):
    rows = _make_skewed_rows()
    df = create_dataframe(spark, rows, "key string, value int")
    with settings(spark, {MIN_HOT_KEY_ROWS_CONF: min_rows}):
        is_even = F.col("value") % 2 == 0
        numbered_df = number_rows(df, ["key"], [F.desc("value")], {"n_even": is_even})
    assert ("_slice" in get_query_plan(numbered_df)) == (min_rows == 10)
    assert_same_rows(numbered_df, _reference_row_numbers(rows))


def _count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "value", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_number_rows_splits_hot_key_across_partitions(spark, value):
    df = spark.range(120_000, numPartitions=16).selectExpr(
        "'hot' AS key", f"{value} AS value"
    )
    numbered_df = number_rows(df, ["key"], [F.asc("value")])
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("pos"))
        .collect()
    )
    assert sum(total for _, _, total in partition_stats) == sum(range(120_001))
    assert max(count for _, count, _ in partition_stats) < 50_000


def test_sort_rows_splits_duplicates_across_partitions(spark):
    df = spark.range(120_000, numPartitions=16).selectExpr("id div 1000000 AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert max(_count_rows_per_partition(sort_rows(df, [F.asc("value")]))) < 50_000


def test_filter_by_keys_splits_hot_join_key_across_partitions(spark):
    df = spark.range(240_000, numPartitions=8).selectExpr("id * (id % 2) AS key", "id")
    hot_keys, hot_ids = find_hot_keys(df, ["key"], ["id"])
    assert (len(hot_keys), hot_ids) == (1, [])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = filter_by_keys(df, spark.range(150_000).toDF("key"), "left_semi")
        partition_sizes = _count_rows_per_partition(matched_df)
    assert sum(partition_sizes) == 120_000 + 75_000
    assert max(partition_sizes) <= 75_000


@pytest.mark.parametrize("n_values", [0, 5, 500])
def test_filter_by_values_uses_join_only_for_large_value_sets(spark, n_values):
    filtered_df = filter_by_values(spark.range(1000), spark.range(0, 2 * n_values, 2))
    assert ("Join" in get_query_plan(filtered_df)) == (n_values == 500)
    assert_same_rows(filtered_df, [(n,) for n in range(0, 2 * n_values, 2)])


def test_ranking_limit_is_pushed_below_shuffle(spark, sample_campaign):
    plan = get_query_plan(all_queries()["topic_scores"](spark, sample_campaign.folder))
    below_shuffle = plan[plan.index("Exchange hashpartitioning(run_id") :]
    assert "row_number(), 1000, Partial" in below_shuffle


def test_top_n_per_group_limits_in_two_stages_for_large_jobs(spark):
    rows = _make_skewed_rows()
    df = create_dataframe(spark, rows, "key string, value int")
    with settings(spark, {MIN_HOT_KEY_ROWS_CONF: 10}):
        top_n_df = top_n_per_group(df, ["key"], [F.desc("value")], 100)
    assert get_query_plan(top_n_df).count("row_number(), 100, Partial") == 2
    assert_same_rows(
        top_n_df, [row[:3] for row in _reference_row_numbers(rows) if row[2] <= 100]
    )


def test_top_n_per_group_is_correct_above_window_group_limit_threshold(spark):
    rows = _make_skewed_rows()
    df = create_dataframe(spark, rows, "key string, value int")
    low_threshold_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": 5}
    with settings(spark, {MIN_HOT_KEY_ROWS_CONF: 10, **low_threshold_conf}):
        top_n_df = top_n_per_group(df, ["key"], [F.desc("value")], 400)
    assert_same_rows(
        top_n_df, [row[:3] for row in _reference_row_numbers(rows) if row[2] <= 400]
    )


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, 0, id) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.count("*").alias("n"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(df, lookup_df, ["key"], "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    "name", ["judge_runs", "rerank_by_rank", "duplicate_docs", "running_precision"]
)
def test_sliced_full_rankings_match_reference_sql(spark, odd_campaign, name):
    with settings(spark, {MIN_HOT_KEY_ROWS_CONF: 10}):
        result_df = all_queries()[name](spark, odd_campaign.folder)
    assert "_slice" in get_query_plan(result_df)
    assert_same_rows(result_df, odd_campaign.sql(SQL_STATEMENTS[name]).fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "topic_scores",
        "running_precision",
        "depth_free_metrics",
        "judged_coverage_and_recall",
        "unjudged_pool",
        "leave_one_run_out_bias",
        "pool_depth_stability",
        "precision_recall_curve",
    ],
)
def test_queries_match_reference_sql_with_cluster_like_conf(spark, odd_campaign, name):
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = all_queries()[name](spark, odd_campaign.folder)
        assert_same_rows(result_df, odd_campaign.sql(SQL_STATEMENTS[name]).fetchall())


def test_skew_handling_applies_only_to_hot_topics(spark, odd_campaign):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_query_plan(
            all_queries()["running_precision"](spark, odd_campaign.folder)
        )
    regular_plan, hot_plan = plan.split("relevance:int", 1)
    assert (
        "Union" in regular_plan
        and "_slice" not in regular_plan
        and "_slice" in hot_plan
    )
