"""Rank correlations between the system orderings produced by different metrics."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_columns
from rankgauge.metric import ALL_METRICS, DEPTHS, MAIN_METRIC, build_metrics
from rankgauge.operators.correlation import (
    METRIC_COLUMNS,
    format_comparisons,
    correlate_metrics,
    correlation_matrix,
    distinct_pairs,
    same_depth_pairs,
    same_family_pairs,
    with_delta,
)
from rankgauge.operators.summaries import extract_metric_depth, extract_metric_family
from rankgauge.queries.inputs import scores


def spearman_between_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Spearman's rho and its p-value for each pair of the 15 metrics."""
    correlations = correlate_metrics(
        scores(spark, sf_dir), distinct_pairs(ALL_METRICS)
    ).select(
        *METRIC_COLUMNS, "n_runs", "spearman", F.col("spearman_p").alias("p_value")
    )
    return round_columns(correlations, "spearman", "p_value")


def kendall_between_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Kendall's tau-b, its p-value and concordant/discordant counts per metric pair."""
    correlations = correlate_metrics(
        scores(spark, sf_dir), distinct_pairs(ALL_METRICS)
    ).select(
        *METRIC_COLUMNS,
        "concordant",
        "discordant",
        "kendall_tau",
        F.col("kendall_p").alias("p_value")
    )
    return round_columns(correlations, "kendall_tau", "p_value")


def same_depth_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between precision, MAP and nDCG at each depth."""
    comparisons = format_comparisons(
        correlate_metrics(scores(spark, sf_dir), same_depth_pairs(DEPTHS))
    )
    label_column, *value_columns = comparisons.columns
    return comparisons.select(
        label_column, extract_metric_depth(label_column).alias("k"), *value_columns
    )


def depth_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute correlations between depths within each metric family."""
    correlations = correlate_metrics(
        scores(spark, sf_dir), same_family_pairs(ALL_METRICS)
    )
    return with_delta(correlations).select(
        extract_metric_family("metric_a").alias("family"),
        extract_metric_depth("metric_a").alias("k_a"),
        extract_metric_depth("metric_b").alias("k_b"),
        "spearman",
        "kendall_tau",
    )


def all_metric_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Spearman's rho, Kendall's tau and their difference for all 15 x 15 metric pairs."""
    return with_delta(
        correlate_metrics(scores(spark, sf_dir), product(ALL_METRICS, repeat=2))
    )


def base_metric_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate MAP@1000 with every other metric to find a proxy that needs fewer judgments."""
    pairs = [(MAIN_METRIC, metric) for metric in ALL_METRICS if metric != MAIN_METRIC]
    return format_comparisons(correlate_metrics(scores(spark, sf_dir), pairs))


def cross_metric_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a report-ready correlation matrix of precision and nDCG against MAP at all depths."""
    row_metrics = build_metrics(families=["P", "nDCG"])
    column_metrics = build_metrics(families=["MAP"])
    return correlation_matrix(scores(spark, sf_dir), row_metrics, column_metrics)
