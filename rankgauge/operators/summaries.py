"""Aggregate per-topic scores by system and by topic.

All means are unweighted and cover only existing scores: a topic missing from a run is excluded
rather than scored 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_float_noise
from rankgauge.metric import Metric
from rankgauge.schema import RANKING_KEY

OVERALL = "Overall"

_MEAN_COLUMN_BY_FAMILY = {"P": "mean_p", "MAP": "mean_ap", "nDCG": "mean_ndcg"}


def filter_by_metric(df: DataFrame, metric: Metric) -> DataFrame:
    """Return the rows for the given metric."""
    return df.where(F.col("metric") == metric.label)


def extract_metric_family(metric_col: str = "metric") -> Column:
    """Extract the family from a column of metric labels, e.g. ``nDCG`` from ``nDCG@10``."""
    return F.substring_index(metric_col, "@", 1)


def extract_metric_depth(metric_col: str = "metric") -> Column:
    """Extract the cutoff depth from a column of metric labels, e.g. 10 from ``nDCG@10``."""
    return F.substring_index(metric_col, "@", -1).cast("int")


def system_means(scores: DataFrame) -> DataFrame:
    """Compute the topic count and ``mean_value`` for each metric and run."""
    return scores.groupBy("metric", "run_id").agg(
        F.count("*").alias("n_topics"), F.avg("value").alias("mean_value")
    )


def compute_topic_means(scores: DataFrame) -> DataFrame:
    """Compute the run count and ``mean_value`` for each metric and topic."""
    return scores.groupBy("metric", "topic_id").agg(
        F.count("*").alias("n_runs"), F.avg("value").alias("mean_value")
    )


def with_system_rank(
    systems: DataFrame, value_col: str, within: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Rank systems from 1 by descending ``value_col``, breaking ties by ``run_id``."""
    window = Window.partitionBy(*within).orderBy(
        round_float_noise(F.col(value_col)).desc(), "run_id"
    )
    return systems.withColumn(name, F.row_number().over(window).cast("long"))


def standings(scores: DataFrame) -> DataFrame:
    """Return each system's mean score and rank (``place``) for each metric."""
    return with_system_rank(system_means(scores), "mean_value", within=["metric"])


def with_midranks(means: DataFrame) -> DataFrame:
    """Rank system means in ascending order within each metric.

    Tied means get their average rank in ``midrank``; ``n_tied`` is the size of the tie group.
    """
    window = Window.partitionBy("metric").orderBy("_level")
    return (
        means.withColumn("_level", round_float_noise(F.col("mean_value")))
        .withColumn("n_tied", F.count("*").over(window.rangeBetween(0, 0)))
        .withColumn("midrank", F.rank().over(window) + (F.col("n_tied") - 1) / 2)
        .drop("_level")
    )


def _avg_if(condition: Column, value_col: str = "value") -> Column:
    return F.avg(F.when(condition, F.col(value_col)))


def build_comparison_table(scores: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Pivot mean scores to one row per system and one column per metric, e.g. ``ndcg_at_10``."""
    return scores.groupBy("run_id").agg(
        *[
            _avg_if(F.col("metric") == metric.label).alias(metric.column)
            for metric in metrics
        ]
    )


def summarize_families(scores: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Pivot means to one row per system and family and one column per depth, e.g. ``at_10``."""
    depth_means = [
        _avg_if(extract_metric_depth() == depth, "mean_value").alias(f"at_{depth}")
        for depth in sorted(set(depths))
    ]
    return (
        system_means(scores)
        .groupBy("run_id", extract_metric_family().alias("family"))
        .agg(F.max("n_topics").alias("n_topics"), *depth_means)
    )


def compare_families_by_depth(scores: DataFrame) -> DataFrame:
    """Pivot the three metric families by depth and system, with an overall mean row per depth."""
    family_means = [
        _avg_if(extract_metric_family() == family, "mean_value").alias(name)
        for family, name in _MEAN_COLUMN_BY_FAMILY.items()
    ]
    return (
        system_means(scores)
        .withColumn("k", extract_metric_depth())
        .groupingSets([["k", "run_id"], ["k"]], "k", "run_id")
        .agg((F.grouping("run_id") == 1).alias("is_overall"), *family_means)
        .fillna({"run_id": OVERALL})
        .select("k", "is_overall", "run_id", *_MEAN_COLUMN_BY_FAMILY.values())
    )


def build_score_matrix_cells(scores: DataFrame) -> DataFrame:
    """Return the non-empty cells of each metric's topic-by-system matrix, with marginal means.

    ``kind`` is ``score``, ``topic_mean``, ``run_mean`` or ``corner``. The corner is the mean of
    the topic means, which differs from the mean of all cells when some are missing.
    """

    def compute_marginal_means(
        cells: DataFrame, kind: str, *group_cols: str
    ) -> DataFrame:
        labels = {
            name: F.lit(OVERALL) for name in RANKING_KEY if name not in group_cols
        }
        means = cells.groupBy("metric", *group_cols).agg(F.avg("value").alias("value"))
        return means.withColumns({"kind": F.lit(kind), **labels})

    topic_means = compute_marginal_means(scores, "topic_mean", "topic_id")
    return (
        scores.select(
            "metric", F.lit("score").alias("kind"), "topic_id", "run_id", "value"
        )
        .unionByName(topic_means)
        .unionByName(compute_marginal_means(scores, "run_mean", "run_id"))
        .unionByName(compute_marginal_means(topic_means, "corner"))
    )


def sample_scores(scores: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Sample ``count`` rows without replacement, deterministically for a given seed and input."""
    key_cols = [*RANKING_KEY, "metric"]
    return scores.orderBy(F.xxhash64(F.lit(seed), *key_cols), *key_cols).limit(count)
