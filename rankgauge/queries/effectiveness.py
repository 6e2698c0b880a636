"""Score rankings and aggregate the scores by system and by topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.metric import DEPTHS, MAIN_METRIC, Metric
from rankgauge.operators import ranking_analysis, scoring, summaries
from rankgauge.plans.evaluation import save_matrices
from rankgauge.queries.inputs import load_runs_and_qrels, scores
from rankgauge.schema import RANKING_KEY
from rankgauge.sources.matrices import read_score_matrices
from rankgauge.workspace import materialize, new_scratch_path, tidy

COMPARED_METRICS = (Metric("P", 10), Metric("MAP", 10), MAIN_METRIC, Metric("nDCG", 10))


def _compute_measures(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return scoring.compute_measures_by_depth(
        *load_runs_and_qrels(spark, folder)
    ).select(*RANKING_KEY, "k", *columns)


def running_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative hits and precision at each relevant position of every ranking."""
    return scoring.compute_precision_at_hits(*load_runs_and_qrels(spark, sf_dir))


def precision_at_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ranking's binary and graded precision at five depths."""
    return _compute_measures(spark, sf_dir, "binary_precision", "graded_precision")


def average_precision_at_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ranking's AP at five depths, normalized by the topic's relevant count."""
    return _compute_measures(spark, sf_dir, "n_relevant", "ap")


def average_precision_retrieved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ranking's AP over retrieved relevant documents only, with no depth cutoff."""
    return scoring.score_full_rankings(*load_runs_and_qrels(spark, sf_dir))


def depth_free_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ranking's reciprocal rank, R-precision and bpref, which need no depth cutoff."""
    return ranking_analysis.score_without_depth(*load_runs_and_qrels(spark, sf_dir))


def ndcg_at_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ranking's graded, binary, ideal and normalized DCG at five depths."""
    return _compute_measures(spark, sf_dir, "graded_dcg", "dcg", "ideal_dcg", "ndcg")


def topic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each ranking on all 15 metrics, returning one row per ranking and metric."""
    return scores(spark, sf_dir)


def leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank systems by MAP@1000 in descending order."""
    return (
        summaries.standings(scores(spark, sf_dir, [MAIN_METRIC]))
        .select("run_id", "n_topics", F.col("mean_value").alias("mean_ap"), "place")
        .orderBy("place")
    )


def system_means_and_midranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each system's mean and ascending rank per metric, averaging the ranks of ties."""
    return summaries.with_midranks(summaries.system_means(scores(spark, sf_dir))).drop(
        "n_tied"
    )


def topic_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average scores across systems for each topic and metric to identify difficult topics."""
    return summaries.compute_topic_means(scores(spark, sf_dir))


@tidy
def write_score_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a topic-by-system matrix per metric and return the cells and marginal means."""
    return save_matrices(
        materialize(scores(spark, sf_dir)), new_scratch_path(spark, "matrices")
    ).table


@tidy
def matrix_topic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-topic scores after a lossless round trip through the 15 saved matrices."""
    saved_matrices = save_matrices(
        materialize(scores(spark, sf_dir)), new_scratch_path(spark, "matrices")
    )
    return read_score_matrices(spark, saved_matrices.folder)


def depth_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot mean scores into five depth columns, with one row per system and metric family."""
    return summaries.summarize_families(scores(spark, sf_dir), DEPTHS)


def metric_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each system's P@10, MAP@10, MAP@1000 and nDCG@10 as separate columns."""
    return summaries.build_comparison_table(
        scores(spark, sf_dir, COMPARED_METRICS), COMPARED_METRICS
    )


def metric_comparison_by_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the three metric families at each depth, per system and across all systems."""
    return summaries.compare_families_by_depth(scores(spark, sf_dir))


def sample_topic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return P@10 for a reproducible random sample of 15 rankings, for manual spot checks."""
    metric = Metric("P", 10)
    sample_df = summaries.sample_scores(scores(spark, sf_dir, [metric]), count=15)
    return sample_df.select(*RANKING_KEY, F.col("value").alias(metric.column))
