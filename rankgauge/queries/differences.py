"""Statistical comparisons between systems, using MAP@1000 unless otherwise noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_columns
from rankgauge.metric import ALL_METRICS, build_metrics
from rankgauge.models.strengths import rate_systems
from rankgauge.models.tiers import assign_tiers
from rankgauge.models.variance import analyse_variance
from rankgauge.operators import resampling, significance
from rankgauge.operators.signed_rank import signed_rank_tests
from rankgauge.operators.significance import compare_systems
from rankgauge.operators.systems import (
    PAIR_KEY,
    compare_to_baseline,
    get_paired_scores,
    compute_topic_overlap,
)
from rankgauge.plans import comparison
from rankgauge.plans.evaluation import save_matrices
from rankgauge.queries.inputs import materialize_scores
from rankgauge.sources.tables import CampaignTables
from rankgauge.workspace import new_scratch_path, tidy

INCUMBENT = "baseline"


def common_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each system pair's shared topics and the unmatched topics a paired test excludes."""
    return compute_topic_overlap(CampaignTables(spark, sf_dir).runs)


def system_pair_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each system pair's average precision values and their difference per shared topic."""
    return get_paired_scores(materialize_scores(spark, sf_dir)).select(
        *PAIR_KEY,
        "topic_id",
        F.col("value_a").alias("ap_a"),
        F.col("value_b").alias("ap_b"),
        "difference",
    )


def paired_t_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a two-sided paired t-test for each system pair."""
    comparisons = compare_systems(
        materialize_scores(spark, sf_dir), significance.t_tests
    )
    return round_columns(
        comparisons.select(*PAIR_KEY, "n_topics", "t_stat", "t_p"), "t_stat", "t_p"
    )


def wilcoxon_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a two-sided Wilcoxon signed-rank test for each system pair (exact for small samples)."""
    comparisons = compare_systems(materialize_scores(spark, sf_dir), signed_rank_tests)
    return round_columns(
        comparisons.select(*PAIR_KEY, "n_topics", "n_nonzero", "w_stat", "w_p"), "w_p"
    )


@tidy
def pairwise_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return pairwise t-test and Wilcoxon results with significance flags at 5%."""
    report = comparison.pair_test_report(
        materialize_scores(spark, sf_dir), new_scratch_path(spark, "pairs")
    )
    return report.table.drop("metric", "n_topics")


def significant_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the results that are significant at 5%, one row per system pair and test."""
    flagged_df = significance.with_significance_flags(
        compare_systems(materialize_scores(spark, sf_dir))
    )
    return round_columns(
        significance.filter_significant(flagged_df), "statistic", "p_value"
    ).drop("metric")


def significance_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count significant pairs at 5% for each of the 15 metrics to measure discriminative power."""
    comparisons = compare_systems(materialize_scores(spark, sf_dir, ALL_METRICS))
    flagged_df = significance.with_significance_flags(comparisons)
    return significance.count_significant(flagged_df, ALL_METRICS, decimals=1)


@tidy
def p_value_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the symmetric t-test and Wilcoxon p-value matrices and return their cells."""
    report = comparison.p_value_report(
        materialize_scores(spark, sf_dir), new_scratch_path(spark, "p-values")
    )
    return report.table.drop("metric")


@tidy
def bonferroni_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the t-test and Wilcoxon test for each system pair with Bonferroni correction."""
    corrected_df = significance.with_bonferroni_correction(
        compare_systems(materialize_scores(spark, sf_dir))
    )
    return round_columns(corrected_df, "t_stat", "t_p_adjusted", "w_p_adjusted").select(
        *PAIR_KEY,
        "t_stat",
        "t_p_adjusted",
        "t_significant",
        "w_stat",
        "w_p_adjusted",
        "w_significant",
    )


@tidy
def bonferroni_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count significant pairs after Bonferroni correction for each of the 15 metrics."""
    comparisons = compare_systems(materialize_scores(spark, sf_dir, ALL_METRICS))
    return significance.count_significant_after_bonferroni(comparisons, ALL_METRICS)


@tidy
def stepwise_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run pairwise t-tests with the less conservative Holm and false discovery rate corrections."""
    comparisons = compare_systems(
        materialize_scores(spark, sf_dir), significance.t_tests
    )
    p_value_columns = ["t_p", "holm_p", "fdr_p"]
    corrected_df = significance.with_stepwise_corrections(comparisons)
    return round_columns(
        corrected_df.select(*PAIR_KEY, *p_value_columns), *p_value_columns
    )


def one_sided_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether the first system in each ordered pair significantly outperforms the second."""
    test_results = significance.run_one_sided_tests(
        compare_systems(materialize_scores(spark, sf_dir))
    )
    return round_columns(test_results, "t_stat", "t_p", "w_p").drop("metric")


def topics_needed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of topics each pair's t-test needs to reach 80% power."""
    comparisons = compare_systems(
        materialize_scores(spark, sf_dir), significance.t_tests
    )
    sample_sizes = significance.with_required_sample_size(comparisons)
    return sample_sizes.select(*PAIR_KEY, "n_topics", "effect_size", "topics_needed")


@tidy
def significance_from_saved_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run t-tests and Wilcoxon tests for the three depth-10 metrics using only saved matrices."""
    scores = materialize_scores(spark, sf_dir, build_metrics([10]))
    saved_matrices = save_matrices(scores, new_scratch_path(spark, "matrices"))
    output_path = new_scratch_path(spark, "significance")
    return comparison.significance_from_matrices(
        spark, saved_matrices.folder, output_path
    ).table


def baseline_wins_and_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each system's wins, ties, losses and worst topic relative to the ``baseline`` run."""
    return compare_to_baseline(materialize_scores(spark, sf_dir), INCUMBENT).drop(
        "metric"
    )


@tidy
def bootstrap_map_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each system's MAP with a 95% confidence interval by bootstrapping over topics."""
    intervals = resampling.compute_bootstrap_intervals(
        materialize_scores(spark, sf_dir)
    )
    return intervals.withColumnRenamed("mean_value", "mean_ap").drop("metric")


def randomization_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a nonparametric sign-flip randomization test for each system pair."""
    return resampling.run_randomization_tests(materialize_scores(spark, sf_dir)).drop(
        "metric"
    )


@tidy
def significance_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign tiers so that each system is significantly outperformed only by higher tiers."""
    return assign_tiers(materialize_scores(spark, sf_dir))


@tidy
def system_strengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate systems from pairwise wins to account for differences in topic coverage."""
    return rate_systems(materialize_scores(spark, sf_dir))


@tidy
def score_variance_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute topic, system and residual variance shares per metric, with an F-test for systems."""
    anova_df = analyse_variance(materialize_scores(spark, sf_dir, ALL_METRICS))
    return round_columns(
        anova_df, "topic_share", "run_share", "residual_share", "f_stat", "p_value"
    )
