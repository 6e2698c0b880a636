"""Jobs that compute metric correlations and pairwise significance tests from per-topic scores."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_columns
from rankgauge.metric import ALL_METRICS, MAIN_METRIC, Metric
from rankgauge.operators.correlation import (
    METRIC_COLUMNS,
    format_comparisons,
    correlate_metrics,
    with_delta,
)
from rankgauge.operators.significance import (
    ALPHA,
    TEST_RESULT_COLUMNS,
    SIGNIFICANCE_COLUMNS,
    compare_systems,
    count_significant,
    count_significant_after_bonferroni,
    filter_significant,
    build_p_value_cells,
    with_significance_flags,
)
from rankgauge.operators.summaries import (
    build_comparison_table,
    extract_metric_depth,
    extract_metric_family,
    filter_by_metric,
)
from rankgauge.operators.systems import METRIC_PAIR_KEY, PAIR_KEY
from rankgauge.sources.matrices import (
    build_sortable_label,
    read_saved_matrices,
    write_matrices,
)
from rankgauge.sources.reports import Published, ReportWriter, publish
from rankgauge.workspace import materialize, tidy


def _metric_position(metrics: Sequence[Metric], column: str) -> Column:
    return F.array_position(F.lit([metric.label for metric in metrics]), F.col(column))


def add_correlations(
    report: ReportWriter, scores: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Add rank correlations for all metric pairs to a report and return them in long format."""
    means = materialize(
        scores.groupBy("run_id", "metric").agg(F.avg("value").alias("value"))
    )
    report.csv("systems_by_metrics", build_comparison_table(means, metrics), ["run_id"])

    correlations = materialize(correlate_metrics(means, product(metrics, repeat=2)))
    position_a, position_b = (
        _metric_position(metrics, column) for column in METRIC_COLUMNS
    )
    same_depth = correlations.where(
        (extract_metric_depth("metric_a") == extract_metric_depth("metric_b"))
        & (position_a < position_b)
    ).orderBy(extract_metric_depth("metric_a"), position_a, position_b)
    report.csv("same_depth", format_comparisons(same_depth))

    correlations_with_delta = with_delta(correlations)
    cells = correlations_with_delta.unpivot(
        METRIC_COLUMNS, None, "measure", "value"
    ).withColumns(
        {
            "row": build_sortable_label("metric_a", position_a),
            "column": build_sortable_label("metric_b", position_b),
        }
    )
    report.add(
        "all_metrics", lambda path: write_matrices(cells, path, ["measure"], "metric")
    )

    depths = F.lit(sorted({metric.depth for metric in metrics}))
    depth_labels = {
        axis: build_sortable_label(
            extract_metric_depth(column).cast("string"),
            F.array_position(depths, extract_metric_depth(column)),
        )
        for axis, column in zip(("row", "column"), METRIC_COLUMNS, strict=True)
    }
    within_family = cells.where(
        (extract_metric_family("metric_a") == extract_metric_family("metric_b"))
        & (F.col("measure") != "delta")
    ).withColumns({"family": extract_metric_family("metric_a"), **depth_labels})
    report.add(
        "across_depths",
        lambda path: write_matrices(
            within_family, path, ["family", "measure"], "depth"
        ),
    )
    return correlations_with_delta


@tidy
def correlation_report(
    scores: DataFrame, output: str, metrics: Sequence[Metric] = ALL_METRICS
) -> Published:
    """Publish Spearman and Kendall correlations between the metrics' system rankings."""
    with publish(scores.sparkSession, output) as report:
        correlations = add_correlations(report, scores, metrics)
    return Published(report.folder, correlations)


def add_pair_tests(report: ReportWriter, flagged_tests: DataFrame) -> DataFrame:
    """Add pairwise t-test and Wilcoxon results to a report, rounded to 6 decimal places.

    Returns the rounded results.
    """
    rounded_tests = round_columns(
        flagged_tests.select(*METRIC_PAIR_KEY, "n_topics", *SIGNIFICANCE_COLUMNS),
        *TEST_RESULT_COLUMNS
    )
    report.csv("pair_tests", rounded_tests, METRIC_PAIR_KEY)
    return rounded_tests


def add_p_value_matrices(
    report: ReportWriter, pair_tests: DataFrame, systems: DataFrame
) -> DataFrame:
    """Add a system-by-system matrix per metric and test to a report, and return the cells."""
    p_values = round_columns(build_p_value_cells(pair_tests, systems), "t_p", "w_p")
    cells = p_values.select(
        "metric",
        build_sortable_label("row_run").alias("row"),
        build_sortable_label("column_run").alias("column"),
        F.col("t_p").alias("t"),
        F.col("w_p").alias("wilcoxon"),
    ).unpivot(["metric", "row", "column"], None, "test", "value")
    report.add(
        "p_values",
        lambda path: write_matrices(cells, path, ["metric", "test"], "run_id"),
    )
    return p_values


def add_significance(
    report: ReportWriter,
    pair_tests: DataFrame,
    scores: DataFrame,
    metrics: Sequence[Metric],
    focus: Metric,
    alpha: float,
) -> DataFrame:
    """Add counts of significant pairs per metric, plus detailed results for the ``focus`` metric.

    Returns the counts.
    """
    flagged_tests = with_significance_flags(pair_tests, alpha)
    summary = count_significant(flagged_tests, metrics, decimals=1)
    report.csv("significance_summary", summary, [_metric_position(metrics, "metric")])

    focus_tests = filter_by_metric(flagged_tests, focus)
    add_p_value_matrices(report, focus_tests, filter_by_metric(scores, focus))
    add_pair_tests(report, focus_tests)
    significant = round_columns(filter_significant(focus_tests), "statistic", "p_value")
    report.csv("significant_pairs", significant, ["test_name", *PAIR_KEY])
    report.csv(
        "significant_counts", count_significant(focus_tests, [focus], decimals=2)
    )
    report.csv(
        "bonferroni_counts",
        count_significant_after_bonferroni(focus_tests, [focus], alpha),
    )
    return summary


@tidy
def significance_report(
    scores: DataFrame,
    output: str,
    alpha: float = ALPHA,
    metrics: Sequence[Metric] = ALL_METRICS,
    focus: Metric = MAIN_METRIC,
) -> Published:
    """Test all system pairs on every metric and publish counts of significant differences."""
    scores = materialize(scores)
    pair_tests = materialize(compare_systems(scores))
    with publish(scores.sparkSession, output) as report:
        summary = add_significance(report, pair_tests, scores, metrics, focus, alpha)
    return Published(report.folder, summary)


@tidy
def pair_test_report(scores: DataFrame, output: str, alpha: float = ALPHA) -> Published:
    """Publish t-test and Wilcoxon results for every system pair in the stored scores."""
    flagged_tests = with_significance_flags(materialize(compare_systems(scores)), alpha)
    with publish(scores.sparkSession, output) as report:
        rounded_tests = add_pair_tests(report, flagged_tests)
    return Published(report.folder, rounded_tests)


@tidy
def p_value_report(scores: DataFrame, output: str) -> Published:
    """Publish t-test and Wilcoxon p-values for stored scores as system-by-system matrices."""
    pair_tests = materialize(compare_systems(scores))
    with publish(scores.sparkSession, output) as report:
        cells = add_p_value_matrices(report, pair_tests, scores)
    return Published(report.folder, cells)


@tidy
def significance_from_matrices(
    spark: SparkSession, matrices: str, output: str, alpha: float = ALPHA
) -> Published:
    """Test all system pairs from a folder of saved score matrices, without reading the runs."""
    systems, scores = read_saved_matrices(spark, matrices)
    pair_tests = materialize(compare_systems(materialize(scores), systems=systems))
    flagged_tests = with_significance_flags(pair_tests, alpha)
    with publish(spark, output) as report:
        add_p_value_matrices(report, flagged_tests, systems)
        rounded_tests = add_pair_tests(report, flagged_tests)
    return Published(report.folder, rounded_tests)
