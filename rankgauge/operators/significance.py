"""Pairwise significance tests between systems, with topics as the paired observations.

Metric and system pair are grouping keys, so one job tests every pair for every metric.
Functions that take scores scan them several times, so pass a stored or materialized table.
"""

from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.distributions import student_two_sided, upper_tail
from rankgauge.functions.rounding import divide_or_zero
from rankgauge.metric import Metric
from rankgauge.operators.signed_rank import MOMENT_COLUMNS, signed_rank_tests
from rankgauge.operators.skew import find_hot_keys_from_counts, number_rows
from rankgauge.operators.systems import (
    METRIC_PAIR_KEY,
    PAIR_KEY,
    get_paired_scores,
    get_scored_pairs,
)
from rankgauge.workspace import create_dataframe, materialize, tidy

# Default significance level.
ALPHA = 0.05

TEST_RESULT_COLUMNS = ["t_stat", "t_p", "w_stat", "w_p"]
SIGNIFICANCE_COLUMNS = [
    "t_stat",
    "t_p",
    "t_significant",
    "w_stat",
    "w_p",
    "w_significant",
]

_PREFIX_BY_TEST = {"t": "t", "wilcoxon": "w"}
_MAX_REQUIRED_TOPICS = 1e12
_STEPS_PER_SLICE = 10_000


def t_tests(scores: DataFrame) -> DataFrame:
    """Run a two-sided paired t-test on each pair of systems with common topics.

    ``t_stat`` and ``t_p`` are null if there are fewer than two topics or all differences are zero.
    A constant nonzero difference gives an infinite statistic and a p-value of 0.
    """
    moments = (
        get_paired_scores(scores)
        .groupBy(*METRIC_PAIR_KEY)
        .agg(
            F.count("*").alias("n_topics"),
            F.avg("difference").alias("mean_difference"),
            F.stddev_samp("difference").alias("deviation"),
            F.min("difference").alias("lowest"),
            F.max("difference").alias("highest"),
        )
    )
    return _with_t_test(moments)


def both_tests(scores: DataFrame) -> DataFrame:
    """Run the t-test and the signed-rank test on each pair, using one self-join of the scores."""
    return _with_t_test(signed_rank_tests(scores))


def _with_t_test(moments: DataFrame) -> DataFrame:
    n, (mean, stddev, min_diff, max_diff) = F.col("n_topics"), map(
        F.col, MOMENT_COLUMNS
    )
    statistic = (
        F.when(n < 2, None)
        .when(min_diff < max_diff, F.try_divide(mean, stddev / F.sqrt(n)))
        .when(min_diff != 0, min_diff * float("inf"))
    )
    return (
        moments.withColumns({"t_stat": statistic, "freedom": n - 1})
        .withColumn("t_p", student_two_sided("t_stat", "freedom"))
        .drop("deviation", "lowest", "highest", "freedom")
    )


def compare_systems(
    scores: DataFrame,
    test: Callable[[DataFrame], DataFrame] = both_tests,
    systems: DataFrame | None = None,
) -> DataFrame:
    """Run a test on every pair of systems for every metric, using their common topics.

    ``systems`` lists each ``metric`` and ``run_id`` to compare and defaults to those with scores.
    Pairs without common topics are retained with null statistics. Results are not rounded.
    """
    pairs = get_scored_pairs(scores if systems is None else systems)
    compared = pairs.join(test(scores), METRIC_PAIR_KEY, "left")
    return compared.fillna(
        0, [name for name in compared.columns if name.startswith("n_")]
    )


def _null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so an undefined p-value is not significant."""
    return F.coalesce(condition, F.lit(False))


def with_significance_flags(compared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``t_significant`` and ``w_significant``, true when the p-value is below ``alpha``."""
    return compared.withColumns(
        {
            f"{prefix}_significant": _null_to_false(F.col(f"{prefix}_p") < alpha)
            for prefix in _PREFIX_BY_TEST.values()
        }
    )


def _with_pair_count(compared: DataFrame) -> DataFrame:
    """Materialize the comparisons and add the number of pairs per metric as ``_n_pairs``."""
    materialized = materialize(compared)
    pair_counts = materialized.groupBy("metric").agg(F.count("*").alias("_n_pairs"))
    return materialized.join(F.broadcast(pair_counts), "metric")


def with_bonferroni_correction(compared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add p-values and significance flags corrected for the number of pairs per metric."""
    n_pairs = F.col("_n_pairs")
    columns = {}
    for prefix in _PREFIX_BY_TEST.values():
        p = F.col(f"{prefix}_p")
        columns[f"{prefix}_p_adjusted"] = _clip_p_value(p * n_pairs, p)
        columns[f"{prefix}_significant"] = _null_to_false(p <= alpha / n_pairs)
    return _with_pair_count(compared).withColumns(columns).drop("_n_pairs")


@tidy
def with_stepwise_corrections(compared: DataFrame, p_value: str = "t_p") -> DataFrame:
    """Add two stepwise p-value corrections with more power than Bonferroni at the same alpha.

    ``holm_p`` controls the family-wise error rate (Holm, 1979), and ``fdr_p`` the false discovery
    rate (Benjamini and Hochberg, 1995). Null p-values still count toward the number of pairs.
    """
    p = F.col(p_value)
    n_pairs = F.col("_n_pairs")
    rank = F.col("pos")
    pairs = _with_pair_count(compared)
    (hot,) = find_hot_keys_from_counts(pairs, F.lit(1), ["metric"])
    ranked = materialize(
        number_rows(
            pairs, ["metric"], [p.asc_nulls_last(), *PAIR_KEY], hot=hot
        ).withColumns(
            {
                "holm_p": p * (n_pairs - rank + 1),
                "fdr_p": p * n_pairs / rank,
                "_part": F.floor(rank / _STEPS_PER_SLICE),
            }
        )
    )
    # Compute the running max and min within rank buckets, then across one summary row per bucket.
    preceding_buckets = Window.partitionBy("metric").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_bounds = ranked.groupBy("metric", "_part").agg(
        F.max(F.max("holm_p"))
        .over(preceding_buckets.orderBy("_part"))
        .alias("_before"),
        F.min(F.min("fdr_p"))
        .over(preceding_buckets.orderBy(F.desc("_part")))
        .alias("_after"),
    )
    bucket_window = Window.partitionBy("metric", "_part")
    adjusted = {
        "holm_p": F.greatest(
            "_before", F.max("holm_p").over(bucket_window.orderBy(rank))
        ),
        "fdr_p": F.least(
            "_after", F.min("fdr_p").over(bucket_window.orderBy(rank.desc()))
        ),
    }
    return ranked.join(bucket_bounds, ["metric", "_part"]).select(
        *compared.columns,
        *[_clip_p_value(value, p).alias(name) for name, value in adjusted.items()],
    )


def _clip_p_value(adjusted_p: Column, raw_p: Column) -> Column:
    return F.when(raw_p.isNotNull(), F.least(adjusted_p, F.lit(1.0)))


def count_significant(
    flagged_pairs: DataFrame, metrics: Sequence[Metric], decimals: int
) -> DataFrame:
    """Return each metric's pair count, and the number and percentage significant per test."""
    prefixes = _PREFIX_BY_TEST.values()
    counts = flagged_pairs.groupBy("metric").agg(
        F.count("*").alias("total_pairs"),
        *[
            F.count_if(f"{prefix}_significant").alias(f"{prefix}_sig_pairs")
            for prefix in prefixes
        ],
    )
    output_cols = []
    for prefix in prefixes:
        n_significant = F.col(f"{prefix}_sig_pairs")
        percent = F.bround(divide_or_zero(100 * n_significant, "total_pairs"), decimals)
        output_cols += [n_significant, percent.alias(f"{prefix}_sig_pct")]
    labels = [(metric.label,) for metric in metrics]
    return (
        create_dataframe(flagged_pairs.sparkSession, labels, "metric string")
        .join(counts, "metric", "left")
        .fillna(0)
        .select("metric", "total_pairs", *output_cols)
    )


def count_significant_after_bonferroni(
    compared: DataFrame, metrics: Sequence[Metric], alpha: float = ALPHA
) -> DataFrame:
    """Return each metric's corrected alpha and the number of pairs that remain significant."""
    counts = count_significant(
        with_bonferroni_correction(compared, alpha), metrics, decimals=2
    )
    metric_col, total_col, *test_cols = counts.columns
    adjusted_alpha = F.try_divide(F.lit(alpha), F.col(total_col)).alias(
        "adjusted_alpha"
    )
    return counts.select(metric_col, total_col, adjusted_alpha, *test_cols)


def filter_significant(flagged_pairs: DataFrame) -> DataFrame:
    """Return significant results, one row per pair and test, with the statistic and p-value."""
    test_structs = [
        F.struct(
            F.lit(name).alias("test_name"),
            F.col(f"{prefix}_stat").alias("statistic"),
            F.col(f"{prefix}_p").alias("p_value"),
            F.col(f"{prefix}_significant").alias("significant"),
        )
        for name, prefix in _PREFIX_BY_TEST.items()
    ]
    return (
        flagged_pairs.select(*METRIC_PAIR_KEY, F.inline(F.array(*test_structs)))
        .where("significant")
        .select("metric", "test_name", *PAIR_KEY, "statistic", "p_value")
    )


def _mirror_pairs(compared: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Emit each pair in both orders, given (original, swapped) SQL expressions for each column."""
    structs = [
        F.struct(
            *[F.expr(exprs[direction]).alias(name) for name, exprs in columns.items()]
        )
        for direction in (0, 1)
    ]
    return compared.select("metric", F.inline(F.array(*structs)))


def run_one_sided_tests(compared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """For each ordered pair, run both one-sided tests of whether ``run_a`` is the better system."""
    ordered_pairs = _mirror_pairs(
        compared,
        run_a=("run_a", "run_b"),
        run_b=("run_b", "run_a"),
        t_stat=("t_stat", "-t_stat"),
        t_p=("t_p", "t_p"),
        w_plus=("w_plus", "w_minus"),
        w_p=("w_p_greater", "w_p_less"),
    ).withColumn("t_p", upper_tail(F.col("t_stat"), F.col("t_p")))
    return ordered_pairs.select(
        *METRIC_PAIR_KEY,
        "t_stat",
        "t_p",
        _null_to_false(F.col("t_p") < alpha).alias("t_better"),
        "w_plus",
        "w_p",
        _null_to_false(F.col("w_p") < alpha).alias("w_better"),
    )


def build_p_value_cells(compared: DataFrame, systems: DataFrame) -> DataFrame:
    """Build both tests' symmetric system-by-system p-value matrices in long format.

    The diagonal is 1 for each ``metric`` and ``run_id`` in ``systems``. Null signed-rank p-values
    are filled with 1; null t-test p-values stay null.
    """
    w_p = "coalesce(w_p, 1d)"
    off_diagonal = _mirror_pairs(
        compared,
        row_run=("run_a", "run_b"),
        column_run=("run_b", "run_a"),
        t_p=("t_p", "t_p"),
        w_p=(w_p, w_p),
    )
    diagonal = systems.select(
        "metric", F.col("run_id").alias("row_run"), F.col("run_id").alias("column_run")
    ).distinct()
    return off_diagonal.unionByName(
        diagonal.withColumns({"t_p": F.lit(1.0), "w_p": F.lit(1.0)})
    )


def with_required_sample_size(
    compared: DataFrame, alpha: float = ALPHA, power: float = 0.8
) -> DataFrame:
    """Add each pair's ``effect_size`` and the ``topics_needed`` for the t-test to detect it.

    The effect size is the mean of the differences divided by their standard deviation. The sample
    size follows Guenther (1981), and is null if the effect is undefined, zero or negligible.
    """
    z_alpha = NormalDist().inv_cdf(1 - alpha / 2)
    z_beta = NormalDist().inv_cdf(power)
    n_required = (
        F.try_divide(F.lit(z_alpha + z_beta), "effect_size") ** 2 + z_alpha**2 / 2
    )
    effects = compared.withColumn(
        "effect_size", F.try_divide("t_stat", F.sqrt("n_topics"))
    )
    return effects.withColumn(
        "topics_needed", F.when(n_required < _MAX_REQUIRED_TOPICS, F.ceil(n_required))
    )


def find_significant_wins(compared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return the ``winner`` and ``loser`` of each pair with a significant t-test on one metric."""
    a_wins = F.col("mean_difference") > 0
    return compared.where(F.col("t_p") < alpha).select(
        F.when(a_wins, F.col("run_a")).otherwise(F.col("run_b")).alias("winner"),
        F.when(a_wins, F.col("run_b")).otherwise(F.col("run_a")).alias("loser"),
    )


def with_win_counts(systems: DataFrame, wins: DataFrame) -> DataFrame:
    """Add ``n_beaten``, the number of systems that a system beats, and ``n_beaten_by``."""
    is_winner = F.col("side") == "winner"
    counts = (
        wins.unpivot([], ["winner", "loser"], "side", "run_id")
        .groupBy("run_id")
        .agg(
            F.count_if(is_winner).alias("n_beaten"),
            F.count_if(~is_winner).alias("n_beaten_by"),
        )
    )
    return systems.join(counts, "run_id", "left").fillna(0, ["n_beaten", "n_beaten_by"])
