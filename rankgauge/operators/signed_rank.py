"""The Wilcoxon signed-rank test over any number of topics.

Ranking a pair's differences with one window would send all its topics to one task. Instead, rows
are aggregated by absolute difference and ranked within narrow range buckets (the ``band`` column).
Each bucket's ranks are then offset by the number of differences in lower buckets. A bucket covers
about a million fixed-point values, and scores from 0 to 1 span about a million buckets, regardless
of the number of topics. If no pair has more than about a million topics, each uses a single bucket.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankgauge.functions.distributions import (
    normal_two_sided,
    cdf_from_pmf,
    subset_sum_pmf,
    upper_tail,
)
from rankgauge.functions.rounding import to_fixed_point
from rankgauge.operators.skew import repartition_by_key
from rankgauge.operators.systems import METRIC_PAIR_KEY, get_paired_scores

# Maximum topic counts for exact p-values: in general, and when no difference is zero or tied.
EXACT_LIMIT = 13
UNTIED_EXACT_LIMIT = 50

# If no system has more topics than this, each pair uses a single bucket, which saves two shuffles.
SINGLE_BAND_LIMIT = 1_000_000

MOMENT_COLUMNS = ["mean_difference", "deviation", "lowest", "highest"]

_BAND_BITS = 20

# Twice each difference's midrank, always an integer: the first plus the last rank of its tie group.
_DOUBLED_RANKS_SQL = """transform(sequence(1, int(n_nonzero)), r ->
    array_max(filter(sequence(1, r), s -> s = 1 OR getbit(tie_ends, s - 1) = 1))
    + array_min(filter(sequence(r, int(n_nonzero)), e -> getbit(tie_ends, e) = 1)))"""


def signed_rank_tests(
    scores: DataFrame, single_band_limit: int = SINGLE_BAND_LIMIT
) -> DataFrame:
    """Run the signed-rank test on each pair of systems with common topics.

    Zero differences are dropped and ties get their average rank. ``w_plus`` and ``w_minus`` are
    the rank sums of the positive and negative differences and ``w_stat`` is the smaller one.
    ``w_p`` is two-sided; ``w_p_greater`` and ``w_p_less`` test whether ``run_a`` is better or
    worse, respectively. All are null if every difference is zero.

    The same aggregation computes the ``MOMENT_COLUMNS`` of the differences for the t-test.
    """
    n_scores, n_systems, max_topics = (
        scores.groupBy("metric", "run_id")
        .count()
        .agg(F.sum("count"), F.count_distinct("run_id"), F.max("count"))
        .fillna(0)
        .first()
    )
    differences = get_paired_scores(
        repartition_by_key(scores, ["metric", "topic_id"], n_scores)
    )
    bucket = F.shiftright("size", _BAND_BITS)
    if max_topics <= single_band_limit:
        max_paired_rows = n_scores * (n_systems - 1) // 2
        differences = repartition_by_key(differences, METRIC_PAIR_KEY, max_paired_rows)
        bucket = F.lit(0)
    diff_counts = _count_abs_differences(differences).withColumn("band", bucket)
    return _with_p_values(_compute_rank_sums(_rank_within_bands(diff_counts)))


def _count_abs_differences(differences: DataFrame) -> DataFrame:
    """Aggregate counts and moments by pair and absolute difference."""
    difference = F.col("difference")
    return differences.groupBy(
        *METRIC_PAIR_KEY, F.abs(to_fixed_point(difference)).alias("size")
    ).agg(
        F.count("*").alias("n_topics"),
        F.count_if(difference != 0).alias("n_nonzero"),
        F.count_if(difference > 0).alias("n_positive"),
        F.sum(difference).alias("total"),
        (F.var_pop(difference) * F.count("*")).alias("squares"),
        F.min(difference).alias("lowest"),
        F.max(difference).alias("highest"),
    )


def _recenter_sum_of_squares(group_cols: list[str]) -> Column:
    """Recenter a partial aggregate's sum of squares from its own mean to the group mean."""
    window = Window.partitionBy(*group_cols)
    delta = F.expr("total / n_topics") - F.sum("total").over(window) / F.sum(
        "n_topics"
    ).over(window)
    return F.col("squares") + F.col("n_topics") * delta * delta


def _moment_merge_exprs() -> list[Column]:
    agg_funcs = {"total": F.sum, "squares": F.sum, "lowest": F.min, "highest": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _count_preceding_nonzero(group_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("n_nonzero").over(window), F.lit(0))


def _tie_boundary_bitmask(bits: str, shift: str) -> Column:
    """Build a bitmask with bit r set if a tie group ends at rank r, up to the exact-test limit."""
    shifted = f"if({shift} <= {EXACT_LIMIT}, shiftleft({bits}, int({shift})), 0)"
    return F.bit_or(F.expr(shifted)).alias("tie_ends")


def _rank_within_bands(diff_counts: DataFrame) -> DataFrame:
    """Aggregate to one row per pair and bucket, using ranks local to the bucket."""
    return (
        diff_counts.withColumn(
            "below", _count_preceding_nonzero(["band", *METRIC_PAIR_KEY], "size")
        )
        .withColumn("squares", _recenter_sum_of_squares(["band", *METRIC_PAIR_KEY]))
        .groupBy("band", *METRIC_PAIR_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_topics", "n_nonzero", "n_positive")
            ],
            F.expr("sum(n_positive * (below + (n_nonzero + 1) / 2))").alias("w_plus"),
            F.expr("sum(pow(n_nonzero, 3) - n_nonzero)").alias("tie_term"),
            _tie_boundary_bitmask("1", "below + n_nonzero"),
            *_moment_merge_exprs(),
        )
    )


def _compute_rank_sums(bucket_stats: DataFrame) -> DataFrame:
    """Aggregate to one row per pair, offsetting local ranks by the counts in lower buckets."""
    adjusted_w_plus = F.expr("w_plus + n_positive * double(below)")
    return (
        bucket_stats.withColumn(
            "below", _count_preceding_nonzero(METRIC_PAIR_KEY, "band")
        )
        .withColumn("squares", _recenter_sum_of_squares(METRIC_PAIR_KEY))
        .groupBy(*METRIC_PAIR_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_topics", "n_nonzero", "tie_term")
            ],
            F.sum(F.when(F.col("n_nonzero") > 0, adjusted_w_plus)).alias("w_plus"),
            _tie_boundary_bitmask("tie_ends", "below"),
            *_moment_merge_exprs(),
        )
    )


def _with_p_values(rank_sums: DataFrame) -> DataFrame:
    """Add p-values, computed exactly where the topic limits allow.

    Otherwise, fall back to the normal approximation without continuity correction.
    """
    rank_total = "double(n_nonzero) * (n_nonzero + 1) / 2"
    variance = f"{rank_total} * (2 * n_nonzero + 1) / 12 - tie_term / 48"
    is_untied = F.expr("tie_term = 0 AND n_nonzero = n_topics")

    def lower_tail_p(rank_sum_col: str, z: Column) -> Column:
        return F.coalesce(
            F.when(is_untied, cdf_from_pmf("untied_shares", rank_sum_col)),
            cdf_from_pmf("doubled_shares", f"2 * {rank_sum_col}"),
            upper_tail(-z, F.col("normal_p")),
        )

    return (
        rank_sums.join(
            F.broadcast(_build_untied_distributions(rank_sums.sparkSession)),
            "n_nonzero",
            "left",
        )
        .selectExpr(
            "*",
            f"{rank_total} - w_plus AS w_minus",
            f"try_divide(w_plus - {rank_total} / 2, sqrt({variance})) AS z",
            f"if(n_topics <= {EXACT_LIMIT} AND n_nonzero > 0, {_DOUBLED_RANKS_SQL}, NULL) AS doubled",
        )
        .withColumn("normal_p", normal_two_sided("z"))
        .withColumn("doubled_shares", subset_sum_pmf("doubled"))
        # The null distribution is symmetric, so P(W >= w_plus) = P(W <= w_minus).
        .withColumns(
            {
                "w_p_less": lower_tail_p("w_plus", F.col("z")),
                "w_p_greater": lower_tail_p("w_minus", -F.col("z")),
            }
        )
        .selectExpr(
            *METRIC_PAIR_KEY,
            "n_topics",
            "n_nonzero",
            "w_plus",
            "w_minus",
            "least(w_plus, w_minus) AS w_stat",
            "if(n_nonzero > 0, 2 * least(0.5d, w_p_less, w_p_greater), NULL) AS w_p",
            "w_p_greater",
            "w_p_less",
            "total / n_topics AS mean_difference",
            "sqrt(try_divide(squares, n_topics - 1)) AS deviation",
            "lowest",
            "highest",
        )
    )


def _build_untied_distributions(spark: SparkSession) -> DataFrame:
    """Build a 50-row lookup of exact null distributions, keyed by number of untied differences."""
    return spark.range(1, UNTIED_EXACT_LIMIT + 1, numPartitions=1).select(
        F.col("id").alias("n_nonzero"),
        subset_sum_pmf("sequence(1, int(id))").alias("untied_shares"),
    )
