"""Compute rank correlations between the system orderings of different metrics.

Each observation is a system's mean score. Kendall's pair counts are computed by sorting, using
S log S rows for S systems, rather than by comparing all pairs of systems.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.distributions import (
    inversion_count_cdf,
    normal_two_sided,
    student_two_sided,
)
from rankgauge.functions.rounding import (
    round_float_noise,
    round_columns,
    round_to_two_decimals,
)
from rankgauge.metric import FAMILIES, Metric
from rankgauge.operators.summaries import system_means, with_midranks
from rankgauge.workspace import create_dataframe

MetricPair = tuple[Metric, Metric]

METRIC_COLUMNS = ["metric_a", "metric_b"]

# Maximum number of systems for which Kendall's p-value is exact when neither metric has ties.
KENDALL_EXACT_LIMIT = 33


def distinct_pairs(metrics: Iterable[Metric]) -> list[MetricPair]:
    """Return all unordered pairs of metrics, sorted by label."""
    return list(combinations(sorted(metrics, key=lambda metric: metric.label), 2))


def same_depth_pairs(depths: Iterable[int]) -> list[MetricPair]:
    """Return all unordered pairs of metric families at each depth."""
    return [
        (Metric(a, k), Metric(b, k))
        for k in depths
        for a, b in combinations(FAMILIES, 2)
    ]


def same_family_pairs(metrics: Sequence[Metric]) -> list[MetricPair]:
    """Return all ordered pairs of metrics within each family."""
    return [(a, b) for a, b in product(metrics, repeat=2) if a.family == b.family]


def correlate_metrics(scores: DataFrame, pairs: Iterable[MetricPair]) -> DataFrame:
    """Compute Spearman's rho and Kendall's tau-b, with two-sided p-values, for each metric pair.

    Only systems with scores for all the metrics are compared. Coefficients are null if all systems
    tie on a metric. Results are not rounded.
    """
    pairs = list(dict.fromkeys(pairs))
    label_pairs = create_dataframe(
        scores.sparkSession,
        [(a.label, b.label) for a, b in pairs],
        "metric_a string, metric_b string",
    )
    labels = list(dict.fromkeys(metric.label for pair in pairs for metric in pair))
    stats = _aggregate_correlation_stats(
        _count_concordance(
            _pair_metric_ranks(_rank_systems(scores, labels), label_pairs)
        )
    )
    return (
        label_pairs.join(_with_kendall(_with_spearman(stats)), METRIC_COLUMNS, "left")
        .fillna(0, ["n_runs", "concordant", "discordant"])
        .select(
            *METRIC_COLUMNS,
            "n_runs",
            "spearman",
            "spearman_p",
            "concordant",
            "discordant",
            "kendall_tau",
            "kendall_p",
        )
    )


def _rank_systems(scores: DataFrame, labels: list[str]) -> DataFrame:
    """Return one row per system with a map from metric to the system's rank statistics."""
    means = (
        system_means(scores.where(F.col("metric").isin(labels)))
        .withColumn("n_metrics", F.count("*").over(Window.partitionBy("run_id")))
        .where(F.col("n_metrics") == len(labels))
    )
    rank_stats = F.expr("""struct(
        bigint(midrank - (n_tied + 1) / 2) AS n_lower,
        midrank - (n_runs + 1) / 2 AS centred,
        double(n_tied) AS n_tied)""")
    return (
        with_midranks(means)
        .withColumn("n_runs", F.count("*").over(Window.partitionBy("metric")))
        .groupBy("run_id", "n_runs")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("metric", rank_stats))).alias(
                "standings"
            )
        )
    )


def _pair_metric_ranks(ranks: DataFrame, label_pairs: DataFrame) -> DataFrame:
    """Return rank statistics ``a`` and ``b`` for each requested metric pair and system.

    ``label_pairs`` is safe to broadcast: its size depends on the caller's list, not on the data.
    """
    return (
        ranks.select(
            "n_runs", "standings", F.explode("standings").alias("metric_a", "a")
        )
        .join(F.broadcast(label_pairs), "metric_a")
        .selectExpr(*METRIC_COLUMNS, "n_runs", "a", "standings[metric_b] AS b")
    )


def _count_concordance(paired_ranks: DataFrame) -> DataFrame:
    """Count each system's concordant and discordant pairs with the systems below it under ``a``.

    Two unequal ranks under ``b`` have exactly one most significant differing bit. So for each bit,
    the systems that share all higher bits are sorted by ``a``, and each one counts the preceding
    systems with the opposite bit value. Ties under either metric are never counted.
    """
    lower_rank_window = (
        Window.partitionBy(
            F.expr("shiftright(b.n_lower, bit + 1)"), "bit", *METRIC_COLUMNS
        )
        .orderBy("a.n_lower")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_bit_set = F.getbit("b.n_lower", "bit") == 1
    bit_index = F.expr("explode(sequence(0, length(bin(n_runs)) - 1))")
    return paired_ranks.withColumn("bit", bit_index).withColumns(
        {
            "concordant": F.when(
                is_bit_set, F.count_if(~is_bit_set).over(lower_rank_window)
            ).otherwise(0),
            "discordant": F.when(is_bit_set, 0).otherwise(
                F.count_if(is_bit_set).over(lower_rank_window)
            ),
        }
    )


def _aggregate_correlation_stats(concordance_counts: DataFrame) -> DataFrame:
    """Aggregate the statistics needed for both coefficients into one row per metric pair.

    Sums over groups of t tied systems are computed per system, with each term divided by t.
    """
    system_terms = {"products": "a.centred * b.centred"}
    for side in "ab":
        t = f"{side}.n_tied"
        system_terms |= {
            f"squares_{side}": f"pow({side}.centred, 2)",
            f"tied_pairs_{side}": f"({t} - 1) / 2",
            f"tied_triples_{side}": f"({t} - 1) * ({t} - 2)",
            f"tied_variance_{side}": f"({t} - 1) * (2 * {t} + 5)",
        }
    return concordance_counts.groupBy(*METRIC_COLUMNS, "n_runs").agg(
        F.sum("concordant").alias("concordant"),
        F.sum("discordant").alias("discordant"),
        *[
            F.expr(f"sum({term}) FILTER (WHERE bit = 0)").alias(name)
            for name, term in system_terms.items()
        ],
    )


def _with_spearman(stats: DataFrame) -> DataFrame:
    t_stat = """CASE WHEN abs(spearman) >= 1 THEN double('inf')
        ELSE spearman * sqrt(freedom / (1 - spearman * spearman)) END"""
    return (
        stats.selectExpr(
            "*",
            "try_divide(products, sqrt(squares_a * squares_b)) AS spearman",
            "n_runs - 2 AS freedom",
        )
        .withColumn("t", F.expr(t_stat))
        .withColumn("spearman_p", student_two_sided("t", "freedom"))
    )


def _with_kendall(stats: DataFrame) -> DataFrame:
    untied_product = (
        "(n * (n - 1) / 2 - tied_pairs_a) * (n * (n - 1) / 2 - tied_pairs_b)"
    )
    variance = """(n * (n - 1) * (2 * n + 5) - tied_variance_a - tied_variance_b) / 18
        + try_divide(2 * tied_pairs_a * tied_pairs_b, n * (n - 1))
        + try_divide(tied_triples_a * tied_triples_b, 9 * n * (n - 1) * (n - 2))"""
    is_exact = f"tied_pairs_a + tied_pairs_b = 0 AND (n <= {KENDALL_EXACT_LIMIT} OR rarer <= 1)"
    p_value = (
        F.when(F.isnull("kendall_tau"), None)
        .when(
            F.expr(is_exact), F.least(2 * inversion_count_cdf("n", "rarer"), F.lit(1.0))
        )
        .otherwise(normal_two_sided("z"))
    )
    return (
        stats.selectExpr(
            "*", "double(n_runs) AS n", "least(concordant, discordant) AS rarer"
        )
        .selectExpr(
            "*",
            f"try_divide(concordant - discordant, sqrt({untied_product})) AS kendall_tau",
            f"try_divide(concordant - discordant, sqrt({variance})) AS z",
        )
        .withColumn("kendall_p", p_value)
    )


def format_comparisons(correlations: DataFrame) -> DataFrame:
    """Round coefficients and p-values to 6 decimals and label each pair like ``P@10 vs MAP@10``."""
    value_cols = ["spearman", "spearman_p", "kendall_tau", "kendall_p"]
    label = F.concat_ws(" vs ", *METRIC_COLUMNS).alias("metric_pair")
    return round_columns(correlations.select(label, *value_cols), *value_cols)


def with_delta(correlations: DataFrame) -> DataFrame:
    """Return both coefficients and their ``delta``, Spearman's rho minus Kendall's tau."""
    spearman = round_float_noise(F.col("spearman"))
    kendall = round_float_noise(F.col("kendall_tau"))
    return correlations.select(
        *METRIC_COLUMNS,
        spearman.alias("spearman"),
        kendall.alias("kendall_tau"),
        round_to_two_decimals(spearman - kendall).alias("delta"),
    )


def correlation_matrix(
    scores: DataFrame, row_metrics: Sequence[Metric], column_metrics: Sequence[Metric]
) -> DataFrame:
    """Pivot correlations to one row per ``method`` and row metric, rounded to 2 decimals."""
    return (
        correlate_metrics(scores, product(row_metrics, column_metrics))
        .withColumnRenamed("kendall_tau", "kendall")
        .unpivot(METRIC_COLUMNS, ["spearman", "kendall"], "method", "coefficient")
        .groupBy("method", "metric_a")
        .pivot("metric_b", [metric.label for metric in column_metrics])
        .agg(F.max(round_to_two_decimals(F.col("coefficient"))))
        .toDF("method", "row_metric", *[metric.column for metric in column_metrics])
    )
