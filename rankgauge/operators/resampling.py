"""Compute nonparametric confidence intervals and significance tests by resampling topics.

Topics are partitioned into blocks of bounded size. Each task resamples one block and returns a
partial sum per replicate for Spark to aggregate, so no task needs all of a system's topics. Results
are deterministic across clusters for the same seed and scores. Scores are read several times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rankgauge.functions import kernels
from rankgauge.functions.rounding import round_float_noise
from rankgauge.operators.skew import (
    broadcast_if_small,
    find_hot_keys_from_counts,
    number_rows,
    get_shuffle_partitions,
)
from rankgauge.operators.systems import (
    METRIC_PAIR_KEY,
    get_paired_scores,
    get_scored_pairs,
)
from rankgauge.workspace import materialize

TOPICS_PER_BLOCK = 4096

_SYSTEM_KEY = ["metric", "run_id"]
_PAIR_SCHEMA = "metric string, run_a string, run_b string"
_PAIRS_PER_TILE = 32
_REPLICATE_BUCKETS = 32


def _hash_bucket(n_buckets: Column | int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def _repartition_and_group(df: DataFrame, *group_cols: str) -> GroupedData:
    """Group into blocks, repartitioning so Spark does not coalesce the small but expensive partitions."""
    return df.repartition(get_shuffle_partitions(df), *group_cols).groupBy(*group_cols)


def _merge_partial_sums(
    partial_sums: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and replicate with its ``total`` across all blocks.

    Several replicates are packed into each shuffled row to avoid repeating the key for each one.
    """
    bucket_starts = F.explode(
        F.sequence(F.lit(0), F.size("sums") - 1, F.lit(_REPLICATE_BUCKETS))
    )
    sum_exprs = [
        F.sum(F.get("sums", F.col("start") + offset))
        for offset in range(_REPLICATE_BUCKETS)
    ]
    return (
        partial_sums.withColumn("start", bucket_starts)
        .groupBy(*group_cols, "start")
        .agg(F.array(*sum_exprs).alias("totals"))
        .select(*group_cols, F.explode("totals").alias("total"))
        .where(F.isnotnull("total"))
    )


def compute_bootstrap_intervals(
    scores: DataFrame,
    confidence: float = 0.95,
    replicates: int = 10_000,
    seed: int = 0,
    topics_per_block: int = TOPICS_PER_BLOCK,
) -> DataFrame:
    """Compute each system's ``mean_value`` and bootstrap percentile interval (``ci_low``, ``ci_high``).

    Each replicate samples as many topics as the system has, with replacement. A seeded multinomial
    allocates the samples to blocks, so this is exactly equivalent to sampling from all topics.
    """
    system_stats = materialize(
        scores.groupBy(*_SYSTEM_KEY).agg(
            F.count("*").alias("n_topics"),
            F.avg("value").alias("mean_value"),
            (F.min("value") == F.max("value")).alias("is_constant"),
        )
    )
    (hot_keys,) = find_hot_keys_from_counts(
        system_stats, F.col("n_topics"), _SYSTEM_KEY
    )
    block_scores = (
        number_rows(scores, _SYSTEM_KEY, [F.col("topic_id")], hot=hot_keys)
        .join(
            broadcast_if_small(system_stats.select(*_SYSTEM_KEY, "n_topics")),
            _SYSTEM_KEY,
        )
        .withColumn("block", F.floor((F.col("pos") - 1) / topics_per_block))
    )
    partial_sums = _repartition_and_group(
        block_scores, *_SYSTEM_KEY, "block"
    ).applyInPandas(
        lambda key, pdf: kernels.compute_bootstrap_sums(
            key, pdf, topics_per_block, replicates, seed
        ),
        "metric string, run_id string, sums array<double>",
    )
    tail_prob = (1 - confidence) / 2
    bounds = (
        _merge_partial_sums(partial_sums, _SYSTEM_KEY)
        .groupBy(*_SYSTEM_KEY)
        .agg(F.percentile("total", [tail_prob, 1 - tail_prob]).alias("bounds"))
    )

    def get_bound(index: int) -> Column:
        resampled_mean = round_float_noise(F.col("bounds")[index] / F.col("n_topics"))
        return F.when(F.col("is_constant"), F.col("mean_value")).otherwise(
            resampled_mean
        )

    return system_stats.join(bounds, _SYSTEM_KEY).select(
        *_SYSTEM_KEY,
        "n_topics",
        "mean_value",
        get_bound(0).alias("ci_low"),
        get_bound(1).alias("ci_high"),
    )


def run_randomization_tests(
    scores: DataFrame,
    replicates: int = 20_000,
    seed: int = 0,
    topics_per_block: int = TOPICS_PER_BLOCK,
) -> DataFrame:
    """Run a two-sided paired randomization test for each pair of systems.

    ``p_value`` is the fraction of random sign flips whose absolute sum is at least the observed
    one. Its standard error is at most 0.5 / sqrt(replicates). Both ``p_value`` and
    ``mean_difference`` are null for a pair with no common topics.
    """
    differences = get_paired_scores(scores).select(
        *METRIC_PAIR_KEY, "topic_id", "difference"
    )
    observed = materialize(
        differences.groupBy(*METRIC_PAIR_KEY).agg(
            F.count("*").alias("n_topics"), F.sum("difference").alias("observed")
        )
    )
    n_tiles = 1 + observed.count() // _PAIRS_PER_TILE
    n_blocks = 1 + scores.select("topic_id").distinct().count() // topics_per_block
    bucketed_differences = differences.withColumns(
        {
            "tile": _hash_bucket(n_tiles, *METRIC_PAIR_KEY),
            "block": _hash_bucket(n_blocks, "topic_id"),
        }
    )
    grouped_differences = _repartition_and_group(bucketed_differences, "tile", "block")
    if n_blocks == 1:
        extreme_counts = grouped_differences.applyInPandas(
            lambda key, pdf: kernels.count_extreme_flips(key, pdf, replicates, seed),
            f"{_PAIR_SCHEMA}, n_extreme long",
        )
    else:
        partial_sums = grouped_differences.applyInPandas(
            lambda key, pdf: kernels.compute_sign_flip_sums(key, pdf, replicates, seed),
            f"{_PAIR_SCHEMA}, sums array<double>",
        )
        extreme_counts = _count_extreme_totals(partial_sums, observed)
    return (
        get_scored_pairs(scores)
        .join(observed.join(extreme_counts, METRIC_PAIR_KEY), METRIC_PAIR_KEY, "left")
        .select(
            *METRIC_PAIR_KEY,
            F.coalesce("n_topics", F.lit(0)).alias("n_topics"),
            (F.col("observed") / F.col("n_topics")).alias("mean_difference"),
            (F.col("n_extreme") / replicates).alias("p_value"),
        )
    )


def _count_extreme_totals(partial_sums: DataFrame, observed: DataFrame) -> DataFrame:
    sums_with_observed = partial_sums.join(
        broadcast_if_small(observed), METRIC_PAIR_KEY
    )
    is_extreme = F.abs("total") >= F.abs("observed") - kernels.SUM_TOLERANCE
    return (
        _merge_partial_sums(sums_with_observed, [*METRIC_PAIR_KEY, "observed"])
        .groupBy(*METRIC_PAIR_KEY)
        .agg(F.count_if(is_extreme).alias("n_extreme"))
    )
