"""Approximate run statistics in a single scan, shuffling only a fixed-size sketch per system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.rankings import filter_valid_results
from rankgauge.operators.skew import broadcast_if_small, get_shuffle_partitions
from rankgauge.operators.systems import PAIR_KEY, build_system_pairs
from rankgauge.schema import JUDGMENT_KEY
from rankgauge.workspace import materialize

SCORE_QUANTILES = {"score_p05": 0.05, "score_p50": 0.5, "score_p95": 0.95}

# 2^14 entries per sketch give a standard error of 0.8% and take at most 128 KiB.
_SKETCH_LG_K = 14
_MAX_BROADCAST_SKETCHES = 1000
_QUANTILE_ACCURACY = 1000


def sketch_runs(runs: DataFrame) -> DataFrame:
    """Return each run's exact ``n_rows``, with approximate ``distinct_docs`` and score quantiles."""
    # Hash the ids first because the HLL sketch ignores empty strings.
    doc_sketch = F.hll_sketch_agg(F.xxhash64("doc_id"), _SKETCH_LG_K)
    quantiles = F.percentile_approx(
        "score", list(SCORE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_valid_results(runs)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(doc_sketch).alias("distinct_docs"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(SCORE_QUANTILES)
            ],
        )
    )


def estimate_run_overlaps(runs: DataFrame) -> DataFrame:
    """Estimate the ``jaccard`` similarity between the result sets of each pair of runs."""
    sketches = materialize(
        filter_valid_results(runs)
        .groupBy("run_id")
        .agg(
            F.theta_sketch_agg(F.xxhash64(*JUDGMENT_KEY), _SKETCH_LG_K).alias("sketch")
        )
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = (
        F.theta_sketch_estimate("sketch_a")
        + F.theta_sketch_estimate("sketch_b")
        - intersection_size
    )
    lookup = broadcast_if_small(sketches, _MAX_BROADCAST_SKETCHES)
    return (
        build_system_pairs(sketches.select("run_id"))
        .repartition(get_shuffle_partitions(runs), *PAIR_KEY)
        .join(lookup.toDF("run_a", "sketch_a"), "run_a", "left")
        .join(lookup.toDF("run_b", "sketch_b"), "run_b", "left")
        .select(
            *PAIR_KEY,
            F.least(intersection_size / union_size, F.lit(1.0)).alias("jaccard"),
        )
    )
