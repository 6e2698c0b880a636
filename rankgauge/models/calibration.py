"""Fit a per-system calibration curve that maps rank position to probability of relevance.

The curve is 1 / (1 + exp(-intercept - slope * ln(position))). Position is the only feature, so
Spark aggregates each run to one row of counts per position before fitting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.functions.kernels import fit_position_curve
from rankgauge.metric import MAIN_METRIC
from rankgauge.operators.judgments import get_document_grades, is_relevant, with_grades
from rankgauge.operators.rankings import get_top_results

CURVES_SCHEMA = "run_id string, n_examples bigint, intercept double, slope double"


def fit_curves(
    runs: DataFrame, qrels: DataFrame, depth: int = MAIN_METRIC.depth
) -> DataFrame:
    """Fit each run's coefficients to its judged results with a ridge penalty of 1."""
    return (
        with_grades(get_top_results(runs, depth), get_document_grades(qrels))
        .where("judged")
        .groupBy("run_id", "pos")
        .agg(
            F.count("*").alias("n_examples"), F.count_if(is_relevant()).alias("n_hits")
        )
        .groupBy("run_id")
        .applyInPandas(fit_position_curve, CURVES_SCHEMA)
    )


def predict_at_positions(curves: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Predict the ``probability`` of relevance for each run at each of the given positions."""
    log_odds = F.col("intercept") + F.col("slope") * F.log("pos")
    return curves.withColumn("pos", F.explode(F.lit(list(positions)))).select(
        "run_id", "pos", "n_examples", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )
