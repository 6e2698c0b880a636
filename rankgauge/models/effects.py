"""Decompose scores into additive run and topic effects by least squares.

Given the run effects, each topic effect has a closed-form solution. That leaves one unknown per
system and metric, regardless of the number of topics.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.models.solvers import PairTable, collect_systems, solve_fixed_point
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.operators.systems import METRIC_PAIR_KEY, join_on_common_topics
from rankgauge.workspace import create_dataframe, materialize

_SYSTEM = ["metric", "run_id"]
_TOPIC = ["metric", "topic_id"]
# Damp the updates: with full steps, two systems that share all their topics would oscillate.
_STEP_SIZE = 0.8


class Effects(NamedTuple):
    """The fitted ``run_effect`` and ``topic_effect`` values, and run pairs that share a topic."""

    of_runs: DataFrame
    of_topics: DataFrame
    linked_runs: DataFrame


def fit_effects(scores: DataFrame, penalty: float) -> Effects:
    """Fit run and topic effects per metric by least squares with an L2 ``penalty`` on all effects.

    Without a penalty only the sums of the two effects are identifiable, and one of the equivalent
    solutions is returned.
    """
    topic_window = Window.partitionBy(*_TOPIC)
    weight, value = F.col("weight"), F.col("value")
    weighted_scores = materialize(
        scores.select("metric", "run_id", "topic_id", "value")
        .withColumn("weight", 1 / (F.count("*").over(topic_window) + penalty))
        .withColumn("unexplained", value - weight * F.sum(value).over(topic_window))
    )
    systems = collect_systems(
        weighted_scores.groupBy(_SYSTEM).agg(
            (penalty + F.sum(1 - weight)).alias("diagonal"),
            F.sum("unexplained").alias("target"),
        ),
        within=["metric"],
    )
    by_pair = join_on_common_topics(weighted_scores, ["metric"]).groupBy(
        METRIC_PAIR_KEY
    )
    pairs = PairTable(
        by_pair.agg(F.sum("weight_a").alias("coupling")), systems, ["metric"]
    )
    diagonal = systems["diagonal"].to_numpy()
    target = systems["target"].to_numpy()

    def jacobi_step(effects: np.ndarray) -> np.ndarray:
        pair_sums = pairs.sums(
            effects, lambda a, b: (F.col("coupling") * b, F.col("coupling") * a)
        )
        residual = target + pair_sums - diagonal * effects
        return effects + _STEP_SIZE * residual / np.where(
            diagonal > 0, diagonal, np.inf
        )

    run_effects = create_dataframe(
        scores.sparkSession,
        zip(
            systems["metric"],
            systems["run_id"],
            solve_fixed_point(jacobi_step, len(systems)),
            strict=True,
        ),
        "metric string, run_id string, run_effect double",
    )
    topic_effects = (
        weighted_scores.join(broadcast_if_small(run_effects), _SYSTEM)
        .groupBy(_TOPIC)
        .agg(F.sum(weight * (value - F.col("run_effect"))).alias("topic_effect"))
    )
    return Effects(run_effects, topic_effects, pairs.rows.select(METRIC_PAIR_KEY))
