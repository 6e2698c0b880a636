"""Select a representative subset of topics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_float_noise
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.operators.systems import number_systems
from rankgauge.workspace import create_dataframe, materialize, tidy


@tidy
def choose_topics(scores: DataFrame, count: int) -> DataFrame:
    """Greedily select ``count`` topics that best approximate the systems' means over all topics.

    ``scores`` must contain a single metric. Returns the ``topic_id`` added at each ``step`` and the
    resulting ``squared_error`` summed over all systems. A system with no score on the selected
    topics is estimated at 0. Scores are grouped by topic once, so each step is a shuffle-free scan
    that passes in a running sum and count per system and collects only the best topic.
    """
    full_means = scores.groupBy("run_id").agg(F.avg("value").alias("mean"))
    systems = materialize(number_systems(full_means))
    n_systems, error = systems.agg(F.count("*"), F.sum(F.pow("mean", 2))).first()
    system_score = F.struct((F.col("system_no") - 1).alias("system"), "value", "mean")
    candidates = materialize(
        scores.join(broadcast_if_small(systems), "run_id")
        .groupBy("topic_id")
        .agg(F.sort_array(F.collect_list(system_score)).alias("answers"))
    )
    sums = np.zeros(n_systems)
    counts = np.zeros(n_systems)
    steps = []
    for step in range(1, count + 1):
        best = (
            candidates.withColumns({"sums": F.lit(sums), "counts": F.lit(counts)})
            .select("topic_id", "answers", (_error_delta() + error).alias("error"))
            .withColumn("squared_error", round_float_noise(F.col("error")))
            .orderBy("squared_error", "topic_id")
            .first()
        )
        if best is None:
            break
        steps.append((step, best.topic_id, best.squared_error))
        candidates = candidates.where(F.col("topic_id") != best.topic_id)
        error = best.error
        for system_index, value, _ in best.answers:
            sums[system_index] += value
            counts[system_index] += 1
    schema = "step int, topic_id string, squared_error double"
    return create_dataframe(scores.sparkSession, steps, schema)


def _error_delta() -> Column:
    """Return the change in squared error from adding a candidate topic.

    Only systems with a score for that topic contribute, as the other estimates do not change.
    """
    old_mean = "sums[a.system] / greatest(counts[a.system], 1)"
    new_mean = "(sums[a.system] + a.value) / (counts[a.system] + 1)"
    delta = f"pow({new_mean} - a.mean, 2) - pow({old_mean} - a.mean, 2)"
    return F.expr(f"aggregate(answers, 0d, (total, a) -> total + ({delta}))")
