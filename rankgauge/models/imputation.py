"""Impute a system's scores for its missing topics.

A score is modelled as the global mean plus a run effect plus a topic effect, fitted by least
squares with an L2 penalty of 1 on all effects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.models.effects import fit_effects
from rankgauge.operators.systems import cross_join_systems
from rankgauge.schema import RANKING_KEY
from rankgauge.workspace import tidy


@tidy
def predict_missing_scores(scores: DataFrame) -> DataFrame:
    """Return a ``predicted`` value in [0, 1] for each missing pair of an observed run and topic.

    ``scores`` has one ``value`` per ranking and is read several times.
    """
    global_mean = scores.agg(F.avg("value")).first()[0] or 0.0
    centered = scores.withColumns(
        {"metric": F.lit("excess"), "value": F.col("value") - global_mean}
    )
    effects = fit_effects(centered, penalty=1.0)
    predicted = global_mean + F.col("run_effect") + F.col("topic_effect")
    return (
        cross_join_systems(effects.of_topics, effects.of_runs.drop("metric"))
        .join(scores, RANKING_KEY, "left_anti")
        .select(
            *RANKING_KEY,
            F.least(F.greatest(predicted, F.lit(0.0)), F.lit(1.0)).alias("predicted")
        )
    )
