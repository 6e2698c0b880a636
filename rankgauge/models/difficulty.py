"""Predict topic difficulty from system results alone, before judgments are available.

On easy topics, systems tend to agree with each other and to show a larger score gap than usual
between their top documents and the rest. The model is a ridge regression on features for both.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.functions.rounding import divide_or_zero
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY
from rankgauge.workspace import create_dataframe, materialize

logger = logging.getLogger(__name__)

FEATURES = [
    "head_agreement",
    "wide_agreement",
    "log_length",
    "relative_spread",
    "relative_lead",
]

_HEAD_DEPTH = 10
_SCORE_STAT_COLUMNS = ["spread", "lead"]
_PENALTY = 0.01
_DEFAULT_PREDICTION = 0.5
# Round so that the model and its predictions do not depend on task completion order.
_DECIMALS = 9
# Score statistics are clipped to this many standard deviations from the run's mean.
_MAX_DEVIATIONS = 4.0


@dataclass(frozen=True)
class DifficultyModel:
    """A linear model of topic difficulty with one weight per feature.

    ``norms`` holds the per-run mean and standard deviation of each score statistic, so a single
    new topic can be scored on its own.
    """

    intercept: float
    weights: list[float]
    norms: DataFrame

    @classmethod
    def fit(cls, ranked: DataFrame, labels: DataFrame) -> DifficultyModel:
        """Fit to the topics in ``labels``. ``ranked`` must include each ranking's ``length``."""
        training = ranked.join(labels, "topic_id", "left_semi")
        norms = materialize(
            _compute_ranking_stats(training)
            .groupBy("run_id")
            .agg(
                *[F.avg(stat).alias(f"usual_{stat}") for stat in _SCORE_STAT_COLUMNS],
                *[
                    F.stddev_pop(stat).alias(f"variation_{stat}")
                    for stat in _SCORE_STAT_COLUMNS
                ],
            )
        )
        if norms.isEmpty():
            logger.warning(
                "There is no labelled topic to learn from, so all topics rate the same"
            )
            return cls(_DEFAULT_PREDICTION, [0.0] * len(FEATURES), norms)
        examples = materialize(
            _compute_topic_features(training, norms).join(labels, "topic_id")
        )
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            examples
        )
        model = LinearRegression(regParam=_PENALTY, solver="normal").fit(vectors)
        weights = model.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(round(model.intercept, _DECIMALS), weights, norms)

    def predict(self, ranked: DataFrame) -> DataFrame:
        """Return a ``predicted_ap`` in [0, 1] for every topic in ``ranked``."""
        terms = (
            weight * F.col(name)
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        predicted = _clamp(
            F.round(sum(terms, F.lit(self.intercept)), _DECIMALS), 0.0, 1.0
        )
        features = _compute_topic_features(ranked, self.norms)
        return features.select("topic_id", predicted.alias("predicted_ap"))

    def save(self, path: str) -> None:
        spark = self.norms.sparkSession
        weights = [(self.intercept, self.weights)]
        create_dataframe(
            spark, weights, "intercept double, weights array<double>"
        ).write.parquet(f"{path}/weights")
        self.norms.write.parquet(f"{path}/norms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DifficultyModel:
        intercept, weights = spark.read.parquet(f"{path}/weights").first()
        return cls(intercept, weights, spark.read.parquet(f"{path}/norms"))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def _compute_ranking_stats(ranked: DataFrame) -> DataFrame:
    """Compute each ranking's length, score ``spread`` (stddev) and ``lead`` (max minus mean)."""
    score = _finite_or_null(F.col("score"))
    return ranked.groupBy(*RANKING_KEY).agg(
        F.max("length").alias("length"),
        _finite_or_null(F.stddev_pop(score)).alias("spread"),
        _finite_or_null(F.max(score) - F.avg(score)).alias("lead"),
    )


def _compute_topic_features(ranked: DataFrame, norms: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` for every topic.

    Agreement is the fraction of other runs that also retrieve a top-ranked document, either in
    their own top results (head) or at any position (wide). It is derived from per-document counts,
    which avoids a pairwise comparison of runs.
    """

    def mean_z_score(stat: str) -> Column:
        z_score = divide_or_zero(
            F.col(stat) - F.col(f"usual_{stat}"), f"variation_{stat}"
        )
        return F.avg(_clamp(z_score, -_MAX_DEVIATIONS, _MAX_DEVIATIONS))

    topic_stats = (
        _compute_ranking_stats(ranked)
        .join(broadcast_if_small(norms), "run_id", "left")
        .groupBy("topic_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg(F.log("length")).alias("log_length"),
            *[
                mean_z_score(stat).alias(f"relative_{stat}")
                for stat in _SCORE_STAT_COLUMNS
            ],
        )
    )
    head_count = F.col("in_heads")
    votes = (
        ranked.groupBy(*JUDGMENT_KEY)
        .agg(
            F.count_if(F.col("pos") <= _HEAD_DEPTH).alias("in_heads"),
            F.count("*").alias("anywhere"),
        )
        .groupBy("topic_id")
        .agg(
            F.sum(head_count).alias("head_rows"),
            F.sum(head_count * (head_count - 1)).alias("head_votes"),
            F.sum(head_count * (F.col("anywhere") - 1)).alias("wide_votes"),
        )
    )
    max_votes = F.col("head_rows") * (F.col("n_runs") - 1)
    agreement = {
        f"{scope}_agreement": F.least(
            divide_or_zero(f"{scope}_votes", max_votes), F.lit(1.0)
        )
        for scope in ("head", "wide")
    }
    return (
        topic_stats.join(votes, "topic_id")
        .withColumns(agreement)
        .select("topic_id", *FEATURES)
    )
