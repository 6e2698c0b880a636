"""Predict relevance from system positions and scores, using judged documents as training data.

Each run that retrieves a document contributes a few features, called *signals*. The model is a
logistic regression on these, with weights shared by all runs plus a regularized per-run offset
(``departure``). Reliable systems get more weight, and unseen systems use the shared weights.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankgauge.functions.rounding import FIXED_POINT_SCALE, to_fixed_point
from rankgauge.operators.systems import number_systems
from rankgauge.schema import JUDGMENT_KEY
from rankgauge.workspace import create_dataframe, materialize

logger = logging.getLogger(__name__)

SIGNALS = ["listed", "prominence", "relative_score"]

# Spark's Newton solver supports up to 4,096 features, which limits the number of offset slots.
# Systems are assigned to slots round-robin, so they share one only if they outnumber the slots.
DEPARTURES = 4096 // len(SIGNALS) - 1

_PENALTY = 1e-4
_TOLERANCE = 1e-8
# Round the coefficients so that the model does not depend on task completion order.
_DECIMALS = 6


def compute_document_signals(ranked: DataFrame) -> DataFrame:
    """Compute per-run signals for each topic and document. Rankings must already be truncated.

    Returns one row per document. Each of its ``listings`` has ``run_id``, ``pos`` and the signals.
    ``prominence`` decreases with the logarithm of the position, and ``relative_score`` is the
    score min-max normalized within its ranking. All signals are divided by the number of runs
    for the topic, so that topics covered by few systems are on the same scale as the rest.
    """
    ranking_window = Window.partitionBy("topic_id", "run_id")
    score = F.col("score")
    finite = F.when(F.abs(score) < float("inf"), score)
    min_score = F.min(finite).over(ranking_window)
    max_score = F.max(finite).over(ranking_window)
    normalized = F.nanvl(
        F.try_divide(score - min_score, max_score - min_score), F.lit(1.0)
    )
    signals = {
        "listed": F.lit(1.0),
        "prominence": 1 - F.log("pos") / F.log1p(F.max("pos").over(ranking_window)),
        "relative_score": F.least(F.greatest(normalized, F.lit(0.0)), F.lit(1.0)),
    }
    n_runs = F.count_if(F.col("pos") == 1).over(Window.partitionBy("topic_id"))
    listing = F.struct(
        "run_id", "pos", *[F.expr(f"{name} / n_runs AS {name}") for name in SIGNALS]
    )
    return (
        ranked.repartition("topic_id")
        .withColumns(signals)
        .withColumn("n_runs", n_runs)
        .groupBy(*JUDGMENT_KEY)
        .agg(F.collect_list(listing).alias("listings"))
    )


@dataclass(frozen=True)
class RelevanceModel:
    """A logistic model with one ``shared`` weight per signal and per-run offsets in ``departures``."""

    intercept: float
    shared: list[float]
    departures: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> RelevanceModel:
        """Fit to signals with a ``label`` that is 1 for relevant documents and 0 for others."""
        run_labels = examples.select(
            "label", F.explode("listings.run_id").alias("run_id")
        )
        label_ranges = run_labels.groupBy("run_id").agg(
            F.min("label").alias("low"), F.max("label").alias("high")
        )
        slot = (F.col("system_no") - 1) % DEPARTURES + 1
        systems = materialize(number_systems(label_ranges).withColumn("slot", slot))
        n_slots, has_both_classes = systems.agg(
            F.max("slot"), F.min("low") < F.max("high")
        ).first()
        weights = np.zeros(((n_slots or 0) + 1, len(SIGNALS)))
        if has_both_classes:
            estimator = GeneralizedLinearRegression(
                family="binomial", regParam=_PENALTY, tol=_TOLERANCE, maxIter=100
            )
            model = estimator.fit(
                _build_feature_vectors(examples, systems, weights.size)
            )
            intercept = round(model.intercept, _DECIMALS)
            weights = (
                model.coefficients.toArray().round(_DECIMALS).reshape(weights.shape)
            )
        else:
            logger.warning(
                "The labels lack a class to learn from, so all signals weigh the same"
            )
            intercept, weights[0] = -len(SIGNALS) / 2, 1.0
        slot_offsets = create_dataframe(
            examples.sparkSession,
            enumerate(weights[1:].tolist(), start=1),
            "slot int, departure array<double>",
        )
        run_offsets = systems.join(slot_offsets, "slot").select("run_id", "departure")
        return cls(intercept, weights[0].tolist(), materialize(run_offsets))

    def predict(self, signals: DataFrame) -> DataFrame:
        """Replace each document's listings with its ``log_odds`` and ``probability`` of relevance."""

        def add_run_contribution(acc: Column, run: Column) -> Column:
            offsets = F.try_element_at("departures", run["key"])
            contribution = sum(
                run[name] * (weight + F.coalesce(offsets[index], F.lit(0.0)))
                for index, (name, weight) in enumerate(
                    zip(SIGNALS, self.shared, strict=True)
                )
            )
            return acc + to_fixed_point(contribution)

        total = F.aggregate("runs", F.lit(0).cast("long"), add_run_contribution)
        return (
            signals.withColumn("runs", _signals_by_run())
            .withColumn("departures", _map_by_run_id(self.departures, "departure"))
            .withColumn("log_odds", self.intercept + total / FIXED_POINT_SCALE)
            .withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))
            .drop("listings", "runs", "departures")
        )

    def save(self, path: str) -> None:
        spark = self.departures.sparkSession
        shared = [(self.intercept, self.shared)]
        create_dataframe(
            spark, shared, "intercept double, shared array<double>"
        ).write.parquet(f"{path}/shared")
        self.departures.write.parquet(f"{path}/departures")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RelevanceModel:
        intercept, shared = spark.read.parquet(f"{path}/shared").first()
        return cls(intercept, shared, spark.read.parquet(f"{path}/departures"))


def _map_by_run_id(systems: DataFrame, column: str) -> Column:
    """Build a map from ``run_id`` to the value of ``column``, as a scalar subquery."""
    return systems.agg(
        F.map_from_entries(F.collect_list(F.struct("run_id", column)))
    ).scalar()


def _build_signal_entry(key: Column, get_signal: Callable[[str], Column]) -> Column:
    return F.struct(
        key.alias("key"), *[get_signal(name).alias(name) for name in SIGNALS]
    )


def _merge_entries_by_key(
    entries: Column, combine: Callable[[Column], Column]
) -> Column:
    """Merge entries with the same ``key``, aggregating each signal with ``combine``."""

    def merge(key: Column) -> Column:
        matching = F.filter(entries, lambda entry: entry["key"] == key)
        return _build_signal_entry(key, lambda name: combine(matching[name]))

    keys = F.array_distinct(entries["key"])
    return F.when(F.size(keys) == F.size(entries), entries).otherwise(
        F.transform(keys, merge)
    )


def _signals_by_run() -> Column:
    """Key a document's signals by run, taking each signal's maximum over duplicate listings."""
    entries = F.transform(
        "listings",
        lambda listing: _build_signal_entry(listing["run_id"], listing.getField),
    )
    return _merge_entries_by_key(entries, F.array_max)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _build_feature_vectors(
    examples: DataFrame, systems: DataFrame, size: int
) -> DataFrame:
    """Materialize a sparse vector per document: signal sums over all runs, then sums per slot."""

    def flatten_features(extract: Callable[[Column, int], Column]) -> Column:
        indices = range(len(SIGNALS))
        by_entry = F.transform(
            "entries", lambda e: F.array(*[extract(e, i) for i in indices])
        )
        return F.flatten(by_entry)

    slot_entries = F.transform(
        "runs",
        lambda run: _build_signal_entry(F.col("slots")[run["key"]], run.getField),
    )
    shared = _build_signal_entry(F.lit(0), lambda name: _array_sum(F.col("own")[name]))
    # These fields match Spark's internal representation of a sparse vector.
    sparse_vector = F.struct(
        F.expr("0Y AS type"),
        F.lit(size).alias("size"),
        flatten_features(
            lambda entry, index: entry["key"] * len(SIGNALS) + index
        ).alias("indices"),
        flatten_features(lambda entry, index: entry[SIGNALS[index]]).alias("values"),
    )
    vectors = (
        examples.withColumns(
            {"runs": _signals_by_run(), "slots": _map_by_run_id(systems, "slot")}
        )
        .select("label", F.sort_array(slot_entries).alias("own"))
        .withColumn(
            "entries",
            F.concat(F.array(shared), _merge_entries_by_key(F.col("own"), _array_sum)),
        )
        .select("label", sparse_vector.alias("features"))
    )
    return materialize(
        vectors, StructType().add("label", "double").add("features", VectorUDT())
    )
