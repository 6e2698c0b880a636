"""Queries that use models to predict missing scores and judgments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.metric import MAIN_METRIC
from rankgauge.models.imputation import predict_missing_scores
from rankgauge.operators.scoring import compute_measures_by_depth
from rankgauge.plans import learning
from rankgauge.queries.inputs import load_runs_and_qrels
from rankgauge.schema import RANKING_KEY
from rankgauge.workspace import materialize, new_scratch_path, tidy


def relevance_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each system's probability of relevance at positions 1, 10, 50, 500 and 1000."""
    output_path = new_scratch_path(spark, "calibration")
    return learning.calibrate_runs(
        *load_runs_and_qrels(spark, sf_dir), output_path
    ).table


@tidy
def impute_missing_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each system's average precision on the topics it skipped.

    Topics without relevant documents are excluded, since every system scores 0 on them.
    """
    scores = (
        compute_measures_by_depth(
            *load_runs_and_qrels(spark, sf_dir), [MAIN_METRIC.depth]
        )
        .where(F.col("n_relevant") > 0)
        .select(*RANKING_KEY, F.col("ap").alias("value"))
    )
    predictions = predict_missing_scores(materialize(scores))
    return predictions.withColumnRenamed("predicted", "predicted_ap")


def learned_rank_fusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the pooled documents of the held-out topics using a learned fusion of all systems."""
    output_path = new_scratch_path(spark, "learned-fusion")
    return learning.learn_fusion(*load_runs_and_qrels(spark, sf_dir), output_path).table


def predict_topic_difficulty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each held-out topic's actual mean AP and a prediction made without judgments."""
    output_path = new_scratch_path(spark, "difficulty")
    return learning.learn_difficulty(
        *load_runs_and_qrels(spark, sf_dir), output_path
    ).table


def map_with_predicted_judgments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each system's MAP and rank, weighting unjudged results by relevance probability."""
    output_path = new_scratch_path(spark, "predicted-judgments")
    return learning.rescore_with_predictions(
        *load_runs_and_qrels(spark, sf_dir), output_path
    ).table
