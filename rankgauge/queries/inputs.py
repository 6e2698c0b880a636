"""Input DataFrames shared by the query modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankgauge.metric import ALL_METRICS, MAIN_METRIC, Metric
from rankgauge.operators.scoring import score_topics
from rankgauge.sources.tables import CampaignTables
from rankgauge.tuning import limit_task_size
from rankgauge.workspace import materialize


def load_runs_and_qrels(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = CampaignTables(spark, folder)
    return tables.runs, tables.qrels


def scores(
    spark: SparkSession, folder: str, metrics: Sequence[Metric] = ALL_METRICS
) -> DataFrame:
    """Compute per-topic scores for the ``runs`` table against the ``qrels`` table."""
    return score_topics(*load_runs_and_qrels(spark, folder), metrics)


def materialize_scores(
    spark: SparkSession, folder: str, metrics: Sequence[Metric] = (MAIN_METRIC,)
) -> DataFrame:
    """Materialize per-topic scores so operators can reuse them without recomputation."""
    tables = load_runs_and_qrels(spark, folder)
    with limit_task_size(*tables):
        return materialize(score_topics(*tables, metrics))
