"""Combine runs using reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_float_noise
from rankgauge.operators.rankings import score_order
from rankgauge.operators.skew import top_n_per_group
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY, RESULT_COLUMNS

# Added to every position so that one system's top result cannot dominate the fused score.
RANK_DAMPING = 60


def compute_rrf_scores(ranked: DataFrame, damping: int = RANK_DAMPING) -> DataFrame:
    """Sum 1 / (damping + best position) over runs to get a ``score`` per topic and document.

    The rankings must already be truncated to a depth. Both aggregations share one shuffle by topic.
    """
    return (
        ranked.repartition("topic_id")
        .groupBy(*RANKING_KEY, "doc_id")
        .agg(F.min("pos").alias("pos"))
        .groupBy(*JUDGMENT_KEY)
        .agg(round_float_noise(F.sum(1 / (damping + F.col("pos")))).alias("score"))
    )


def to_run(scored_documents: DataFrame, run_id: str, depth: int) -> DataFrame:
    """Return the top ``depth`` documents per topic in the standard run schema."""
    return (
        top_n_per_group(scored_documents, ["topic_id"], score_order(), depth)
        .withColumns(
            {"submitted_rank": F.col("pos").cast("double"), "run_id": F.lit(run_id)}
        )
        .select(*RESULT_COLUMNS)
    )
