"""Score rankings using probabilistic relevance judgments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.rounding import divide_or_zero
from rankgauge.operators.judgments import is_relevant
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY


def expected_average_precision(
    ranked: DataFrame, grades: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute ``ap``, ``expected_ap``, and total and unjudged row counts per truncated ranking.

    For ``expected_ap`` an unjudged document is relevant with its predicted ``probability``, while
    judged documents keep their grades. It is the expected sum of precisions divided by the expected
    number of relevant documents (Carterette, Allan and Sitaraman, 2006), and equals ``ap`` if all
    probabilities are 0.
    """
    known_relevance = is_relevant().cast("double")
    relevance = grades.join(predictions, JUDGMENT_KEY, "full").select(
        *JUDGMENT_KEY,
        F.isnotnull("grade").alias("judged"),
        F.coalesce(known_relevance, F.lit(0.0)).alias("known"),
        F.coalesce(known_relevance, "probability").alias("expected"),
    )
    ap_names = {"known": "ap", "expected": "expected_ap"}
    totals = relevance.groupBy("topic_id").agg(
        *[F.sum(col).alias(f"n_{col}") for col in ap_names]
    )
    preceding = (
        Window.partitionBy(*RANKING_KEY)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    precisions = {
        col: F.col(col)
        * (1 + F.coalesce(F.sum(col).over(preceding), F.lit(0.0)))
        / F.col("pos")
        for col in ap_names
    }
    return (
        ranked.join(relevance, JUDGMENT_KEY, "left")
        # Partitioning by topic colocates a document's rows, so its relevance values compress well.
        .repartition("topic_id")
        .withColumns(precisions)
        .groupBy(*RANKING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_if("judged")).alias("n_unjudged"),
            *[F.sum(col).alias(col) for col in ap_names],
        )
        .join(totals, "topic_id", "left")
        .select(
            *RANKING_KEY,
            "n_rows",
            "n_unjudged",
            *[
                divide_or_zero(col, f"n_{col}").alias(name)
                for col, name in ap_names.items()
            ],
        )
    )
