"""Score rankings by precision, average precision and nDCG.

All metric families and depths are computed in one pass: rankings are truncated to the maximum
depth, joined to the grades once, and filtered to the rows that affect a score before aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.rounding import divide_or_zero
from rankgauge.metric import ALL_METRICS, DEPTHS, Metric
from rankgauge.operators.judgments import (
    binary_grade,
    get_document_grades,
    is_relevant,
    rank_all_results,
    count_relevant_by_topic,
    with_grades,
)
from rankgauge.operators.rankings import get_top_results
from rankgauge.schema import RANKING_KEY

_MEASURE_BY_FAMILY = {"P": "binary_precision", "MAP": "ap", "nDCG": "ndcg"}


def _affects_score() -> Column:
    """Match rows with a nonzero grade, plus the first row so all-zero rankings are not dropped."""
    return (F.col("grade") != 0) | (F.col("pos") == 1)


def get_scoring_rows(ranked: DataFrame, grades: DataFrame) -> DataFrame:
    """Join grades to ranked results and keep only the rows needed for scoring."""
    return with_grades(ranked, grades.where(F.col("grade") != 0)).where(
        _affects_score()
    )


def hits_so_far(is_hit: Column) -> Column:
    """Return the running count of rows matching ``is_hit``. Expects rankings truncated to a depth."""
    running_window = (
        Window.partitionBy(*RANKING_KEY)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.count_if(is_hit).over(running_window)


def precision_at_hit(is_hit: Column) -> Column:
    """Return the precision at the current position if the row matches ``is_hit``, otherwise null."""
    return F.when(is_hit, hits_so_far(is_hit) / F.col("pos"))


def evaluate_ranked_results(
    ranked: DataFrame, grades: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute the ``evaluate_graded_results`` measures for results already ranked and truncated."""
    return evaluate_graded_results(get_scoring_rows(ranked, grades), grades, depths)


def evaluate_graded_results(
    graded: DataFrame, grades: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute all measures per ranking and ``k`` from results with ``pos`` and ``grade`` columns.

    ``binary_precision``  hits divided by k, even if fewer than k results were returned
    ``graded_precision``  sum of grades divided by k
    ``ap``                sum of the precision at each hit, divided by ``n_relevant``
    ``graded_dcg``        sum of grades discounted by log2(position + 1)
    ``dcg``               same as ``graded_dcg``, with binary grades
    ``ndcg``              ``dcg`` divided by ``ideal_dcg``, the DCG of a perfect ranking

    A topic without relevant documents scores 0 on ``ap`` and ``ndcg``.
    """
    exploded_depths = F.explode(F.lit(sorted(set(depths))))
    discount = F.log2(F.col("pos") + 1)
    terms = {
        "n_hits": is_relevant().cast("int"),
        "grade_sum": F.col("grade"),
        "precision_sum": precision_at_hit(is_relevant()),
        "graded_dcg": F.col("grade") / discount,
        "dcg": binary_grade() / discount,
    }
    sums = (
        graded.where(_affects_score() & (F.col("pos") <= max(depths)))
        .withColumns(terms)
        .withColumn("k", exploded_depths)
        .where(F.col("pos") <= F.col("k"))
        .groupBy(*RANKING_KEY, "k")
        .agg(*[F.sum(name).alias(name) for name in terms])
    )
    ideal_dcgs = (
        count_relevant_by_topic(grades)
        .withColumn("k", exploded_depths)
        .withColumn("ideal_dcg", _ideal_dcg())
    )
    return sums.join(ideal_dcgs, ["topic_id", "k"], "left").select(
        *RANKING_KEY,
        "k",
        F.coalesce("n_relevant", F.lit(0)).alias("n_relevant"),
        (F.col("n_hits") / F.col("k")).alias("binary_precision"),
        (F.col("grade_sum") / F.col("k")).alias("graded_precision"),
        divide_or_zero("precision_sum", "n_relevant").alias("ap"),
        "graded_dcg",
        "dcg",
        F.coalesce("ideal_dcg", F.lit(0.0)).alias("ideal_dcg"),
        divide_or_zero("dcg", "ideal_dcg").alias("ndcg"),
    )


def _ideal_dcg() -> Column:
    positions = F.sequence(F.lit(1), F.least("n_relevant", "k"))
    return F.aggregate(
        positions, F.lit(0.0), lambda acc, pos: acc + 1 / F.log2(pos + 1)
    )


def compute_measures_by_depth(
    runs: DataFrame,
    qrels: DataFrame,
    depths: Sequence[int] = DEPTHS,
    tie_break: str = "doc_id",
) -> DataFrame:
    """Compute the ``evaluate_graded_results`` measures from raw runs and judgments."""
    ranked = get_top_results(runs, max(depths), tie_break)
    return evaluate_ranked_results(ranked, get_document_grades(qrels), depths)


def to_topic_scores(measures: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Unpivot ``measures`` to one ``value`` per ranking and requested ``metric``."""
    family_structs = [
        F.struct(
            F.concat_ws("@", F.lit(family), F.col("k").cast("string")).alias("metric"),
            F.col(_MEASURE_BY_FAMILY[family]).alias("value"),
        )
        for family in dict.fromkeys(metric.family for metric in metrics)
    ]
    return measures.select(*RANKING_KEY, F.inline(F.array(*family_structs))).where(
        F.col("metric").isin([metric.label for metric in metrics])
    )


def score_topics(
    runs: DataFrame,
    qrels: DataFrame,
    metrics: Sequence[Metric] = ALL_METRICS,
    tie_break: str = "doc_id",
) -> DataFrame:
    """Compute one ``value`` per ranking and ``metric``, the input to all system comparisons."""
    measures = compute_measures_by_depth(
        runs, qrels, [metric.depth for metric in metrics], tie_break
    )
    return to_topic_scores(measures, metrics)


def _compute_running_precision(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Return all valid results with ``pos``, ``hits_so_far`` and, for hits, ``precision_at_pos``."""
    ranked = rank_all_results(runs, qrels, {"hits_so_far": is_relevant()})
    precision = F.when(is_relevant(), F.col("hits_so_far") / F.col("pos"))
    return ranked.withColumn("precision_at_pos", precision)


def compute_precision_at_hits(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Return every hit, at any depth, with its running hit count and precision."""
    hits = _compute_running_precision(runs, qrels).where(is_relevant())
    return hits.select(*RANKING_KEY, "pos", "doc_id", "hits_so_far", "precision_at_pos")


def score_full_rankings(
    runs: DataFrame, qrels: DataFrame, precision_depths: Sequence[int] = ()
) -> DataFrame:
    """Compute ``n_hits`` and the mean precision at hits (``ap``) per ranking, with no depth cutoff.

    Unlike standard average precision, this does not penalise unretrieved relevant documents. The
    same pass computes graded precision at ``precision_depths``, in columns such as ``p_at_10``.
    """
    graded_precisions = [
        (F.sum(F.when(F.col("pos") <= k, F.col("grade"))) / k).alias(
            Metric("P", k).column
        )
        for k in precision_depths
    ]
    return (
        _compute_running_precision(runs, qrels)
        .groupBy(*RANKING_KEY)
        .agg(
            F.count("precision_at_pos").alias("n_hits"),
            F.coalesce(F.avg("precision_at_pos"), F.lit(0.0)).alias("ap"),
            *graded_precisions,
        )
    )
