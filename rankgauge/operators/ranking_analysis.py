"""Compute full-ranking measures, interpolated precision-recall curves and tie-break bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.functions.rounding import divide_or_zero
from rankgauge.metric import MAIN_METRIC
from rankgauge.operators.colocation import detect_campaign_hot_keys
from rankgauge.operators.judgments import (
    get_document_grades,
    is_relevant,
    rank_all_results,
    with_relevant_count,
)
from rankgauge.operators.rankings import get_top_results
from rankgauge.operators.scoring import hits_so_far, get_scoring_rows
from rankgauge.operators.skew import lookup_join, number_rows
from rankgauge.schema import RANKING_KEY
from rankgauge.workspace import materialize, tidy

RECALL_LEVELS = range(0, 101, 10)


@tidy
def score_without_depth(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Compute three measures per ranking with no depth cutoff. All are 0 if it has no hits.

    ``reciprocal_rank``  reciprocal of the position of the first hit
    ``r_precision``      precision at R, the topic's number of relevant documents
    ``bpref``            how rarely hits rank below judged non-relevant results (Buckley and
                         Voorhees, 2004); ignores unjudged results and junk (negative grades)

    Documents are deduplicated to their best position, so all three are between 0 and 1.
    """
    judgment_counts = (
        get_document_grades(qrels)
        .groupBy("topic_id")
        .agg(
            F.count_if(is_relevant()).alias("n_relevant"),
            F.count_if(F.col("grade") == 0).alias("n_rejected"),
        )
    )
    hot_keys = detect_campaign_hot_keys(runs, qrels)
    deduplicated = (
        rank_all_results(runs, qrels, hot=hot_keys)
        .where(F.col("judged") | (F.col("pos") == 1))
        .groupBy(*RANKING_KEY, "doc_id", "grade", "judged")
        .agg(F.min("pos").alias("best_pos"))
    )
    if hot_keys.topics:
        deduplicated = materialize(deduplicated.drop("doc_id"))
    running_counts = {"misses": F.col("judged") & (F.col("grade") == 0)}
    ranked = number_rows(
        deduplicated,
        RANKING_KEY,
        [F.col("best_pos")],
        running_counts,
        hot_keys.rankings,
    )
    pos = F.col("best_pos")
    max_misses = F.least("n_relevant", "n_rejected")
    bpref_term = F.when(
        is_relevant(), 1 - divide_or_zero(F.least("misses", max_misses), max_misses)
    )
    is_top_r_hit = is_relevant() & (pos <= F.col("n_relevant"))
    n_relevant = F.max("n_relevant")
    return (
        lookup_join(
            ranked.where(is_relevant() | (pos == 1)),
            judgment_counts,
            ["topic_id"],
            "left",
            hot_keys.topics,
        )
        .groupBy(*RANKING_KEY)
        .agg(
            F.max(F.when(is_relevant(), 1 / pos).otherwise(0.0)).alias(
                "reciprocal_rank"
            ),
            divide_or_zero(F.count_if(is_top_r_hit), n_relevant).alias("r_precision"),
            divide_or_zero(F.sum(bpref_term), n_relevant).alias("bpref"),
        )
    )


def compute_interpolated_precision(
    runs: DataFrame, qrels: DataFrame, depth: int = MAIN_METRIC.depth
) -> DataFrame:
    """Average the maximum precision at or above each ``recall_pct`` over each run's topics."""
    return (
        _compute_ranking_pr_curves(runs, qrels, depth)
        .groupBy("run_id", "recall_pct")
        .agg(F.avg("precision").alias("mean_precision"))
    )


def _compute_ranking_pr_curves(
    runs: DataFrame, qrels: DataFrame, depth: int
) -> DataFrame:
    grades = get_document_grades(qrels)
    cumulative_hits = F.col("hits_so_far")

    def build_curve_point(recall_pct: int) -> Column:
        meets_recall = is_relevant() & (
            100 * cumulative_hits >= recall_pct * F.col("n_relevant")
        )
        max_precision = F.max(
            F.when(meets_recall, cumulative_hits / F.col("pos")).otherwise(0.0)
        )
        return F.struct(
            F.lit(recall_pct).alias("recall_pct"), max_precision.alias("precision")
        )

    return (
        with_relevant_count(
            get_scoring_rows(get_top_results(runs, depth), grades), grades
        )
        .withColumn("hits_so_far", hits_so_far(is_relevant()))
        .groupBy(*RANKING_KEY)
        .agg(F.array(*map(build_curve_point, RECALL_LEVELS)).alias("curve"))
        .select("run_id", F.inline("curve"))
    )


def compute_tie_break_bounds(
    runs: DataFrame, qrels: DataFrame, depth: int = MAIN_METRIC.depth
) -> DataFrame:
    """Compute each run's MAP and its bounds when hits rank first or last among tied scores.

    Rankings are sorted only once: both bounds are derived from each tie group's position range and
    hit count. ``tied_rows`` counts the rows with a tied score, at any depth.
    """
    pos = F.col("pos")
    n_rows = F.col("n_rows")
    n_hits = F.col("n_hits")
    precision = F.when(is_relevant() & (pos <= depth), F.col("hits_so_far") / pos)
    precision_sums = {
        "mean_ap": F.col("as_ranked"),
        "mean_ap_best": _sum_consecutive_hit_precision(
            F.col("last_pos") - n_rows, depth
        ),
        "mean_ap_worst": _sum_consecutive_hit_precision(
            F.col("last_pos") - n_hits, depth
        ),
    }
    ranking_totals = (
        rank_all_results(runs, qrels, {"hits_so_far": is_relevant()})
        .groupBy(*RANKING_KEY, "score")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_relevant()).alias("n_hits"),
            F.max(pos).alias("last_pos"),
            F.max("hits_so_far").alias("last_hit"),
            F.sum(precision).alias("as_ranked"),
        )
        .withColumns(precision_sums)
        .groupBy(*RANKING_KEY)
        .agg(
            F.sum(F.when(n_rows > 1, n_rows).otherwise(0)).alias("tied_rows"),
            *[F.sum(name).alias(name) for name in precision_sums],
        )
    )
    return (
        with_relevant_count(ranking_totals, get_document_grades(qrels))
        .groupBy("run_id")
        .agg(
            F.sum("tied_rows").alias("tied_rows"),
            *[
                F.avg(divide_or_zero(name, "n_relevant")).alias(name)
                for name in precision_sums
            ],
        )
    )


def _sum_consecutive_hit_precision(offset: Column, depth: int) -> Column:
    """Sum the precision at a tie group's hits, assuming they directly follow position ``offset``."""
    hits_within_depth = F.least("n_hits", depth - offset)
    preceding_hits = F.col("last_hit") - F.col("n_hits")
    return F.when(
        hits_within_depth > 0,
        F.aggregate(
            F.sequence(F.lit(1), hits_within_depth),
            F.lit(0.0),
            lambda acc, i: acc + (preceding_hits + i) / (offset + i),
        ),
    )
