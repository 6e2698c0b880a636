"""Analyze judgment coverage, judging priority and pool bias.

Judgments are usually made on a *pool*, the union of the systems' top results. All windows here
run after the depth cutoff, so a window partition holds at most that many rows per system.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.rounding import divide_or_zero
from rankgauge.metric import DEPTHS, MAIN_METRIC
from rankgauge.operators.judgments import (
    get_document_grades,
    is_relevant,
    with_grades,
    with_relevant_count,
)
from rankgauge.operators.rankings import get_top_results
from rankgauge.operators.scoring import precision_at_hit, get_scoring_rows
from rankgauge.operators.summaries import with_system_rank
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY

# Number of top results that each ranking contributes to the pool.
POOL_DEPTH = 100


def compute_coverage_and_recall(
    runs: DataFrame, qrels: DataFrame, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Compute ``n_rows``, ``judged_share`` and ``mean_recall`` per run and depth ``k``.

    Duplicates of a relevant document count only once towards recall.
    """
    return (
        _compute_ranking_coverage(runs, qrels, depths)
        .groupBy("run_id", "k")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_judged") / F.sum("n_rows")).alias("judged_share"),
            F.avg(divide_or_zero("n_recalled", "n_relevant")).alias("mean_recall"),
        )
    )


def _compute_ranking_coverage(
    runs: DataFrame, qrels: DataFrame, depths: Sequence[int]
) -> DataFrame:
    grades = get_document_grades(qrels)
    is_first_occurrence = F.col("pos") == F.min("pos").over(
        Window.partitionBy("doc_id", *RANKING_KEY)
    )
    counts = (
        with_grades(
            get_top_results(runs, max(depths)).withColumn(
                "is_first", is_first_occurrence
            ),
            grades,
        )
        .withColumn("k", F.explode(F.lit(sorted(set(depths)))))
        .where(F.col("pos") <= F.col("k"))
        .groupBy(*RANKING_KEY, "k")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("judged").alias("n_judged"),
            F.count_if(is_relevant() & F.col("is_first")).alias("n_recalled"),
        )
    )
    return with_relevant_count(counts, grades)


def judging_queue(
    runs: DataFrame, qrels: DataFrame, pool_depth: int = POOL_DEPTH
) -> DataFrame:
    """Return unjudged pooled documents, prioritized by the number of runs that retrieved them."""
    priority_window = Window.partitionBy("topic_id").orderBy(
        F.desc("n_runs"), "best_pos", "doc_id"
    )
    return (
        get_top_results(runs, pool_depth)
        .join(get_document_grades(qrels), JUDGMENT_KEY, "left_anti")
        .groupBy(*JUDGMENT_KEY)
        .agg(F.count_distinct("run_id").alias("n_runs"), F.min("pos").alias("best_pos"))
        .withColumn("judging_order", F.row_number().over(priority_window).cast("long"))
    )


def leave_one_run_out(
    runs: DataFrame,
    qrels: DataFrame,
    pool_depth: int = POOL_DEPTH,
    depth: int = MAIN_METRIC.depth,
) -> DataFrame:
    """Compute each run's MAP with and without its contribution to the pool.

    ``unique_hits`` counts the relevant documents that only this run contributed to the pool;
    ``mean_ap_without`` treats them as non-relevant. All runs are rescored in a single pass, since
    a run's unique hits affect only its own score.
    """
    n_remaining_relevant = F.col("n_relevant") - F.col("n_unique")
    return (
        _compute_leave_one_out_precision(runs, qrels, pool_depth, depth)
        .groupBy("run_id")
        .agg(
            F.sum("n_unique").alias("unique_hits"),
            F.avg(divide_or_zero("with_all", "n_relevant")).alias("mean_ap"),
            F.avg(divide_or_zero("without", n_remaining_relevant)).alias(
                "mean_ap_without"
            ),
        )
    )


def _compute_leave_one_out_precision(
    runs: DataFrame, qrels: DataFrame, pool_depth: int, depth: int
) -> DataFrame:
    """Sum precision per ranking over all hits (``with_all``) and non-unique hits (``without``)."""
    grades = get_document_grades(qrels)
    document_window = Window.partitionBy(*JUDGMENT_KEY)
    run_id = F.col("run_id")
    contributing_run = F.when(is_relevant() & (F.col("pos") <= pool_depth), run_id)
    min_run_id, max_run_id = (
        agg_fn(contributing_run).over(document_window) for agg_fn in (F.min, F.max)
    )
    is_hit = is_relevant() & (F.col("pos") <= depth)
    sums = (
        get_scoring_rows(get_top_results(runs, max(depth, pool_depth)), grades)
        .withColumn(
            "is_unique", run_id.eqNullSafe(min_run_id) & run_id.eqNullSafe(max_run_id)
        )
        .withColumn("is_first", F.col("pos") == F.min("pos").over(document_window))
        .withColumns(
            {
                "with_all": precision_at_hit(is_hit),
                "without": precision_at_hit(is_hit & ~F.col("is_unique")),
            }
        )
        .groupBy(*RANKING_KEY)
        .agg(
            F.count_if(F.col("is_unique") & F.col("is_first")).alias("n_unique"),
            F.sum("with_all").alias("with_all"),
            F.sum("without").alias("without"),
        )
    )
    return with_relevant_count(sums, grades)


def rank_systems_by_pool_depth(
    runs: DataFrame,
    qrels: DataFrame,
    pool_depths: Sequence[int],
    depth: int = MAIN_METRIC.depth,
) -> DataFrame:
    """Compute each run's MAP and rank per pool depth, using only the judgments in that pool."""
    map_scores = (
        _compute_ap_by_pool_depth(runs, qrels, pool_depths, depth)
        .groupBy("pool_depth", "run_id")
        .agg(F.avg("ap").alias("mean_ap"))
    )
    return with_system_rank(map_scores, "mean_ap", within=["pool_depth"])


def _compute_ap_by_pool_depth(
    runs: DataFrame, qrels: DataFrame, pool_depths: Sequence[int], depth: int
) -> DataFrame:
    document_window = Window.partitionBy(*JUDGMENT_KEY).orderBy("pos", "run_id")
    hit_conditions = {k: is_relevant() & (F.col("best_pos") <= k) for k in pool_depths}
    pool_aggs = [
        F.struct(
            F.lit(k).alias("pool_depth"),
            F.sum(f"precision_{k}").alias("precision_sum"),
            # Count each pooled document once, in the ranking that ranks it highest.
            F.count_if(is_pooled_hit & F.col("is_first")).alias("n_contributed"),
        )
        for k, is_pooled_hit in hit_conditions.items()
    ]
    n_relevant = F.sum("n_contributed").over(
        Window.partitionBy("topic_id", "pool_depth")
    )
    return (
        get_scoring_rows(
            get_top_results(runs, max(depth, *pool_depths)), get_document_grades(qrels)
        )
        .withColumns(
            {
                "best_pos": F.first("pos").over(document_window),
                "is_first": F.row_number().over(document_window) == 1,
            }
        )
        .withColumns(
            {
                f"precision_{k}": precision_at_hit(
                    is_pooled_hit & (F.col("pos") <= depth)
                )
                for k, is_pooled_hit in hit_conditions.items()
            }
        )
        .groupBy(*RANKING_KEY)
        .agg(F.array(*pool_aggs).alias("per_pool"))
        .select(*RANKING_KEY, F.inline("per_pool"))
        .withColumn("ap", divide_or_zero("precision_sum", n_relevant))
    )


def rank_systems_by_strictness(
    runs: DataFrame, qrels: DataFrame, depth: int = MAIN_METRIC.depth
) -> DataFrame:
    """Compute each run's MAP and rank under both default and strict (unanimous) relevance.

    By default, a document is relevant if any assessor graded it above 0. The ``strict_`` columns
    require all its grades to be above 0, so the difference shows the effect of assessor disagreement.
    """
    map_scores = (
        _compute_ap_by_strictness(runs, qrels, depth)
        .groupBy("run_id")
        .agg(F.avg("by_any").alias("mean_ap"), F.avg("by_all").alias("strict_mean_ap"))
    )
    return with_system_rank(
        with_system_rank(map_scores, "mean_ap"), "strict_mean_ap", name="strict_place"
    )


def _compute_ap_by_strictness(
    runs: DataFrame, qrels: DataFrame, depth: int
) -> DataFrame:
    relevance = F.coalesce("relevance", F.lit(0))
    grades = (
        qrels.dropna(subset=JUDGMENT_KEY)
        .groupBy(*JUDGMENT_KEY)
        .agg(F.max(relevance).alias("grade"), F.min(relevance).alias("lowest_grade"))
    )
    hit_conditions = {"by_any": is_relevant(), "by_all": F.col("lowest_grade") > 0}
    relevant_counts = grades.groupBy("topic_id").agg(
        *[
            F.count_if(is_hit).alias(f"n_{name}")
            for name, is_hit in hit_conditions.items()
        ]
    )
    return (
        get_scoring_rows(get_top_results(runs, depth), grades)
        .withColumns(
            {name: precision_at_hit(is_hit) for name, is_hit in hit_conditions.items()}
        )
        .groupBy(*RANKING_KEY)
        .agg(*[F.sum(name).alias(name) for name in hit_conditions])
        .join(relevant_counts, "topic_id", "left")
        .select(
            "run_id",
            *[divide_or_zero(name, f"n_{name}").alias(name) for name in hit_conditions],
        )
    )
