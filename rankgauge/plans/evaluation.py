"""Jobs that score runs and publish the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.metric import DEPTHS, FAMILIES, MAIN_METRIC, build_metrics
from rankgauge.operators.colocation import (
    HotKeys,
    detect_campaign_hot_keys,
    materialize_by_topic,
)
from rankgauge.operators.fusion import to_run, compute_rrf_scores
from rankgauge.operators.judgments import (
    get_document_grades,
    compute_grade_distribution,
)
from rankgauge.operators.rankings import (
    rank_as_submitted,
    rank_by_score,
    get_top_results,
)
from rankgauge.operators.scoring import (
    evaluate_ranked_results,
    compute_measures_by_depth,
    score_topics,
    score_full_rankings,
)
from rankgauge.operators.summaries import (
    summarize_families,
    build_score_matrix_cells,
    with_system_rank,
)
from rankgauge.plans.cleaning import add_ranked_export
from rankgauge.plans.intake import Intake
from rankgauge.schema import RANKING_KEY
from rankgauge.sources.matrices import write_score_matrices
from rankgauge.sources.reports import Published, ReportWriter, publish, publish_table
from rankgauge.sources.run_files import RunFolder
from rankgauge.tuning import in_small_tasks
from rankgauge.workspace import materialize, tidy


def add_score_matrices(report: ReportWriter, scores: DataFrame) -> None:
    """Add one topic-by-system matrix per metric to a report."""
    report.add("matrices", lambda path: write_score_matrices(scores, path))


@tidy
def save_matrices(scores: DataFrame, output: str) -> Published:
    """Publish stored scores as topic-by-system matrices and return the filled cells."""
    with publish(scores.sparkSession, output) as report:
        add_score_matrices(report, scores)
    return Published(report.folder, build_score_matrix_cells(scores))


@tidy
@in_small_tasks
def evaluate_files(
    folder: RunFolder, qrels: DataFrame, output: str, depths: Sequence[int] = DEPTHS
) -> Published:
    """Score run files by precision, MAP and nDCG, without repairing or removing any run.

    Publishes the re-ranked runs, a matrix per metric family and depth, and a summary per family.
    """
    intake = Intake.load(folder)
    with publish(qrels.sparkSession, output) as report:
        intake.add_diagnostics(report)
        ranked = rank_by_score(intake.results, hot=intake.hot_rankings(), in_order=True)
        add_ranked_export(report, ranked)
        report.csv(
            "diagnostics/grades",
            compute_grade_distribution(intake.results, qrels),
            ["relevance"],
        )

        scores = materialize(score_topics(intake.results, qrels, build_metrics(depths)))
        add_score_matrices(report, scores)
        summaries = materialize(summarize_families(scores, depths))
        for family in FAMILIES:
            family_summary = summaries.where(F.col("family") == family)
            report.csv(f"summaries/{family}", family_summary, ["run_id"])
    return Published(report.folder, summaries)


@tidy
@in_small_tasks
def precision_scoreboard(
    folder: RunFolder, qrels: DataFrame, output: str, depths: Sequence[int] = DEPTHS
) -> Published:
    """Rank systems by mean precision at their retrieved hits, and also report graded precision."""
    intake = Intake.load(folder)
    precision_cols = [metric.column for metric in build_metrics(depths, ["P"])]
    with publish(qrels.sparkSession, output) as report:
        intake.add_diagnostics(report)
        ranked = rank_as_submitted(intake.results, intake.hot_rankings(), in_order=True)
        add_ranked_export(report, ranked)

        per_topic = materialize(
            score_full_rankings(intake.results, qrels, sorted(set(depths)))
        )
        report.csv(
            "precision_by_topic",
            per_topic.select(*RANKING_KEY, *precision_cols),
            RANKING_KEY,
        )
        report.csv(
            "ap_by_topic", per_topic.select(*RANKING_KEY, "n_hits", "ap"), RANKING_KEY
        )

        means = per_topic.groupBy("run_id").agg(
            *[F.avg(name).alias(name) for name in precision_cols],
            F.avg("ap").alias("mean_ap"),
        )
        scoreboard = materialize(with_system_rank(means, "mean_ap"))
        report.csv(
            "precision_by_system",
            scoreboard.select("run_id", *precision_cols),
            ["run_id"],
        )
        report.csv(
            "map_by_system", scoreboard.select("run_id", "mean_ap", "place"), ["place"]
        )
        report.csv("scoreboard", scoreboard, ["place"])
    return Published(report.folder, scoreboard)


@tidy
@in_small_tasks
def fuse_runs(
    runs: DataFrame,
    qrels: DataFrame,
    output: str,
    run_id: str = "fused",
    depth: int = MAIN_METRIC.depth,
) -> Published:
    """Publish the reciprocal rank fusion of all runs and compare it with the best run per topic."""

    def compute_best_run_ap(
        ranked: DataFrame, qrels: DataFrame, _: HotKeys
    ) -> DataFrame:
        run_scores = evaluate_ranked_results(
            ranked, get_document_grades(qrels), [depth]
        )
        return run_scores.groupBy("topic_id").agg(F.max("ap").alias("best_run_ap"))

    ranked = materialize(get_top_results(runs, depth).drop("score"))
    candidates = materialize(compute_rrf_scores(ranked))
    published = publish_table(to_run(candidates, run_id, depth), output, "runs")

    fused_scores = compute_measures_by_depth(published.table, qrels, [depth])
    best_run_ap = materialize_by_topic(
        compute_best_run_ap, ranked, qrels, detect_campaign_hot_keys(ranked, qrels)
    )
    comparison = materialize(
        candidates.groupBy("topic_id")
        .agg(F.count("*").alias("n_documents"))
        .join(
            fused_scores.select("topic_id", F.col("ap").alias("fused_ap")), "topic_id"
        )
        .join(best_run_ap, "topic_id")
    )
    return Published(published.folder, comparison)
