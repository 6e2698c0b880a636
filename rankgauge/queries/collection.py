"""Assess the quality of the topics and judgments, and the sensitivity of scores to them."""

from pyspark.sql import DataFrame, SparkSession

from rankgauge.operators import pooling, ranking_analysis
from rankgauge.operators.assessors import compare_assessors
from rankgauge.operators.history import daily_standings
from rankgauge.operators.judgments import with_retrieved
from rankgauge.operators.topic_groups import group_related_topics
from rankgauge.operators.topic_selection import choose_topics
from rankgauge.plans.evaluation import fuse_runs
from rankgauge.plans.learning import merge_assessments
from rankgauge.queries.inputs import load_runs_and_qrels, materialize_scores
from rankgauge.sources.tables import CampaignTables
from rankgauge.workspace import new_scratch_path, tidy


def judged_coverage_and_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each system's fraction of judged results and its recall at five depths."""
    return pooling.compute_coverage_and_recall(*load_runs_and_qrels(spark, sf_dir))


def unjudged_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a judging queue of unjudged documents in any top 100, most widely retrieved first."""
    return pooling.judging_queue(*load_runs_and_qrels(spark, sf_dir))


def leave_one_run_out_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's MAP with and without judgments for its unique pool contributions."""
    return pooling.leave_one_run_out(*load_runs_and_qrels(spark, sf_dir))


def pool_depth_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the leaderboard with judgments limited to pool depths 1, 10, 50 and 100."""
    return pooling.rank_systems_by_pool_depth(
        *load_runs_and_qrels(spark, sf_dir), [1, 10, 50, 100]
    )


def disputed_judgment_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the leaderboard with one that counts only unanimously relevant documents."""
    return pooling.rank_systems_by_strictness(*load_runs_and_qrels(spark, sf_dir))


def tie_break_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each system's MAP and its bounds under best-case and worst-case tie-breaking."""
    return ranking_analysis.compute_tie_break_bounds(
        *load_runs_and_qrels(spark, sf_dir)
    )


def precision_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each system's interpolated precision from 0% to 100% recall in steps of 10%."""
    return ranking_analysis.compute_interpolated_precision(
        *load_runs_and_qrels(spark, sf_dir)
    )


def fuse_and_score_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the reciprocal rank fusion of all runs and compare it with each topic's best run."""
    return fuse_runs(
        *load_runs_and_qrels(spark, sf_dir), new_scratch_path(spark, "fused-run")
    ).table


def related_topic_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group topics whose shared relevant documents violate the tests' independence assumption."""
    return group_related_topics(CampaignTables(spark, sf_dir).qrels)


@tidy
def representative_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select ten topics that approximate each system's full MAP, for quick repeated evaluation."""
    return choose_topics(materialize_scores(spark, sf_dir), count=10)


def normalize_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast assessments to the standard types and flag documents retrieved by any run."""
    tables = CampaignTables(spark, sf_dir)
    return with_retrieved(
        tables.read("assessments").fillna({"relevance": 0}), tables.runs
    )


def assessor_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise assessor agreement and compare the leaderboards their grades produce."""
    tables = CampaignTables(spark, sf_dir)
    return compare_assessors(tables.read("assessments"), tables.runs)


def consensus_judgments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate votes into one judgment per document, weighted by assessor reliability."""
    assessments = CampaignTables(spark, sf_dir).read("assessments")
    return merge_assessments(assessments, new_scratch_path(spark, "consensus")).table


def leaderboard_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily point-in-time leaderboards from the judgment and revision history."""
    tables = CampaignTables(spark, sf_dir)
    return daily_standings(
        tables.runs, tables.read("qrels"), tables.read("qrel_revisions")
    )
