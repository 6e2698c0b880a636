"""Queries that profile the ``runs`` and ``qrels`` tables before scoring."""

from pyspark.sql import DataFrame, SparkSession

from rankgauge.operators import judgments, profiling, rankings, sketches
from rankgauge.operators.completeness import ranking_sizes, find_unexpected_topics
from rankgauge.operators.validation import raise_on_violations, find_topic_violations
from rankgauge.queries.inputs import load_runs_and_qrels
from rankgauge.schema import RANKING_KEY
from rankgauge.sources.tables import CampaignTables


def dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with the campaign's result, system, topic and judgment counts."""
    return profiling.summarize_campaign(*load_runs_and_qrels(spark, sf_dir))


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing values in the results, per column and in total."""
    return profiling.count_missing_values(CampaignTables(spark, sf_dir).runs)


def unknown_topics(
    spark: SparkSession, sf_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find topics that appear in the runs but not in the qrels, often due to misspelled ids.

    With ``strict``, raise an error if any are found.
    """
    runs, qrels = load_runs_and_qrels(spark, sf_dir)
    sizes = ranking_sizes(runs)
    topics = judgments.get_judged_topics(qrels)
    if strict:
        raise_on_violations(find_topic_violations(sizes, topics))
    return find_unexpected_topics(sizes, topics)


def doc_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ranking's total, valid and duplicate row counts and its first rank.

    Useful for tracing the cause of a warning.
    """
    profile = profiling.profile_rankings(
        CampaignTables(spark, sf_dir).runs.dropna(subset=RANKING_KEY)
    )
    return profile.select(
        *RANKING_KEY, "doc_count", "n_valid", "n_repeats", "first_rank"
    )


def duplicate_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each occurrence of a document after its first in a ranking; these inflate scores."""
    return profiling.repeated_documents(CampaignTables(spark, sf_dir).runs)


def rank_start_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rankings by first submitted rank, to detect zero-based and truncated rankings."""
    return profiling.count_rankings_by_first_rank(CampaignTables(spark, sf_dir).runs)


def rerank_by_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Renumber each ranking's results consecutively from 1, ordered by submitted rank."""
    return rankings.rank_as_submitted(CampaignTables(spark, sf_dir).runs)


def top_k_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten results of each ranking by score."""
    return rankings.get_top_results(CampaignTables(spark, sf_dir).runs, depth=10)


def binarize_qrels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate judgments by topic and document, adding a binary grade and a conflict flag."""
    return judgments.deduplicate_judgments(CampaignTables(spark, sf_dir).qrels)


def relevant_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the judged and relevant documents per topic."""
    return judgments.count_judgments_by_topic(CampaignTables(spark, sf_dir).qrels)


def judge_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each result with its position by score and its binary relevance."""
    return judgments.judged_results(*load_runs_and_qrels(spark, sf_dir))


def relevance_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the retrieved results per relevance grade, including how many are unjudged."""
    return judgments.compute_grade_distribution(*load_runs_and_qrels(spark, sf_dir))


def relevant_retrieved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the relevant documents retrieved by each ranking, along with the topic's total."""
    return judgments.compute_retrieval_totals(*load_runs_and_qrels(spark, sf_dir))


def topic_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten results for topic 401 with their relevance, to spot-check the join."""
    return judgments.preview_topic_results(
        *load_runs_and_qrels(spark, sf_dir), topic="401", count=10
    )


def approx_run_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each system's distinct document count and score distribution in a single scan."""
    return sketches.sketch_runs(CampaignTables(spark, sf_dir).runs)


def approx_run_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the pairwise overlap between systems' results, to detect copied runs."""
    return sketches.estimate_run_overlaps(CampaignTables(spark, sf_dir).runs)
