"""Deduplicate judgments to one grade per topic and document, and join the grades to results.

A document judged several times on a topic takes its highest grade, a null grade counts as 0, and
unjudged results are non-relevant. A *hit* is a result graded above 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.colocation import (
    HotKeys,
    detect_campaign_hot_keys,
    apply_by_topic,
)
from rankgauge.operators.rankings import (
    RANKED_COLUMNS,
    score_order,
    get_top_results,
    filter_valid_results,
)
from rankgauge.operators.skew import find_hot_keys, lookup_join, number_rows
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY


def is_relevant() -> Column:
    """Return a predicate that is true when ``grade`` is positive."""
    return F.col("grade") > 0


def binary_grade() -> Column:
    """Return ``grade`` capped at 1. Negative grades, which mark junk, are preserved."""
    return F.least("grade", F.lit(1))


def deduplicate_judgments(qrels: DataFrame) -> DataFrame:
    """Return one row per topic and document with its grade, judgment count and conflict flag."""
    relevance = F.coalesce("relevance", F.lit(0))
    return (
        qrels.where(F.isnotnull("topic_id") & F.isnotnull("doc_id"))
        .groupBy(*JUDGMENT_KEY)
        .agg(
            F.max(relevance).alias("grade"),
            F.count("*").alias("n_judgments"),
            (F.min(relevance) < F.max(relevance)).alias("conflicting"),
        )
        .select(
            *JUDGMENT_KEY,
            "grade",
            binary_grade().alias("binary_grade"),
            "n_judgments",
            "conflicting"
        )
    )


def get_document_grades(qrels: DataFrame) -> DataFrame:
    """Return the ``grade`` of every judged topic and document."""
    return deduplicate_judgments(qrels).select(*JUDGMENT_KEY, "grade")


def get_judged_topics(qrels: DataFrame) -> DataFrame:
    """Return the topics with at least one judgment, which runs are expected to answer."""
    return qrels.select("topic_id").where(F.isnotnull("topic_id")).distinct()


def count_judgments_by_topic(qrels: DataFrame) -> DataFrame:
    """Count the distinct judged and relevant documents for each judged topic."""
    return (
        qrels.where(F.isnotnull("topic_id"))
        .groupBy(*JUDGMENT_KEY)
        .agg(F.max("relevance").alias("grade"))
        .groupBy("topic_id")
        .agg(
            F.count("doc_id").alias("n_judged"),
            F.count_if(F.isnotnull("doc_id") & is_relevant()).alias("n_relevant"),
        )
    )


def count_relevant_by_topic(grades: DataFrame) -> DataFrame:
    """Return ``n_relevant`` for each topic with at least one relevant document."""
    return (
        grades.where(is_relevant())
        .groupBy("topic_id")
        .agg(F.count("*").alias("n_relevant"))
    )


def with_relevant_count(ranking_stats: DataFrame, grades: DataFrame) -> DataFrame:
    """Add the topic's ``n_relevant``, defaulting to 0, to rows already aggregated by ranking."""
    return ranking_stats.join(
        count_relevant_by_topic(grades), "topic_id", "left"
    ).fillna({"n_relevant": 0})


def with_grades(
    results: DataFrame, grades: DataFrame, hot: Sequence[int] = ()
) -> DataFrame:
    """Add each result's ``grade``, defaulting to 0, and a ``judged`` flag.

    Results that are not truncated to a depth can repeat a document any number of times, so callers
    must pass their ``hot`` document keys to handle join skew.
    """
    return lookup_join(results, grades, JUDGMENT_KEY, "left", hot).withColumns(
        {"judged": F.isnotnull("grade"), "grade": F.coalesce("grade", F.lit(0))}
    )


def with_retrieved(judgments: DataFrame, runs: DataFrame) -> DataFrame:
    """Flag each judgment as ``retrieved`` if its document appears in any result, valid or not."""
    retrieved_docs = (
        runs.select(JUDGMENT_KEY).distinct().withColumn("retrieved", F.lit(True))
    )
    (hot_documents,) = find_hot_keys(judgments, JUDGMENT_KEY)
    joined = lookup_join(
        judgments, retrieved_docs, JUDGMENT_KEY, "left", hot_documents
    ).fillna({"retrieved": False})
    return joined.select(*judgments.columns, "retrieved")


def rank_all_results(
    runs: DataFrame,
    qrels: DataFrame,
    running_counts: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return every valid result with its grade, ``pos`` by score and per-ranking running counts.

    Hot keys are detected automatically unless ``hot`` is provided.
    """

    def grade_and_rank(results: DataFrame, qrels: DataFrame, hot: HotKeys) -> DataFrame:
        graded = with_grades(results, get_document_grades(qrels), hot.documents)
        return number_rows(
            graded, RANKING_KEY, score_order(), running_counts, hot.rankings
        )

    valid_results = filter_valid_results(runs).select(*RANKING_KEY, "doc_id", "score")
    return apply_by_topic(
        grade_and_rank,
        valid_results,
        qrels,
        hot or detect_campaign_hot_keys(runs, qrels),
    )


def judged_results(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Return every valid result, at any depth, with its position and binary ``relevance``."""
    relevance = binary_grade().alias("relevance")
    return rank_all_results(runs, qrels).select(*RANKED_COLUMNS, relevance, "judged")


def preview_topic_results(
    runs: DataFrame, qrels: DataFrame, topic: str, count: int
) -> DataFrame:
    """Return a topic's first ``count`` results, by run and position, with binary ``relevance``."""
    topic_filter = F.col("topic_id") == topic
    preview = (
        get_top_results(runs.where(topic_filter), count)
        .orderBy("run_id", "pos")
        .limit(count)
    )
    return with_grades(preview, get_document_grades(qrels.where(topic_filter))).select(
        "run_id", "pos", "doc_id", "score", binary_grade().alias("relevance")
    )


def compute_grade_distribution(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Count the valid results per grade, and how many of them are unjudged."""
    retrieval_counts = (
        filter_valid_results(runs)
        .groupBy(*JUDGMENT_KEY)
        .agg(F.count("*").alias("times"))
    )
    graded = with_grades(retrieval_counts, get_document_grades(qrels))
    return graded.groupBy(F.col("grade").alias("relevance")).agg(
        F.sum("times").alias("n_rows"),
        F.sum(F.when(F.col("judged"), 0).otherwise(F.col("times"))).alias("n_unjudged"),
    )


def compute_retrieval_totals(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Return each full ranking's result and hit counts, binary grade sum and ``n_relevant``."""
    (hot_documents,) = find_hot_keys(runs, JUDGMENT_KEY)
    grades = get_document_grades(qrels).where(F.col("grade") != 0)
    totals = (
        with_grades(filter_valid_results(runs), grades, hot_documents)
        .groupBy(*RANKING_KEY)
        .agg(
            F.count("*").alias("n_retrieved"),
            F.count_if(is_relevant()).alias("n_hits"),
            F.sum(binary_grade()).alias("grade_sum"),
        )
    )
    return with_relevant_count(totals, grades).select(*totals.columns, "n_relevant")
