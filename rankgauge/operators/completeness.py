"""Check that runs cover exactly the expected topics at sufficient depth.

The checks operate on *sizes*: a ``doc_count`` per run and topic. Aggregating first keeps
downstream work independent of the number of rows in a ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.rankings import filter_valid_results
from rankgauge.operators.systems import cross_join_systems
from rankgauge.schema import RANKING_KEY

# A ranking should have FULL_DEPTH results. A run is *noisy* if any ranking has fewer than MIN_DOCS.
FULL_DEPTH = 1000
MIN_DOCS = 950


def ranking_sizes(runs: DataFrame) -> DataFrame:
    """Return ``doc_count`` per run and topic, including duplicate and invalid rows."""
    return runs.groupBy(*RANKING_KEY).agg(F.count("*").alias("doc_count"))


def find_short_rankings(runs: DataFrame, depth: int = FULL_DEPTH) -> DataFrame:
    """Return rankings with at least one but fewer than ``depth`` valid results."""
    return ranking_sizes(filter_valid_results(runs)).where(F.col("doc_count") < depth)


def find_unexpected_topics(sizes: DataFrame, topics: DataFrame) -> DataFrame:
    """Return answered topics that are not in ``topics``, with their row and run counts."""
    return (
        sizes.where(F.isnotnull("topic_id"))
        .groupBy("topic_id")
        .agg(F.sum("doc_count").alias("n_rows"), F.count("run_id").alias("n_runs"))
        .join(topics, "topic_id", "left_anti")
    )


def compute_topic_coverage(
    sizes: DataFrame, topics: DataFrame, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return ``doc_count`` for every run and expected topic, defaulting to 0."""
    systems = sizes.select("run_id").where(F.isnotnull("run_id")).distinct()
    doc_count = F.coalesce("doc_count", F.lit(0))
    return (
        cross_join_systems(topics, systems)
        .join(sizes, RANKING_KEY, "left")
        .select(
            *RANKING_KEY,
            doc_count.alias("doc_count"),
            (doc_count < min_docs).alias("is_short")
        )
    )


def completeness(
    sizes: DataFrame,
    topics: DataFrame,
    min_docs: int = MIN_DOCS,
    group_col: str = "run_id",
) -> DataFrame:
    """Summarize coverage of the expected topics per ``group_col`` (per run by default).

    Expected topics are split into ``complete_topics``, ``short_topics`` and ``absent_topics``; rows
    on other topics are ``unknown_rows``. ``avg_docs`` and ``min_docs`` count an absent topic as 0.
    Absent topics are counted by subtraction to avoid a cross join of runs and topics.
    """
    doc_count = F.col("doc_count")
    expected_topic_docs = F.when(F.col("expected"), doc_count)
    n_absent = F.col("n_expected") - F.col("complete_topics") - F.col("short_topics")
    return (
        sizes.where(F.isnotnull(group_col))
        .join(topics.withColumn("expected", F.lit(True)), "topic_id", "left")
        .groupBy(group_col)
        .agg(
            F.sum(doc_count).alias("n_rows"),
            F.count_if(expected_topic_docs >= min_docs).alias("complete_topics"),
            F.count_if(expected_topic_docs < min_docs).alias("short_topics"),
            F.coalesce(F.sum(expected_topic_docs), F.lit(0)).alias("expected_rows"),
            F.min(expected_topic_docs).alias("fewest"),
        )
        .withColumn("n_expected", topics.groupBy().count().scalar())
        .select(
            group_col,
            "n_rows",
            "complete_topics",
            "short_topics",
            n_absent.alias("absent_topics"),
            (F.col("n_rows") - F.col("expected_rows")).alias("unknown_rows"),
            F.try_divide("expected_rows", "n_expected").alias("avg_docs"),
            F.when(n_absent > 0, 0).otherwise(F.col("fewest")).alias("min_docs"),
        )
    )


def find_incomplete_runs(
    sizes: DataFrame, topics: DataFrame | None = None, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return runs with under ``min_docs`` rows on any expected topic, with a count of such topics.

    If ``topics`` is omitted, each run is checked only against the topics it answers.
    """
    if topics is None:
        run_stats = (
            sizes.dropna(subset=RANKING_KEY)
            .groupBy("run_id")
            .agg(
                F.avg("doc_count").alias("avg_docs"),
                F.min("doc_count").alias("min_docs"),
                F.count_if(F.col("doc_count") < min_docs).alias("topics_missing_docs"),
            )
        )
    else:
        n_incomplete = F.col("short_topics") + F.col("absent_topics")
        run_stats = completeness(sizes, topics, min_docs).select(
            "run_id", "avg_docs", "min_docs", n_incomplete.alias("topics_missing_docs")
        )
    return run_stats.where(F.col("topics_missing_docs") > 0)
