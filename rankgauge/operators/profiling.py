"""Profile runs before evaluation: row counts, missing values, duplicates and rank offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.rankings import (
    is_missing,
    is_valid_result,
    replace_nan_with_null,
    filter_valid_results,
)
from rankgauge.operators.skew import number_rows
from rankgauge.schema import RANKING_KEY, RESULT_COLUMNS

_RESULT_KEY = [*RANKING_KEY, "doc_id"]


def summarize_campaign(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Return one row with counts of results, valid results, systems, topics and judgments."""
    run_stats = (
        runs.groupBy(*RANKING_KEY)
        .agg(
            F.count("*").alias("n_rows"), F.count_if(is_valid_result()).alias("n_valid")
        )
        .agg(
            F.sum("n_rows").alias("run_rows"),
            F.sum("n_valid").alias("valid_run_rows"),
            F.count_distinct("run_id").alias("n_runs"),
            F.count_distinct("topic_id").alias("run_topics"),
        )
    )
    qrels_stats = qrels.agg(
        F.count("*").alias("qrels_rows"),
        F.count_distinct("topic_id").alias("qrels_topics"),
    )
    combined_stats = run_stats.unionByName(qrels_stats, allowMissingColumns=True)
    return combined_stats.agg(
        *[F.sum(name).alias(name) for name in combined_stats.columns]
    ).fillna(0)


def _missing_count_exprs(prefix: str = "") -> list[Column]:
    return [
        F.count_if(is_missing(name)).alias(prefix + name) for name in RESULT_COLUMNS
    ]


def count_missing_values(runs: DataFrame) -> DataFrame:
    """Return ``n_missing`` for each result column, plus a ``total`` row."""
    return (
        runs.agg(*_missing_count_exprs())
        .withColumn("total", sum(F.col(name) for name in RESULT_COLUMNS))
        .unpivot([], None, "column_name", "n_missing")
    )


def repeated_documents(runs: DataFrame) -> DataFrame:
    """Return duplicate documents per ranking, numbered by ``occurrence``, excluding the top-scored row."""
    sort_order = [F.desc_nulls_last("score"), F.asc_nulls_last("submitted_rank")]
    keyed_results = replace_nan_with_null(
        runs.select(*RESULT_COLUMNS).dropna(subset=_RESULT_KEY)
    )
    return (
        number_rows(keyed_results, _RESULT_KEY, sort_order)
        .where(F.col("pos") > 1)
        .select(
            *_RESULT_KEY, F.col("pos").alias("occurrence"), "score", "submitted_rank"
        )
    )


def count_rankings_by_first_rank(runs: DataFrame) -> DataFrame:
    """Count rankings by ``first_rank``, their minimum submitted rank."""
    return (
        filter_valid_results(runs)
        .groupBy(*RANKING_KEY)
        .agg(F.min("submitted_rank").alias("first_rank"))
        .groupBy("first_rank")
        .agg(F.count("*").alias("n_rankings"))
    )


def profile_rankings(runs: DataFrame) -> DataFrame:
    """Compute the data quality statistics used for job warnings, per run and topic.

    ``doc_count`` counts all rows, ``n_valid`` rows with no missing values, ``n_repeats`` duplicates
    after a document's first occurrence, and the ``missing_`` columns missing values per field.
    """
    return _aggregate_result_counts(
        runs.groupBy(*_RESULT_KEY).agg(*_result_count_exprs()), RANKING_KEY
    )


def profile_files_and_rankings(results: DataFrame) -> DataFrame:
    """Profile each ranking and each non-null ``file_name`` in one scan, adding ``invalid_numbers``."""
    has_invalid_number = F.isnull("submitted_rank") | F.isnull("score")
    counts = results.groupingSets(
        [["file_name"], _RESULT_KEY], "file_name", *_RESULT_KEY
    ).agg(
        *_result_count_exprs(), F.count_if(has_invalid_number).alias("invalid_numbers")
    )
    return _aggregate_result_counts(
        counts, ["file_name", *RANKING_KEY], "invalid_numbers"
    )


def _result_count_exprs() -> list[Column]:
    return [
        F.count("*").alias("doc_count"),
        F.count_if(is_valid_result()).alias("n_valid"),
        F.min(F.when(is_valid_result(), F.col("submitted_rank"))).alias("first_rank"),
        *_missing_count_exprs("missing_"),
    ]


def _aggregate_result_counts(
    counts: DataFrame, group_cols: list[str], *extra_cols: str
) -> DataFrame:
    has_complete_key = (
        F.isnotnull("run_id") & F.isnotnull("topic_id") & F.isnotnull("doc_id")
    )
    return counts.groupBy(group_cols).agg(
        *[F.sum(name).alias(name) for name in ("doc_count", "n_valid")],
        F.min("first_rank").alias("first_rank"),
        *[F.sum(f"missing_{name}").alias(f"missing_{name}") for name in RESULT_COLUMNS],
        F.sum(F.when(has_complete_key, F.col("doc_count") - 1).otherwise(0)).alias(
            "n_repeats"
        ),
        *[F.sum(name).alias(name) for name in extra_cols],
    )
