"""Sort the results within each ranking and assign positions.

A result is valid only if none of its five fields is missing. Duplicate rows and documents are
kept, each at its own position, to reflect what the system returned.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.skew import top_n_per_group, number_and_sort, number_rows
from rankgauge.schema import RANKING_KEY, RESULT_COLUMNS, RESULT_NUMERIC_COLUMNS

RANKED_COLUMNS = [*RANKING_KEY, "pos", "doc_id", "score"]


def is_missing(column: str) -> Column:
    """Check whether a result column is null or, for numeric columns, NaN."""
    is_null = F.isnull(column)
    return is_null | F.isnan(column) if column in RESULT_NUMERIC_COLUMNS else is_null


def is_valid_result() -> Column:
    """Check whether a result has no missing fields."""
    return reduce(operator.and_, (~is_missing(column) for column in RESULT_COLUMNS))


def filter_valid_results(runs: DataFrame) -> DataFrame:
    """Return the results with no missing fields."""
    return runs.where(is_valid_result())


def replace_nan_with_null(runs: DataFrame) -> DataFrame:
    """Replace NaN with null in the numeric result columns."""
    return runs.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in RESULT_NUMERIC_COLUMNS}
    )


def score_order(tie_break: str = "doc_id") -> list[Column]:
    """Return sort keys for descending score, then the ``tie_break`` column, such as ``line_no``."""
    return [F.desc("score"), F.asc(tie_break)]


def canonical_order() -> list[Column]:
    """Return sort keys for exporting results: run, topic, then score order."""
    return [F.asc_nulls_last("run_id"), F.asc("topic_id"), *score_order()]


def rank_by_score(
    runs: DataFrame,
    tie_break: str = "doc_id",
    hot: Sequence[int] | None = None,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Assign each valid result a position by score, regardless of its submitted rank.

    If ``in_order`` is true, the output is sorted by run, topic and position.
    """
    rank_fn = number_and_sort if in_order else number_rows
    required_cols = dict.fromkeys([*RANKING_KEY, "doc_id", "score", tie_break])
    results = filter_valid_results(runs).select(*required_cols)
    return rank_fn(results, RANKING_KEY, score_order(tie_break), hot=hot).select(
        *RANKED_COLUMNS
    )


def rank_as_submitted(
    runs: DataFrame, hot: Sequence[int] | None = None, *, in_order: bool = False
) -> DataFrame:
    """Assign each valid result a position by submitted rank, starting at 1 with no gaps.

    If ``in_order`` is true, the output is sorted by run, topic and position.
    """
    rank_fn = number_and_sort if in_order else number_rows
    sort_order = [F.asc("submitted_rank"), F.asc("doc_id"), F.desc("score")]
    return rank_fn(
        filter_valid_results(runs).select(*RESULT_COLUMNS),
        RANKING_KEY,
        sort_order,
        hot=hot,
    ).select(*RANKING_KEY, "pos", "doc_id", "submitted_rank", "score")


def get_top_results(
    runs: DataFrame, depth: int, tie_break: str = "doc_id"
) -> DataFrame:
    """Return each ranking's top ``depth`` valid results by score, with their positions."""
    top_results = top_n_per_group(
        filter_valid_results(runs), RANKING_KEY, score_order(tie_break), depth
    )
    return top_results.select(*RANKED_COLUMNS)
