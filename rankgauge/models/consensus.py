"""Aggregate assessor votes with the Dawid-Skene (1979) model.

Each assessor has a *sensitivity* (true positive rate) and a *specificity* (true negative rate).
Expectation-maximization (EM) alternates between estimating these rates and each document's
probability of relevance. Documents with identical votes have the same probability, so the
iterations run on a table of distinct vote patterns, and only a few values per assessor are
collected to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.models.solvers import to_array_literal
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.schema import JUDGMENT_KEY
from rankgauge.workspace import create_dataframe, materialize, tidy

_ASSESSOR_RATES_SCHEMA = (
    "assessor_id string, n_votes bigint, sensitivity double, specificity double"
)


class Consensus(NamedTuple):
    """Per-document ``n_votes``, ``probability`` and ``relevance``, and per-assessor rates."""

    judgments: DataFrame
    assessors: DataFrame


@tidy
def merge_votes(grades: DataFrame, passes: int = 20) -> Consensus:
    """Fit the model to one ``grade`` per assessor and document.

    Each document's probability is initialized to its fraction of positive votes.
    """
    spark, grades = grades.sparkSession, materialize(grades)
    assessor_ids = sorted(
        id_ for (id_,) in grades.select("assessor_id").distinct().collect()
    )
    indices = create_dataframe(
        spark, enumerate(assessor_ids), "number int, assessor_id string"
    )
    # Encode each vote as 2 * assessor index, plus 1 if the vote is positive.
    encoded_vote = 2 * F.col("number") + (F.col("grade") > 0).cast("int")
    documents = materialize(
        grades.join(broadcast_if_small(indices), "assessor_id")
        .groupBy(JUDGMENT_KEY)
        .agg(F.sort_array(F.collect_list(encoded_vote)).alias("votes"))
    )
    patterns = materialize(documents.groupBy("votes").count())

    probability = F.size(F.filter("votes", lambda vote: vote % 2 == 1)) / F.size(
        "votes"
    )
    assessor_rates = []
    for _ in range(passes if assessor_ids else 0):
        counts, relevant, prior = _compute_weighted_votes(
            patterns, probability, len(assessor_ids)
        )
        rel_rates = _smoothed_vote_rates(relevant)
        nonrel_rates = _smoothed_vote_rates(counts - relevant)
        probability = _posterior(prior, np.log(rel_rates / nonrel_rates).ravel())
        n_votes = counts.sum(axis=1).astype(int)
        assessor_rates = zip(
            assessor_ids, n_votes, rel_rates[:, 1], nonrel_rates[:, 0], strict=True
        )
    judgments = documents.select(
        *JUDGMENT_KEY,
        F.size("votes").cast("long").alias("n_votes"),
        probability.alias("probability")
    ).withColumn("relevance", (F.bround("probability", 9) > 0.5).cast("int"))
    return Consensus(
        judgments, create_dataframe(spark, assessor_rates, _ASSESSOR_RATES_SCHEMA)
    )


def _compute_weighted_votes(
    patterns: DataFrame, probability: Column, n_assessors: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return raw vote counts, probability-weighted vote counts and the mean probability.

    Both count arrays have one row per assessor, with columns for negative and positive votes.
    """
    count = F.col("count")
    weight = F.col("weight")
    n_voters = F.size("votes")
    vote_totals = (
        patterns.withColumn("weight", count * probability)
        .withColumn("vote", F.explode("votes"))
        .groupBy("vote")
        .agg(
            F.sum(count),
            F.sum(weight),
            F.sum(count / n_voters),
            F.sum(weight / n_voters),
        )
        .toArrow()
    )
    votes, *sums = (column.to_numpy() for column in vote_totals.columns)
    counts, relevant = (
        np.bincount(votes, s, 2 * n_assessors).reshape(-1, 2) for s in sums[:2]
    )
    return counts, relevant, min(sums[3].sum() / sums[2].sum(), 1.0)


def _smoothed_vote_rates(vote_counts: np.ndarray) -> np.ndarray:
    return (1 + vote_counts) / (2 + vote_counts.sum(axis=1, keepdims=True))


def _posterior(prior: float, log_ratios: np.ndarray) -> Column:
    with np.errstate(divide="ignore"):
        log_odds = to_array_literal(
            np.append(log_ratios, np.log(prior) - np.log(1 - prior))
        )
    total = F.aggregate(
        "votes", log_odds[len(log_ratios)], lambda acc, vote: acc + log_odds[vote]
    )
    return 1 / (1 + F.exp(-total))
