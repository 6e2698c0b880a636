"""Rate systems by their pairwise wins on topics using the Bradley-Terry model.

Mean scores are misleading when systems answered different topics, because topics differ in
difficulty. Instead, each pair of systems plays one game per shared topic, and system a is modelled
as beating b with probability strength(a) / (strength(a) + strength(b)).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.functions.rounding import to_fixed_point
from rankgauge.models.solvers import PairTable, collect_systems, solve_fixed_point
from rankgauge.operators.systems import PAIR_KEY, get_paired_scores, get_scored_pairs
from rankgauge.workspace import create_dataframe, materialize, tidy

# The fit is nonlinear, so older iterations would degrade Anderson acceleration.
_ANDERSON_MEMORY = 10


@tidy
def rate_systems(scores: DataFrame) -> DataFrame:
    """Return each system's ``wins`` and maximum-likelihood ``strength``, normalized to sum to 1.

    ``scores`` must contain a single metric. A tie counts as half a win. One extra tied game is
    added per pair, which keeps strengths finite and comparable even without shared topics.
    """
    pairwise_wins = materialize(_count_pairwise_wins(scores))
    systems = collect_systems(
        pairwise_wins.select(
            F.col("run_a").alias("run_id"), F.col("wins_a").alias("wins"), "n_games"
        )
        .union(
            pairwise_wins.select("run_b", F.col("n_games") - F.col("wins_a"), "n_games")
        )
        .union(scores.select("run_id", F.lit(0.0), F.lit(0)))
        .groupBy("run_id")
        .agg(F.sum("wins").alias("wins"), F.sum("n_games").alias("n_games"))
    )
    wins = systems["wins"].to_numpy()
    n_games = systems["n_games"].to_numpy()
    strengths = (
        _fit_bradley_terry(PairTable(pairwise_wins, systems), wins, n_games)
        if len(wins) > 1
        else wins + 1
    )
    return create_dataframe(
        scores.sparkSession,
        zip(systems["run_id"], wins, strengths, strict=True),
        "run_id string, wins double, strength double",
    )


def _count_pairwise_wins(scores: DataFrame) -> DataFrame:
    """Count each pair's games and the wins of ``run_a``, including the extra tie."""
    outcome = (
        F.signum(to_fixed_point(F.col("value_a")) - to_fixed_point(F.col("value_b")))
        + 1
    ) / 2
    games = get_paired_scores(scores).select(*PAIR_KEY, outcome.alias("won"))
    return (
        games.union(get_scored_pairs(scores).select(*PAIR_KEY, F.lit(0.5)))
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_games"), F.sum("won").alias("wins_a"))
    )


def _fit_bradley_terry(
    pairs: PairTable, wins: np.ndarray, n_games: np.ndarray
) -> np.ndarray:
    """Fit the maximum-likelihood strengths, at which expected wins equal observed wins.

    Each iteration updates the log strengths by half the observed minus expected log odds.
    """

    def expected_wins(a: Column, b: Column) -> tuple[Column, Column]:
        return F.col("n_games") / (1 + F.exp(b - a)), F.col("n_games") / (
            1 + F.exp(a - b)
        )

    def log_odds(win_counts: np.ndarray) -> np.ndarray:
        return np.log(win_counts / (n_games - win_counts))

    def update(log_strengths: np.ndarray) -> np.ndarray:
        updated = (
            log_strengths
            + (log_odds(wins) - log_odds(pairs.sums(log_strengths, expected_wins))) / 2
        )
        return updated - updated.mean()

    strengths = np.exp(solve_fixed_point(update, len(wins), memory=_ANDERSON_MEMORY))
    return strengths / strengths.sum()
