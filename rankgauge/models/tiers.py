"""Group systems into tiers based on pairwise t-test significance."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.models.solvers import PairTable, collect_systems
from rankgauge.operators.significance import (
    ALPHA,
    find_significant_wins,
    t_tests,
    with_win_counts,
)
from rankgauge.operators.systems import PAIR_KEY
from rankgauge.workspace import create_dataframe, materialize, tidy


@tidy
def assign_tiers(scores: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return each system's ``tier`` and its counts of significant wins and losses.

    ``scores`` must contain a single metric. Tier 1 contains the unbeaten systems, tier 2 those
    unbeaten among the rest, and so on. Wins can form a cycle when systems answered different
    topics; once every remaining system is beaten, they all share the last tier.
    """
    wins = materialize(find_significant_wins(t_tests(scores), alpha))
    systems = collect_systems(scores.select("run_id").distinct())
    tiers = _compute_tier_levels(PairTable(wins.toDF(*PAIR_KEY), systems), len(systems))
    rows = zip(systems["run_id"], tiers, strict=True)
    return with_win_counts(
        create_dataframe(wins.sparkSession, rows, "run_id string, tier int"), wins
    )


def _compute_tier_levels(wins: PairTable, n_systems: int) -> np.ndarray:
    """Compute tiers by iteratively demoting every system beaten by a remaining system."""
    tiers = np.zeros(n_systems, dtype=int)
    remaining = np.ones(n_systems, dtype=bool)
    while True:
        tiers += remaining
        beaten = (
            wins.sums(remaining.astype(float), lambda winner, _: (F.lit(0.0), winner))
            > 0
        )
        if beaten.sum() in (0, remaining.sum()):
            return tiers
        remaining = beaten
