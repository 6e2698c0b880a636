"""Fit one number per system, the same way for any number of systems.

Spark reduces the scores to a stored table with a row per pair of systems, and only the numbers
being fitted are held locally. A pass sends them out with one aggregation over the pairs, and gets
one sum per system back.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.errors import ConvergenceError
from rankgauge.workspace import create_dataframe, materialize

TOLERANCE = 1e-11

_MAX_ITERATIONS = 10_000


def collect_systems(systems: DataFrame, within: Sequence[str] = ()) -> pd.DataFrame:
    """Collect one row per system to the driver, sorted. The row number is the system's index."""
    systems_pdf = systems.toArrow().to_pandas()
    return systems_pdf.sort_values([*within, "run_id"], ignore_index=True)


def to_array_literal(values: np.ndarray) -> Column:
    """Build an ``array<double>`` literal, passed to Spark in one call instead of one per element."""
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").try_cast(
        "array<double>"
    )


class PairTable:
    """Pairs of ``run_a`` and ``run_b`` with any extra columns, materialized for repeated scans."""

    def __init__(
        self, pairs: DataFrame, systems: pd.DataFrame, within: Sequence[str] = ()
    ):
        key = [*within, "run_id"]
        schema = ", ".join(["number int", *(f"{name} string" for name in key)])
        indices = create_dataframe(
            pairs.sparkSession, systems[key].itertuples(), schema
        )
        for side in "ab":
            join_keys = [*within, f"run_{side}"]
            pairs = pairs.join(indices.toDF(side, *join_keys), join_keys)
        self.rows = materialize(pairs)

    def sums(
        self,
        values: np.ndarray,
        terms_fn: Callable[[Column, Column], tuple[Column, Column]],
    ) -> np.ndarray:
        """Sum pairwise terms per system. ``terms_fn`` maps a pair's values to one term per side."""
        sides = (F.col("a"), F.col("b"))
        vector = to_array_literal(values)
        side_terms = zip(
            sides, terms_fn(*(vector[side] for side in sides)), strict=True
        )
        entries = [
            F.struct(side.alias("number"), term.alias("term"))
            for side, term in side_terms
        ]
        aggregated = (
            self.rows.select(F.inline(F.array(*entries))).groupBy("number").sum("term")
        )
        indices, totals = (column.to_numpy() for column in aggregated.toArrow().columns)
        return np.bincount(indices, totals, minlength=len(values))


def solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
    memory: int = 100,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Iterate ``update_fn`` from the zero vector until convergence, with Anderson acceleration.

    Each iteration starts from the combination of the last ``memory`` iterates that minimizes the
    residual. If the residual grows sharply, the solver restarts from the last unaccelerated iterate.
    """
    current = np.zeros(size)
    iterates = deque(maxlen=memory)
    residuals = deque(maxlen=memory)
    for _ in range(_MAX_ITERATIONS):
        updated = update_fn(current)
        residual = updated - current
        if np.abs(residual).max(initial=0) <= tolerance:
            return updated
        if len(residuals) > 1 and not np.linalg.norm(residual) < 2 * np.linalg.norm(
            residuals[-1]
        ):
            current = iterates[-1]
            iterates.clear()
            residuals.clear()
            continue
        iterates.append(updated)
        residuals.append(residual)
        residual_diffs = np.diff(residuals, axis=0)
        scale = np.maximum(np.linalg.norm(residual_diffs, axis=1), np.finfo(float).tiny)
        weights = (
            np.linalg.lstsq(residual_diffs.T / scale, residual, rcond=1e-10)[0] / scale
        )
        current = updated - weights @ np.diff(iterates, axis=0)
    raise ConvergenceError(
        f"The fit still moves by over {tolerance} after {_MAX_ITERATIONS} passes"
    )
