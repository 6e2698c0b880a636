"""Effectiveness metric identifiers, each made up of a metric family and a cutoff depth."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Supported metric families and default cutoff depths.
FAMILIES = ("P", "MAP", "nDCG")
DEPTHS = (1, 10, 50, 500, 1000)


@dataclass(frozen=True)
class Metric:
    """Precision (``P``), average precision (``MAP``) or ``nDCG`` of the top ``depth`` results."""

    family: str
    depth: int

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(
                f"Unknown metric family {self.family!r}; choose from {FAMILIES}"
            )
        if self.depth < 1:
            raise ValueError(f"A metric's depth must be positive, not {self.depth}")

    @classmethod
    def parse(cls, label: str) -> Metric:
        """Parse a metric label such as ``nDCG@10``."""
        family, _, depth = label.partition("@")
        if not depth.isdecimal():
            raise ValueError(f"A metric is written like 'nDCG@10', not {label!r}")
        return cls(family, int(depth))

    @property
    def label(self) -> str:
        """The label used in a ``metric`` column, such as ``nDCG@10``."""
        return f"{self.family}@{self.depth}"

    @property
    def column(self) -> str:
        """The metric's column name in a wide table, such as ``ndcg_at_10``."""
        return f"{self.family.lower()}_at_{self.depth}"


def build_metrics(
    depths: Iterable[int] = DEPTHS, families: Iterable[str] = FAMILIES
) -> tuple[Metric, ...]:
    """Build a metric for every family and depth, grouped by family in ascending depth order."""
    sorted_depths = sorted(set(depths))
    return tuple(
        Metric(family, depth) for family in families for depth in sorted_depths
    )


ALL_METRICS = build_metrics()
MAIN_METRIC = Metric("MAP", 1000)
