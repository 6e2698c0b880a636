"""Pure-Python reference statistics, computed from definitions and formulas the library does not use."""

import math
import statistics
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from tests.support.campaigns import Scores


def six(value: float | None) -> float | None:
    return None if value is None else round(value, 6)


def under(p: float | None, alpha: float = 0.05) -> bool:
    return p is not None and p < alpha


def midranks(values: Sequence[float]) -> list[float]:
    positions = {}
    for position, value in enumerate(sorted(values), start=1):
        positions.setdefault(value, []).append(position)
    return [(positions[value][0] + positions[value][-1]) / 2 for value in values]


def normal_sf(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """Compute the regularised incomplete beta function from its hypergeometric series."""
    total, term, n = 0.0, 1.0, 0
    while term > 1e-17 * total:
        total += term
        term *= (a + b + n) / (a + 1 + n) * x
        n += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a


def student_t_two_sided_p(t: float, dof: int) -> float:
    if t == 0 or math.isinf(t):
        return float(t == 0)
    if t * t < min(dof, 50):
        return 1 - _incomplete_beta(0.5, dof / 2, t * t / (dof + t * t))
    return _incomplete_beta(dof / 2, 0.5, dof / (dof + t * t))


@dataclass
class PairTests:
    """Paired t-test and Wilcoxon signed-rank test results for a list of differences."""

    differences: list[float]
    t_stat: float | None = None
    t_p: float | None = None
    w_plus: float | None = None
    w_stat: float | None = None
    w_p: float | None = None
    w_p_greater: float | None = None

    def __post_init__(self) -> None:
        self.nonzero = [d for d in self.differences if d]
        if self.nonzero:
            self._signed_rank_test()
            if len(self.differences) > 1:
                self._t_test()

    def _t_test(self) -> None:
        n = len(self.differences)
        mean = statistics.fmean(self.differences)
        std_error = statistics.stdev(self.differences) / math.sqrt(n)
        self.t_stat = mean / std_error if std_error else math.copysign(math.inf, mean)
        self.t_p = student_t_two_sided_p(self.t_stat, n - 1)

    def _signed_rank_test(self) -> None:
        n = len(self.differences)
        ranks = midranks([abs(d) for d in self.nonzero])
        self.w_plus = float(
            sum(r for r, d in zip(ranks, self.nonzero, strict=True) if d > 0)
        )
        self.w_stat = min(self.w_plus, sum(ranks) - self.w_plus)
        if n <= 13 or (n <= 50 and len(set(ranks)) == n):
            null_dist = Counter({0.0: 1})
            for rank in ranks:
                null_dist += Counter(
                    {total + rank: count for total, count in null_dist.items()}
                )
            lower = sum(
                count for total, count in null_dist.items() if total <= self.w_stat
            )
            upper = sum(
                count for total, count in null_dist.items() if total >= self.w_plus
            )
            self.w_p, self.w_p_greater = (
                min(1.0, 2 * lower / null_dist.total()),
                upper / null_dist.total(),
            )
        else:
            z = (self.w_plus - sum(ranks) / 2) / math.sqrt(
                sum(r * r for r in ranks) / 4
            )
            self.w_p, self.w_p_greater = 2 * normal_sf(abs(z)), normal_sf(z)

    @property
    def verdicts(self) -> tuple:
        t_result = six(self.t_stat), six(self.t_p), under(self.t_p)
        return *t_result, self.w_stat, six(self.w_p), under(self.w_p)


def differences(scores: Scores, run_a: str, run_b: str) -> list[float]:
    return [
        round(scores[run_a][t] - scores[run_b][t], 12)
        for t in scores[run_a].keys() & scores[run_b].keys()
    ]


def pair_tests(scores: Scores) -> dict[tuple[str, str], PairTests]:
    return {
        pair: PairTests(differences(scores, *pair))
        for pair in combinations(sorted(scores), 2)
    }


def significant_wins(scores: Scores) -> set[tuple[str, str]]:
    tests = pair_tests(scores).items()
    return {
        pair if test.t_stat > 0 else pair[::-1]
        for pair, test in tests
        if under(test.t_p)
    }


def compute_tiers(scores: Scores) -> list[tuple]:
    wins, remaining, rows, tier = significant_wins(scores), set(scores), [], 0
    while remaining:
        tier += 1
        non_dominated = remaining - {
            loser for winner, loser in wins if winner in remaining
        }
        for run in non_dominated or remaining:
            rows.append(
                (run, tier, *(sum(win[side] == run for win in wins) for side in (0, 1)))
            )
        remaining = remaining - non_dominated if non_dominated else set()
    return rows


def means(scores: Scores) -> dict[str, float]:
    return {run: statistics.fmean(scores[run].values()) for run in sorted(scores)}


@dataclass
class RankCorrelation:
    """Spearman and Kendall rank correlations between two lists of values."""

    x: Sequence[float]
    y: Sequence[float]
    spearman: float | None = None
    spearman_p: float | None = None
    kendall_tau: float | None = None
    kendall_p: float | None = None

    def __post_init__(self) -> None:
        self.x, self.y = (
            midranks([round(v, 12) for v in values]) for values in (self.x, self.y)
        )
        points = list(zip(self.x, self.y, strict=True))
        products = [(p[0] - q[0]) * (p[1] - q[1]) for p, q in combinations(points, 2)]
        self.concordant = sum(product > 0 for product in products)
        self.discordant = sum(product < 0 for product in products)
        if len(set(self.x)) > 1 and len(set(self.y)) > 1:
            self._spearman()
            self._kendall()

    def _spearman(self) -> None:
        r = statistics.correlation(self.x, self.y)
        dof = len(self.x) - 2
        self.spearman = r
        if dof:
            t = math.inf if abs(r) >= 1 else r * math.sqrt(dof / (1 - r * r))
            self.spearman_p = student_t_two_sided_p(t, dof)

    def _kendall(self) -> None:
        n = len(self.x)
        s_stat = self.concordant - self.discordant
        max_inversions = min(self.concordant, self.discordant)
        untied_pairs = [
            sum(a != b for a, b in combinations(ranks, 2)) for ranks in (self.x, self.y)
        ]
        self.kendall_tau = s_stat / math.sqrt(math.prod(untied_pairs))
        if min(untied_pairs) == math.comb(n, 2) and (n <= 33 or max_inversions <= 1):
            null_dist = [1] + [0] * max_inversions
            for size in range(2, n + 1):
                null_dist = [
                    sum(null_dist[max(0, i - size + 1) : i + 1])
                    for i in range(max_inversions + 1)
                ]
            self.kendall_p = min(1.0, 2 * sum(null_dist) / math.factorial(n))
        else:
            # Use the permutation variance of Daniels (1944), which needs no separate tie correction.
            triples = [
                sum((2 * rank - n - 1) ** 2 for rank in ranks) - 2 * pair_count
                for ranks, pair_count in zip(
                    (self.x, self.y), untied_pairs, strict=True
                )
            ]
            variance = (math.prod(triples) / (n - 2) + 2 * math.prod(untied_pairs)) / (
                n * (n - 1)
            )
            self.kendall_p = 2 * normal_sf(abs(s_stat) / math.sqrt(variance))

    @property
    def shown(self) -> tuple:
        return tuple(
            map(six, (self.spearman, self.spearman_p, self.kendall_tau, self.kendall_p))
        )


def compute_rank_correlation(
    scores: dict[str, Scores], metric_a: str, metric_b: str
) -> RankCorrelation:
    return RankCorrelation(
        list(means(scores[metric_a]).values()), list(means(scores[metric_b]).values())
    )
