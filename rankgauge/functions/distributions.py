"""Tail probabilities for converting aggregated test statistics to p-values.

These are evaluated once per test, never per result row. String arguments are column names or SQL
expressions, and nulls propagate. Formula numbers refer to Abramowitz and Stegun's handbook.
"""

import math
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

_NORMAL_TERMS = 80
_STUDENT_SERIES_LIMIT = 500


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _normal_two_sided_sql(z: str) -> str:
    terms = f"sequence({_NORMAL_TERMS}, 1)"
    twice_density = "sqrt(2 / pi()) * exp(-x * x / 2)"
    series = f"aggregate({terms}, 1d, (rest, j) -> 1 + rest * x * x / (2 * j + 1))"
    fraction = f"aggregate({terms}, x, (rest, j) -> x + j / rest)"
    tail = (
        f"if(x < 3, 1 - {twice_density} * x * {series}, {twice_density} / {fraction})"
    )
    return _let("x", f"abs({z})", tail)


def normal_two_sided(z: str) -> Column:
    """Return P(|Z| >= |z|) by series 26.2.11 near 0 and continued fraction 26.2.14 in the tails."""
    return F.expr(_normal_two_sided_sql(z))


def student_two_sided(t: str, dof: str) -> Column:
    """Return P(|T| >= |t|) for integer degrees of freedom ``dof``, or null if ``dof`` < 1."""
    return F.expr(f"""
        CASE WHEN {t} IS NULL OR {dof} < 1 THEN NULL
            WHEN abs({t}) = double('inf') THEN 0d
            WHEN {dof} <= {_STUDENT_SERIES_LIMIT} THEN {_student_series_sql(t, dof)}
            ELSE {_normal_two_sided_sql(_student_to_normal_sql(t, dof))} END""")


def _student_series_sql(t: str, dof: str) -> str:
    """Build SQL for the finite sums 26.7.3 and 26.7.4, with one term per two degrees of freedom."""
    parity = f"{dof} % 2"
    series = f"""aggregate(sequence({dof} div 2, 1), 0d, (rest, j) ->
        1 + rest * {dof} / ({dof} + {t} * {t}) * (2 * j - 1 + {parity}) / (2 * j + {parity}))"""
    central_prob = f"""
        CASE WHEN {dof} = 1 THEN angle * 2 / pi()
            WHEN {parity} = 1 THEN (angle + {series} * sin(angle) * cos(angle)) * 2 / pi()
            ELSE {series} * sin(angle) END"""
    return _let(
        "angle", f"atan(abs({t}) / sqrt({dof}))", f"greatest(1 - {central_prob}, 0d)"
    )


def _student_to_normal_sql(t: str, dof: str) -> str:
    """Build SQL for the z-score with the same tail probability (Hill 1970, Algorithm 395).

    The cost is independent of the topic count, and it is accurate to 12 decimals in the range used.
    """
    a = f"({dof} - 0.5d)"
    b = f"(48 * {a} * {a})"
    correction = (
        f"(((-0.4d * y - 3.3d) * y - 24) * y - 85.5d) / (0.8d * y * y + 100 + {b})"
    )
    z_score = f"(({correction} + y + 3) / {b} + 1) * sqrt(y)"
    return _let("y", f"{a} * log1p({t} * {t} / {dof})", z_score)


def f_upper_tail(f: float, numerator_dof: int, denominator_dof: int) -> float:
    """Return P(F >= f) by 26.6.2 as a Python float, since there is only one F-test per metric."""
    scaled_f = numerator_dof * f
    x, complement = (
        part / (denominator_dof + scaled_f) for part in (denominator_dof, scaled_f)
    )
    a, b = denominator_dof / 2, numerator_dof / 2
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(x, a, b)
    return 1 - _incomplete_beta(complement, b, a)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function (26.5.8) using Lentz's method."""
    if x == 0:
        return 0.0
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    fraction, c, d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = x * numerator / (a + step - 1) / (a + step)
        c, d = 1 + term / c, 1 / (1 + term * d)
        fraction *= c * d
        if step % 2 and abs(c * d - 1) < 1e-14:
            return (
                math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a / fraction
            )


def upper_tail(statistic: Column, two_sided_p: Column) -> Column:
    """Convert a two-sided p-value to P(X >= statistic) for a distribution symmetric about 0."""
    return F.when(statistic > 0, two_sided_p / 2).otherwise(1 - two_sided_p / 2)


def subset_sum_pmf(weights: str) -> Column:
    """Return an array whose entry s is the fraction of subsets of integer ``weights`` summing to s.

    When the weights are ranks, this is the null distribution of the signed-rank statistic.
    """
    return F.expr(f"""
        aggregate({weights}, array(1d), (shares, weight) -> zip_with(
            concat(shares, array_repeat(0d, weight)),
            concat(array_repeat(0d, weight), shares),
            (left_out, taken) -> (left_out + taken) / 2))""")


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0d, (total, share) -> total + share)"


def cdf_from_pmf(pmf: str, bound: str) -> Column:
    """Return P(X <= bound) from a PMF array over the values 0, 1, 2 and so on."""
    return F.expr(_array_sum_sql(f"slice({pmf}, 1, int({bound}) + 1)"))


def inversion_count_cdf(n_items: str, bound: str) -> Column:
    """Return the fraction of permutations of ``n_items`` with at most ``bound`` inversions.

    Inserting the j-th item adds 0 to j - 1 inversions with uniform probability.
    """
    pmf_window = "slice(shares, greatest(i + 2 - j, 1), least(j, i + 1))"
    return F.expr(
        _array_sum_sql(
            f"""aggregate(
            sequence(1, int({n_items})),
            concat(array(1d), array_repeat(0d, int({bound}))),
            (shares, j) -> transform(shares, (unused, i) -> {_array_sum_sql(pmf_window)} / j))"""
        )
    )
