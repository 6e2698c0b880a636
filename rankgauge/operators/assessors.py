"""Measure inter-assessor agreement and how the choice of assessor affects the leaderboard.

The number of assessors, like the number of systems, is small. For each document, only the
assessors who graded it are paired.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_float_noise, divide_or_zero
from rankgauge.metric import MAIN_METRIC
from rankgauge.operators.rankings import get_top_results
from rankgauge.operators.systems import build_system_pairs
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY
from rankgauge.workspace import materialize, tidy

ASSESSOR_PAIR_COLUMNS = ["assessor_a", "assessor_b"]

_SIDES = ["first", "second"]


def get_latest_grades(assessments: DataFrame) -> DataFrame:
    """Return the latest ``grade`` per assessor, topic and document. Null grades count as 0."""
    key = ["assessor_id", *JUDGMENT_KEY]
    grade = F.max_by(F.coalesce("relevance", F.lit(0)), "assessment_id").alias("grade")
    return assessments.dropna(subset=key).groupBy(key).agg(grade)


@tidy
def compare_assessors(
    assessments: DataFrame, runs: DataFrame, depth: int = MAIN_METRIC.depth
) -> DataFrame:
    """Return one row per assessor pair with graded documents in common, counted in ``n_shared``.

    ``same_grade`` and ``same_relevance`` are agreement rates, and ``kappa`` is Cohen's kappa for
    the latter. Each assessor's grades on the shared documents produce a leaderboard of ``n_runs``
    systems; ``max_map_shift`` and ``kendall_tau`` (tau-b) compare the two leaderboards.
    """
    grades = get_latest_grades(assessments)
    sides = [
        grades.toDF(id_col, *JUDGMENT_KEY, side)
        for id_col, side in zip(ASSESSOR_PAIR_COLUMNS, _SIDES, strict=True)
    ]
    paired_grades = materialize(
        sides[0].join(sides[1], JUDGMENT_KEY).where("assessor_a < assessor_b")
    )
    leaderboard_stats = _compare_leaderboards(
        materialize(
            _compute_map_by_assessor(paired_grades, get_top_results(runs, depth))
        )
    )
    return (
        _agreement(paired_grades)
        .join(leaderboard_stats, ASSESSOR_PAIR_COLUMNS, "left")
        .fillna(0, ["n_runs"])
    )


def _agreement(paired_grades: DataFrame) -> DataFrame:
    grade_a, grade_b = (F.col(side) for side in _SIDES)
    n = F.count("*")
    n_agreed = F.count_if((grade_a > 0) == (grade_b > 0))
    n_relevant_a, n_relevant_b = (
        F.count_if(grade > 0).cast("double") for grade in (grade_a, grade_b)
    )
    expected_disagreements = (
        n_relevant_a * (n - n_relevant_b) + n_relevant_b * (n - n_relevant_a)
    ) / n
    return paired_grades.groupBy(ASSESSOR_PAIR_COLUMNS).agg(
        n.alias("n_shared"),
        (F.count_if(grade_a == grade_b) / n).alias("same_grade"),
        (n_agreed / n).alias("same_relevance"),
        round_float_noise(1 - F.try_divide(n - n_agreed, expected_disagreements)).alias(
            "kappa"
        ),
    )


def _compute_map_by_assessor(paired_grades: DataFrame, ranked: DataFrame) -> DataFrame:
    """Compute each run's MAP on each pair's topics using the ``first`` and ``second`` grades."""
    ranked = materialize(ranked.drop("score"))
    relevant_counts = paired_grades.groupBy(*ASSESSOR_PAIR_COLUMNS, "topic_id").agg(
        *[F.count_if(F.col(side) > 0).alias(f"n_{side}") for side in _SIDES]
    )
    ranking_window = Window.partitionBy(*ASSESSOR_PAIR_COLUMNS, *RANKING_KEY).orderBy(
        "pos"
    )

    def precision_at_hit(side: str) -> Column:
        is_relevant = F.col(side) > 0
        return F.when(
            is_relevant, F.count_if(is_relevant).over(ranking_window) / F.col("pos")
        )

    precision_sums = (
        ranked.join(paired_grades.where(F.greatest(*_SIDES) > 0), JUDGMENT_KEY)
        .withColumns({side: precision_at_hit(side) for side in _SIDES})
        .groupBy(*ASSESSOR_PAIR_COLUMNS, *RANKING_KEY)
        .agg(*[F.sum(side).alias(side) for side in _SIDES])
    )
    return (
        relevant_counts.join(
            ranked.where(F.col("pos") == 1).select(RANKING_KEY), "topic_id"
        )
        .join(precision_sums, [*ASSESSOR_PAIR_COLUMNS, *RANKING_KEY], "left")
        .groupBy(*ASSESSOR_PAIR_COLUMNS, "run_id")
        .agg(
            *[
                round_float_noise(F.avg(divide_or_zero(side, f"n_{side}"))).alias(side)
                for side in _SIDES
            ]
        )
    )


def _compare_leaderboards(map_scores: DataFrame) -> DataFrame:
    x, y = (F.signum(F.col(f"{side}_a") - F.col(f"{side}_b")) for side in _SIDES)
    tau = F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x) * F.sum(y * y)))
    correlations = (
        build_system_pairs(map_scores, ASSESSOR_PAIR_COLUMNS)
        .groupBy(ASSESSOR_PAIR_COLUMNS)
        .agg(tau.alias("kendall_tau"))
    )
    map_shift = F.abs(F.col("first") - F.col("second"))
    return (
        map_scores.groupBy(ASSESSOR_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_runs"), F.max(map_shift).alias("max_map_shift"))
        .join(correlations, ASSESSOR_PAIR_COLUMNS, "left")
    )
