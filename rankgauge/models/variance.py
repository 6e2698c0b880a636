"""Decompose score variance into topic, system and residual components with a two-way ANOVA.

The F-test checks whether the systems differ at all, which is useful before pairwise comparisons.
Missing topics are not imputed, so only variance unexplained by topics is attributed to runs.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rankgauge.functions.distributions import f_upper_tail
from rankgauge.models.effects import fit_effects
from rankgauge.operators.components import connected_components
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.operators.systems import PAIR_KEY
from rankgauge.workspace import create_dataframe, tidy

_ANOVA_SCHEMA = (
    "metric string, n_scores bigint, topic_share double, run_share double, residual_share double, "
    "df_runs bigint, df_residual bigint, f_stat double, p_value double"
)


@tidy
def analyse_variance(scores: DataFrame) -> DataFrame:
    """Return one ANOVA row per metric from materialized scores. Division by zero yields null."""
    effects = fit_effects(scores, penalty=0.0)
    # Each connected component of runs has one effect that is confounded with its topic effects.
    endpoints = [
        F.struct("metric", F.col(run_col).alias("run_id")).alias(run_col)
        for run_col in PAIR_KEY
    ]
    non_root_runs = connected_components(effects.linked_runs.select(endpoints))
    run_dof = non_root_runs.groupBy("node.metric").count()

    topic_window = Window.partitionBy("metric", "topic_id")
    value = F.col("value")
    adjusted = F.col("value") - F.col("run_effect")
    deviations = {
        "within": value - F.avg(value).over(topic_window),
        "residual": adjusted - F.avg(adjusted).over(topic_window),
        "is_first": F.col("run_id") == F.min("run_id").over(topic_window),
    }
    sums = (
        scores.join(broadcast_if_small(effects.of_runs), ["metric", "run_id"])
        .withColumns(deviations)
        .groupBy("metric")
        .agg(
            F.count("*").alias("n_scores"),
            F.count_if("is_first").alias("n_topics"),
            (F.var_pop(value) * F.count("*")).alias("total"),
            *[F.sum(F.col(name) ** 2).alias(name) for name in ("within", "residual")],
        )
        .join(run_dof.toDF("metric", "df_runs"), "metric", "left")
        .fillna(0)
    )
    return create_dataframe(
        scores.sparkSession, map(_build_anova_row, sums.collect()), _ANOVA_SCHEMA
    )


def _divide_or_none(numerator: float | None, denominator: float | None) -> float | None:
    return (
        numerator / denominator
        if numerator is not None and round(denominator or 0, 9)
        else None
    )


def _build_anova_row(sums: Row) -> tuple:
    ss_topics = max(sums.total - sums.within, 0.0)
    ss_runs = max(sums.within - sums.residual, 0.0)
    shares = [
        _divide_or_none(ss, sums.total) for ss in (ss_topics, ss_runs, sums.residual)
    ]
    dof = sums.df_runs, sums.n_scores - sums.n_topics - sums.df_runs
    f_stat = _divide_or_none(
        _divide_or_none(ss_runs, dof[0]), _divide_or_none(sums.residual, dof[1])
    )
    p_value = None if f_stat is None else f_upper_tail(f_stat, *dof)
    return sums.metric, sums.n_scores, *shares, *dof, f_stat, p_value
