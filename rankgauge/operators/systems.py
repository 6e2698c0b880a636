"""Join systems with each other and with topics.

The system-by-system and system-by-topic Cartesian products here are intentional. Inputs are first
reduced to one row per system, or per system and topic, so the cost scales with the number of
systems rather than the number of result rows in a topic or run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.rounding import round_float_noise
from rankgauge.operators.rankings import filter_valid_results
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.schema import RANKING_KEY
from rankgauge.workspace import materialize

PAIR_KEY = ["run_a", "run_b"]
METRIC_PAIR_KEY = ["metric", *PAIR_KEY]


def number_systems(systems: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``system_no`` ordered by ``run_id``. Expects one row per system."""
    window = Window.partitionBy(*within).orderBy("run_id")
    return systems.withColumn("system_no", F.row_number().over(window))


def cross_join_systems(df: DataFrame, systems: DataFrame) -> DataFrame:
    """Cross join a DataFrame with a table that has one row per system.

    Rows are exploded within their partitions and then joined on the system number, so neither side
    has to fit on a single executor.
    """
    numbered = materialize(number_systems(systems))
    system_numbers = F.explode(F.sequence(F.lit(1), F.lit(numbered.count())))
    exploded = df.withColumn("system_no", system_numbers)
    return exploded.join(broadcast_if_small(numbered), "system_no").drop("system_no")


def _suffix_columns(df: DataFrame, suffix: str, join_keys: Sequence[str]) -> DataFrame:
    """Suffix every column except the join keys for one side of a self-join."""
    renames = {name: f"{name}_{suffix}" for name in df.columns if name not in join_keys}
    return df.withColumnsRenamed({**renames, "run_id": f"run_{suffix}"})


def build_system_pairs(systems: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build all system pairs with ``run_a < run_b``; other columns end in ``_a`` and ``_b``.

    This produces S(S - 1) / 2 rows for S systems.
    """
    join_keys = [*within, "system_no"]
    numbered = number_systems(systems, within)
    preceding_numbers = F.explode(F.sequence(F.lit(1), F.col("system_no") - 1))
    exploded = numbered.where(F.col("system_no") > 1).withColumn(
        "system_no", preceding_numbers
    )
    paired = _suffix_columns(numbered, "a", join_keys).join(
        _suffix_columns(exploded, "b", join_keys), join_keys
    )
    return paired.drop("system_no")


def get_scored_pairs(scores: DataFrame) -> DataFrame:
    """Return all pairs of scored systems per metric, whether or not they share a topic."""
    return build_system_pairs(
        scores.select("metric", "run_id").distinct(), within=["metric"]
    )


def join_on_common_topics(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Self-join on topic to pair up systems. Expects one row per ranking."""
    join_keys = [*within, "topic_id"]
    joined = _suffix_columns(df, "a", join_keys).join(
        _suffix_columns(df, "b", join_keys), join_keys
    )
    return joined.where(F.col("run_a") < F.col("run_b"))


def get_paired_scores(scores: DataFrame) -> DataFrame:
    """Return the scores of each pair of systems on their common topics.

    ``difference`` is ``value_a - value_b``, rounded so floating-point error does not break ties.
    """
    paired = join_on_common_topics(scores, within=["metric"])
    return paired.withColumn(
        "difference", round_float_noise(F.col("value_a") - F.col("value_b"))
    )


def compute_topic_overlap(runs: DataFrame) -> DataFrame:
    """For each pair of systems, count their common topics and the topics unique to each.

    Paired tests use only the ``n_common`` topics, so this shows how much each comparison excludes.
    """
    run_topics = materialize(filter_valid_results(runs).select(*RANKING_KEY).distinct())
    common_counts = (
        join_on_common_topics(run_topics)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_common"))
    )
    return (
        build_system_pairs(run_topics.groupBy("run_id").agg(F.count("*").alias("n")))
        .join(common_counts, PAIR_KEY, "left")
        .fillna(0)
        .selectExpr(
            *PAIR_KEY,
            "n_common",
            "n_a - n_common AS only_a",
            "n_b - n_common AS only_b",
        )
    )


def compare_to_baseline(scores: DataFrame, baseline_run_id: str) -> DataFrame:
    """Return each other system's wins, ties, losses and worst regression against a baseline run."""
    is_baseline = F.col("run_id") == baseline_run_id
    baseline_scores = scores.where(is_baseline).selectExpr(
        "metric", "topic_id", "value AS to_beat"
    )
    difference = F.col("difference")
    return (
        scores.where(~is_baseline)
        .join(baseline_scores, ["metric", "topic_id"])
        .withColumn("difference", round_float_noise(F.col("value") - F.col("to_beat")))
        .groupBy("metric", "run_id")
        .agg(
            F.count_if(difference > 0).alias("wins"),
            F.count_if(difference == 0).alias("ties"),
            F.count_if(difference < 0).alias("losses"),
            F.avg(difference).alias("mean_difference"),
            F.min(F.struct(difference, "topic_id"))["topic_id"].alias("worst_topic"),
            F.min(difference).alias("worst_difference"),
        )
    )
