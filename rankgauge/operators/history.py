"""Rebuild point-in-time daily leaderboards from the history of judgments and revisions.

The runs are ranked once. Each document's history is reduced to the date ranges in which it was
relevant, and a ranking is rescored only on days when its topic changed. Daily means are then
computed from cumulative sums of those deltas.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.functions.rounding import divide_or_zero
from rankgauge.metric import MAIN_METRIC
from rankgauge.operators.rankings import get_top_results
from rankgauge.operators.summaries import with_system_rank
from rankgauge.operators.systems import cross_join_systems
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY
from rankgauge.workspace import materialize, tidy

# Sentinel epoch day for judgments without a timestamp. Sorts before all real dates.
_MIN_EPOCH_DAY = -(2**31)
# Sum deltas as decimals so that a reverted score cancels out without floating-point error.
_EXACT_DECIMAL_TYPE = "decimal(24, 18)"


@tidy
def daily_standings(
    runs: DataFrame,
    qrels: DataFrame,
    revisions: DataFrame,
    depth: int = MAIN_METRIC.depth,
) -> DataFrame:
    """Return each run's ``scored_topics``, ``mean_ap`` and ``place`` for every ``as_of_date``.

    Covers the dates on which a document was judged (``judged_at``) or revised (``revised_at``).
    """
    events = materialize(_aggregate_daily_events(qrels, revisions))
    relevance_changes = materialize(_find_relevance_changes(events))
    rankings = materialize(
        _collect_candidate_hits(get_top_results(runs, depth), relevance_changes)
    )
    systems = rankings.groupBy("run_id").agg(F.count("*").alias("n_topics"))
    run_window = Window.partitionBy("run_id").orderBy("day")
    running_totals = {name: F.sum(name).over(run_window) for name in ("scored", "ap")}
    standings = (
        cross_join_systems(events.select("day").distinct(), systems)
        .join(
            _compute_daily_deltas(rankings, relevance_changes),
            ["run_id", "day"],
            "left",
        )
        .withColumns(
            {
                name: F.coalesce(total, F.lit(0))
                for name, total in running_totals.items()
            }
        )
        .where(F.col("day") > _MIN_EPOCH_DAY)
        .select(
            F.date_from_unix_date("day").alias("as_of_date"),
            "run_id",
            F.col("scored").alias("scored_topics"),
            (F.col("ap").cast("double") / F.col("n_topics")).alias("mean_ap"),
        )
    )
    return with_system_rank(standings, "mean_ap", within=["as_of_date"])


def _to_epoch_day(timestamp_col: str) -> Column:
    return F.coalesce(
        F.unix_date(F.to_date(timestamp_col)), F.lit(_MIN_EPOCH_DAY).cast("int")
    ).alias("day")


def _aggregate_daily_events(qrels: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the ``judged_relevant`` flag and latest ``revision`` per topic, document and day."""
    is_relevant = F.coalesce("relevance", F.lit(0)) > 0
    outcome = (is_relevant & ~F.col("withdrawn")).alias("is_relevant")
    revision = F.struct("revised_at", "revision_id", outcome).alias("revision")
    return (
        qrels.select(
            *JUDGMENT_KEY,
            _to_epoch_day("judged_at"),
            is_relevant.alias("judged_relevant")
        )
        .unionByName(
            revisions.select(*JUDGMENT_KEY, _to_epoch_day("revised_at"), revision), True
        )
        .dropna(subset=JUDGMENT_KEY)
        .groupBy(*JUDGMENT_KEY, "day")
        .agg(*[F.max(name).alias(name) for name in ("judged_relevant", "revision")])
    )


def _find_relevance_changes(events: DataFrame) -> DataFrame:
    """Return the days on which a document became relevant (``step`` 1) or non-relevant (-1)."""
    document_window = Window.partitionBy(JUDGMENT_KEY).orderBy("day")
    latest_revision, judged_relevant = (
        F.max(name).over(document_window) for name in ("revision", "judged_relevant")
    )
    return (
        events.withColumn(
            "state",
            F.coalesce(latest_revision["is_relevant"], judged_relevant).cast("int"),
        )
        .withColumn(
            "step", F.col("state") - F.lag("state", default=0).over(document_window)
        )
        .where(F.col("step") != 0)
        .select(*JUDGMENT_KEY, "day", "step")
    )


def _collect_candidate_hits(
    ranked: DataFrame, relevance_changes: DataFrame
) -> DataFrame:
    """Collect each ranking's ``hits``: the sorted positions of documents that were ever relevant."""
    change_days = relevance_changes.groupBy(JUDGMENT_KEY).agg(
        F.collect_list("day").alias("days")
    )
    hit = F.when(F.isnotnull("days"), F.struct("pos", "days"))
    return (
        ranked.join(change_days, JUDGMENT_KEY, "left")
        .where(F.isnotnull("days") | (F.col("pos") == 1))
        .groupBy(RANKING_KEY)
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
    )


def _compute_daily_deltas(
    rankings: DataFrame, relevance_changes: DataFrame
) -> DataFrame:
    """Compute the daily change in each run's total ``ap`` and ``scored`` topic count."""
    n_relevant = F.sum(F.sum("step")).over(
        Window.partitionBy("topic_id").orderBy("day")
    )
    changed_topics = relevance_changes.groupBy("topic_id", "day").agg(
        n_relevant.alias("n_relevant")
    )

    def is_relevant(hit: Column) -> Column:
        return F.size(F.filter(hit["days"], lambda day: day <= F.col("day"))) % 2 == 1

    precisions = F.transform(
        F.filter("hits", is_relevant), lambda hit, i: (i + 1) / hit["pos"]
    )
    precision_sum = F.aggregate(precisions, F.lit(0.0), lambda acc, x: acc + x)
    score_exprs = {
        "ap": divide_or_zero(precision_sum, "n_relevant").cast(_EXACT_DECIMAL_TYPE),
        "scored": (F.col("n_relevant") > 0).cast("int"),
    }
    ranking_window = Window.partitionBy(RANKING_KEY).orderBy("day")
    return (
        rankings.join(changed_topics, "topic_id")
        .withColumns(score_exprs)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, default=0).over(ranking_window)
                for name in score_exprs
            }
        )
        .groupBy("run_id", "day")
        .agg(*[F.sum(name).alias(name) for name in score_exprs])
    )
