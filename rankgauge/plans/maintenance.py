"""Incrementally apply corrections to a campaign's stored runs, judgments and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge import schema
from rankgauge.metric import MAIN_METRIC, Metric
from rankgauge.operators.changes import (
    multiset_union,
    get_latest_revisions,
    get_latest_rankings,
    get_latest_submission_ids,
    get_revised_topics,
    get_unattributed_resubmissions,
)
from rankgauge.operators.colocation import (
    detect_campaign_hot_keys,
    materialize_by_topic,
)
from rankgauge.operators.judgments import get_document_grades
from rankgauge.operators.rankings import replace_nan_with_null
from rankgauge.operators.scoring import score_topics
from rankgauge.operators.skew import filter_by_keys
from rankgauge.operators.summaries import filter_by_metric
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY, RESULT_COLUMNS
from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.sources.score_sums import ScoreSums
from rankgauge.tuning import in_small_tasks, limit_task_size
from rankgauge.workspace import materialize, tidy

_DELIVERY_SCHEMA = f"{schema.RESUBMISSIONS_SCHEMA}, delivery string"
_MEANS_SCHEMA = "metric string, run_id string, n_topics bigint, mean_value double"


class CampaignStore:
    """Manage one campaign's tables under a single directory.

    Every step is atomic and idempotent, so an interrupted job can be completed by rerunning it
    with the same input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def build_table(
            name: str, ddl: str, key: list[str], bucket_by: str | None
        ) -> KeyedTable:
            path = f"{folder}/{name}"
            has_large_keys = ddl == _DELIVERY_SCHEMA
            return KeyedTable(
                spark, path, ddl, key, bucket_by, has_large_keys=has_large_keys
            )

        self.runs = build_table("runs", _DELIVERY_SCHEMA, RANKING_KEY, "topic_id")
        self.set_aside = build_table(
            "set_aside", _DELIVERY_SCHEMA, ["submission_id"], "submission_id"
        )
        self.judgments = build_table(
            "judgments", schema.REVISIONS_SCHEMA, JUDGMENT_KEY, "topic_id"
        )
        self.scores = build_table(
            "topic_scores", schema.TOPIC_SCORES_SCHEMA, RANKING_KEY, "topic_id"
        )
        self.sums = ScoreSums(self.scores, f"{folder}/score_sums")
        self.means = build_table(
            "system_means", _MEANS_SCHEMA, ["metric", "run_id"], None
        )

    def load_runs(self, runs: DataFrame) -> None:
        """Write the initial runs if the table does not exist."""
        if not self.runs.exists():
            null_columns = dict.fromkeys(
                ["submission_id", "logged_at", "delivery"], F.lit(None)
            )
            self.runs.replace(replace_nan_with_null(runs).withColumns(null_columns))

    def load_qrels(self, qrels: DataFrame) -> None:
        """Write the initial judgments, one per topic and document, if the table does not exist."""
        if not self.judgments.exists():
            revision_defaults = {
                "withdrawn": False,
                "revised_at": None,
                "revision_id": None,
            }
            self.judgments.replace(
                get_document_grades(qrels)
                .withColumnRenamed("grade", "relevance")
                .withColumns(
                    {name: F.lit(value) for name, value in revision_defaults.items()}
                )
            )

    @tidy
    @in_small_tasks
    def load(self, runs: DataFrame, qrels: DataFrame) -> None:
        """Write the initial runs, judgments, scores and means, skipping existing tables."""
        self.load_runs(runs)
        self.load_qrels(qrels)
        if not self.scores.exists():
            self.scores.replace(_score_all(self.runs.read(), self.qrels()))
        if not self.means.exists():
            self._refresh_means()

    def results(self) -> DataFrame:
        """Return the current results with their source ``submission_id``, if any."""
        return self.runs.read().select(*RESULT_COLUMNS, "submission_id")

    def qrels(self, topics: DataFrame | None = None) -> DataFrame:
        """Return the active judgments with their latest ``revision_id``."""
        stored_df = (
            self.judgments.read()
            if topics is None
            else self.judgments.read_matching(topics)
        )
        return stored_df.where(~F.col("withdrawn")).select(
            *JUDGMENT_KEY, "relevance", "revision_id"
        )

    @tidy
    def merge_resubmissions(
        self, resubmissions: DataFrame, delivery: str | None = None
    ) -> None:
        """Upsert whole rankings and quarantine rows that cannot be attributed to a ranking.

        A submission may span several calls. A row that matches a stored row on every column,
        including ``logged_at``, is deduplicated as a redelivery. If legitimate duplicates can
        arrive in different calls, give each batch a unique ``delivery`` ID and reuse it on replay.
        """
        logged_at = (
            F.col("logged_at") if "logged_at" in resubmissions.columns else F.lit(None)
        )
        metadata_columns = {"logged_at": logged_at, "delivery": F.lit(delivery)}
        incoming_df = replace_nan_with_null(resubmissions).withColumns(metadata_columns)
        unattributed_df = get_unattributed_resubmissions(incoming_df)
        quarantined_df = self.set_aside.read_matching(
            unattributed_df.select("submission_id").distinct()
        )
        self.set_aside.upsert(multiset_union(quarantined_df, unattributed_df))
        topics = materialize(incoming_df.select("topic_id").distinct())
        self.runs.upsert(
            get_latest_rankings(incoming_df, self.runs.read_matching(topics))
        )

    @tidy
    def apply_revisions(self, revisions: DataFrame) -> None:
        """Insert, update and soft-delete judgments.

        Withdrawals are kept as tombstones so that a late-arriving older revision cannot
        restore the judgment.
        """
        stored_df = self.judgments.read_matching(
            materialize(get_revised_topics(revisions))
        )
        self.judgments.upsert(get_latest_revisions(revisions, stored_df))

    @tidy
    def update(
        self,
        resubmissions: DataFrame,
        revisions: DataFrame,
        metric: Metric = MAIN_METRIC,
        delivery: str | None = None,
    ) -> DataFrame:
        """Apply resubmissions and revisions, then rescore only the affected rankings.

        Returns every ranking's ``before`` and ``after`` score for ``metric``, with a ``touched``
        flag marking the affected rankings.
        """
        before_df = self.scores.read()
        with limit_task_size(self.runs.snapshots(), resubmissions, revisions):
            self.merge_resubmissions(resubmissions, delivery)
            self.apply_revisions(revisions)

            stale_scores = self.scores.read_matching(
                materialize(get_revised_topics(revisions))
            )
            resubmitted_keys = get_latest_submission_ids(resubmissions).select(
                RANKING_KEY
            )
            affected_keys = materialize(
                stale_scores.select(RANKING_KEY).union(resubmitted_keys).distinct()
            )
            topics = materialize(affected_keys.select("topic_id").distinct())
            results = filter_by_keys(
                self.runs.read_matching(topics), affected_keys, "left_semi"
            )
            self.scores.upsert(
                score_topics(results, self.qrels(topics)), clear=affected_keys
            )
            self._refresh_means(topics)
        after_df = self.scores.read()
        return _compare_scores(
            filter_by_metric(before_df, metric),
            filter_by_metric(after_df, metric),
            affected_keys,
        )

    def _refresh_means(self, topics: DataFrame | None = None) -> None:
        self.sums.refresh(topics)
        self.means.replace(self.sums.means())


def _score_all(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    hot_keys = detect_campaign_hot_keys(runs, qrels)
    return materialize_by_topic(
        lambda runs, qrels, _: score_topics(runs, qrels), runs, qrels, hot_keys
    )


def _compare_scores(
    before_df: DataFrame, after_df: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    return (
        before_df.select(*RANKING_KEY, F.col("value").alias("before"))
        .join(
            after_df.select(*RANKING_KEY, F.col("value").alias("after")),
            RANKING_KEY,
            "full",
        )
        .join(affected_keys.withColumn("touched", F.lit(True)), RANKING_KEY, "left")
        .fillna({"touched": False})
    )
