"""Update the MAP leaderboard incrementally as the assessors' judgments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankgauge.metric import MAIN_METRIC, Metric
from rankgauge.operators.rankings import get_top_results
from rankgauge.operators.scoring import to_topic_scores, evaluate_ranked_results
from rankgauge.operators.summaries import with_system_rank
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY, TOPIC_SCORES_SCHEMA
from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.sources.score_sums import ScoreSums
from rankgauge.streaming.runner import start_foreach_batch
from rankgauge.workspace import materialize

_LEADERBOARD_SCHEMA = "run_id string, mean_ap double, place bigint"


class LiveLeaderboard:
    """Maintains the ``leaderboard`` table, republishing it after every micro-batch of judgments.

    The runs are ranked once. Only a relevant judgment can change average precision, and only for
    its own topic, so each micro-batch rescores just those topics and reads only their buckets.
    """

    def __init__(self, runs: DataFrame, folder: str, depth: int = MAIN_METRIC.depth):
        def build_table(name: str, schema_ddl: str, key_cols: list[str]) -> KeyedTable:
            return KeyedTable(
                runs.sparkSession, f"{folder}/{name}", schema_ddl, key_cols, "topic_id"
            )

        self.runs = runs
        self.folder = folder
        self.metric = Metric("MAP", depth)
        self.ranked = build_table(
            "ranked",
            "run_id string, topic_id string, pos bigint, doc_id string",
            RANKING_KEY,
        )
        self.relevant = build_table(
            "relevant", "topic_id string, doc_id string", JUDGMENT_KEY
        )
        self.scores = build_table("scores", TOPIC_SCORES_SCHEMA, RANKING_KEY)
        self.sums = ScoreSums(self.scores, f"{folder}/score_sums")
        self.leaderboard = KeyedTable(
            runs.sparkSession, f"{folder}/leaderboard", _LEADERBOARD_SCHEMA, ["run_id"]
        )

    def start(
        self, qrels: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        self._start_from_zero()
        relevant_qrels = (
            qrels.where(F.col("relevance") > 0).select(*JUDGMENT_KEY).dropna()
        )
        return [start_foreach_batch(relevant_qrels, self.folder, self._apply, interval)]

    def current(self) -> DataFrame:
        """Return the most recently published leaderboard."""
        return self.leaderboard.read()

    def _start_from_zero(self) -> None:
        if not self.ranked.exists():
            self.ranked.replace(get_top_results(self.runs, self.metric.depth))
        if not self.scores.exists():
            rankings = self.ranked.read().where(F.col("pos") == 1)
            initial_score_cols = {
                "metric": F.lit(self.metric.label),
                "value": F.lit(0.0),
            }
            self.scores.replace(rankings.withColumns(initial_score_cols))
        if not self.leaderboard.exists():
            self._publish()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.relevant.upsert(batch_df.distinct(), batch_id=batch_id)
        affected_topics = materialize(batch_df.select("topic_id").distinct())
        grades = self.relevant.read_matching(affected_topics).withColumn(
            "grade", F.lit(1)
        )
        measures = evaluate_ranked_results(
            self.ranked.read_matching(affected_topics), grades, [self.metric.depth]
        )
        self.scores.upsert(to_topic_scores(measures, [self.metric]), batch_id=batch_id)
        self._publish(affected_topics, batch_id)

    def _publish(
        self, topics: DataFrame | None = None, batch_id: int | None = None
    ) -> None:
        self.sums.refresh(topics)
        means = self.sums.means().withColumnRenamed("mean_value", "mean_ap")
        self.leaderboard.replace(with_system_rank(means, "mean_ap"), batch_id)
