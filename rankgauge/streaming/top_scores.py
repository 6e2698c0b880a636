"""Incrementally update each ranking's top-k metrics as its results arrive, in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankgauge.operators.completeness import ranking_sizes
from rankgauge.operators.judgments import get_document_grades
from rankgauge.operators.rankings import score_order, filter_valid_results
from rankgauge.operators.scoring import evaluate_ranked_results
from rankgauge.operators.skew import top_n_per_group
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY
from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.streaming.runner import start_foreach_batch
from rankgauge.workspace import materialize

_GRADES_SCHEMA = "topic_id string, doc_id string, grade int"
_SCORES_SCHEMA = (
    "run_id string, topic_id string, n_rows bigint, binary_precision double, ap double, "
    "ndcg double, best array<struct<doc_id: string, score: double>>"
)


class TopScoreTracker:
    """Maintains the ``scores`` table, with precision, AP and nDCG at ``depth`` per ranking.

    Each row also stores the ranking's top results in ``best``. That is enough to rank a
    late-arriving result, so the state per ranking is bounded and late data is never dropped. Scores
    and grades are stored by topic, and a micro-batch reads only the topics it contains.
    """

    def __init__(self, qrels: DataFrame, folder: str, depth: int = 10):
        self.folder = folder
        self.depth = depth
        self.qrels = qrels
        spark = qrels.sparkSession
        self.grades = KeyedTable(
            spark, f"{folder}/grades", _GRADES_SCHEMA, JUDGMENT_KEY, "topic_id"
        )
        self.scores = KeyedTable(
            spark, f"{folder}/scores", _SCORES_SCHEMA, RANKING_KEY, "topic_id"
        )

    def start(
        self, runs: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        if not self.grades.exists():
            self.grades.replace(
                get_document_grades(self.qrels).where(F.col("grade") != 0)
            )
        results = filter_valid_results(runs).select(*RANKING_KEY, "doc_id", "score")
        return [start_foreach_batch(results, self.folder, self._apply, interval)]

    def current(self) -> DataFrame:
        """Return each ranking's current row count and metrics, in columns such as ``p_at_10``."""
        metric_names = {"binary_precision": "p", "ap": "ap", "ndcg": "ndcg"}
        metric_columns = [
            F.col(column).alias(f"{name}_at_{self.depth}")
            for column, name in metric_names.items()
        ]
        return self.scores.read().select(*RANKING_KEY, "n_rows", *metric_columns)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.scores.has_batch(batch_id):
            return
        batch_counts = materialize(ranking_sizes(batch_df))
        topics = batch_counts.select("topic_id").distinct()
        existing_scores = self.scores.read_matching(topics).join(
            batch_counts, RANKING_KEY, "left_semi"
        )
        candidates = existing_scores.select(*RANKING_KEY, F.inline("best")).unionByName(
            batch_df
        )
        top_results = materialize(
            top_n_per_group(candidates, RANKING_KEY, score_order(), self.depth)
        )
        total_counts = (
            existing_scores.select(*RANKING_KEY, F.col("n_rows").alias("doc_count"))
            .unionByName(batch_counts)
            .groupBy(*RANKING_KEY)
            .agg(F.sum("doc_count").alias("n_rows"))
        )
        updated_scores = (
            top_results.groupBy(*RANKING_KEY)
            .agg(F.collect_list(F.struct("doc_id", "score")).alias("best"))
            .join(total_counts, RANKING_KEY)
            .join(
                evaluate_ranked_results(
                    top_results, self.grades.read_matching(topics), [self.depth]
                ),
                RANKING_KEY,
            )
        )
        self.scores.upsert(updated_scores, batch_id=batch_id)
