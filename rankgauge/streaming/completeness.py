"""Track which systems are complete enough to evaluate while their files are still arriving."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankgauge.operators.completeness import MIN_DOCS, ranking_sizes
from rankgauge.operators.judgments import get_judged_topics
from rankgauge.schema import RANKING_KEY
from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.sources.run_files import (
    RUN_FIELD_COUNT,
    SUBMITTED_RUN_PATTERN,
    file_name_matches,
    split_run_lines,
)
from rankgauge.streaming.runner import start_foreach_batch
from rankgauge.workspace import materialize

_TOPIC_KEY = ["topic_id"]
_COUNT_COLUMNS = ["n_rows", "complete_topics", "short_topics", "unknown_rows"]
_SIZES_SCHEMA = "run_id string, topic_id string, doc_count bigint"
_STATUS_SCHEMA = (
    "run_id string, n_rows bigint, complete_topics bigint, short_topics bigint, "
    "absent_topics bigint, unknown_rows bigint, ready boolean"
)


class CompletenessTracker:
    """Maintains the ``status`` table, with one row per run.

    A run is ``ready`` once it is complete on every judged topic and has no rows for unjudged ones.
    The query is stateless: each micro-batch adds its counts to the persisted sizes of the affected
    rankings, and applies the resulting deltas to the status of their runs.
    """

    def __init__(
        self,
        qrels: DataFrame,
        folder: str,
        pattern: str = SUBMITTED_RUN_PATTERN,
        min_docs: int = MIN_DOCS,
    ):
        spark = qrels.sparkSession
        self.folder = folder
        self.pattern = pattern
        self.min_docs = min_docs
        self.qrels = qrels
        self.topics = KeyedTable(
            spark, f"{folder}/topics", "topic_id string", _TOPIC_KEY, *_TOPIC_KEY
        )
        self.sizes = KeyedTable(
            spark, f"{folder}/ranking_sizes", _SIZES_SCHEMA, RANKING_KEY, *_TOPIC_KEY
        )
        self.status = KeyedTable(spark, f"{folder}/status", _STATUS_SCHEMA, ["run_id"])

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        if not self.topics.exists():
            self.topics.replace(get_judged_topics(self.qrels))
        parsed_lines = split_run_lines(lines.where(file_name_matches(self.pattern)))
        results = parsed_lines.where(F.col("n_fields") == RUN_FIELD_COUNT).select(
            RANKING_KEY
        )
        process_batch = partial(self._apply, self.topics.read().count())
        return [start_foreach_batch(results, self.folder, process_batch, interval)]

    def current(self) -> DataFrame:
        """Return the status of every run seen so far."""
        return self.status.read()

    def _apply(
        self, n_expected_topics: int, batch_df: DataFrame, batch_id: int
    ) -> None:
        batch_counts = materialize(
            ranking_sizes(batch_df).withColumnRenamed("doc_count", "n_rows")
        )
        affected_topics = batch_counts.select("topic_id").distinct()
        expected_topics = self.topics.read_matching(affected_topics).withColumn(
            "expected", F.lit(1)
        )
        affected_rankings = materialize(
            batch_counts.join(
                self.sizes.read_matching(affected_topics), RANKING_KEY, "left"
            )
            .join(expected_topics, "topic_id", "left")
            .fillna(0)
        )
        old_count = F.col("doc_count")
        new_count = old_count + F.col("n_rows")

        def crossed_threshold(threshold: int) -> Column:
            return F.col("expected") * (
                (old_count < threshold) & (new_count >= threshold)
            ).cast("int")

        deltas = {
            "complete_topics": crossed_threshold(self.min_docs),
            "short_topics": crossed_threshold(1) - crossed_threshold(self.min_docs),
            "unknown_rows": (1 - F.col("expected")) * F.col("n_rows"),
        }
        n_absent_topics = (
            n_expected_topics - F.col("complete_topics") - F.col("short_topics")
        )
        is_ready = (F.col("complete_topics") == n_expected_topics) & (
            F.col("unknown_rows") == 0
        )
        status = (
            affected_rankings.withColumns(deltas)
            .unionByName(self.status.read(), allowMissingColumns=True)
            .groupBy("run_id")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
            .withColumns({"absent_topics": n_absent_topics, "ready": is_ready})
        )
        # Write the status first, so a failure between the writes cannot double-count the batch.
        self.status.replace(status, batch_id)
        self.sizes.upsert(
            affected_rankings.withColumn("doc_count", new_count), batch_id=batch_id
        )
