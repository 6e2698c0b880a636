"""Monitor the result feed's volume and invalid rows per system and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankgauge.operators.rankings import is_valid_result
from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.streaming.runner import start_foreach_batch
from rankgauge.workspace import materialize

_HOUR_KEY = ["run_id", "log_date", "log_hour"]
_HOUR_KEY_SCHEMA = "run_id string, log_date date, log_hour int"
_SEEN_TOPICS_SCHEMA = f"{_HOUR_KEY_SCHEMA}, topic_id string"
_COUNT_COLUMNS = ["n_rows", "invalid_rows", "n_topics"]


class FeedHealthMonitor:
    """Maintains the ``hours`` table: row, invalid row and distinct topic counts per run and hour.

    Rows are counted by event time, however late they arrive. A watermark would drop late rows, and
    without one the executors' state would grow unbounded. The topics seen in each hour are
    therefore persisted in a table too, and each micro-batch increments the affected hours.
    """

    def __init__(self, spark: SparkSession, folder: str):
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.folder = folder
        self.hours = KeyedTable(
            spark,
            f"{folder}/hours",
            f"{_HOUR_KEY_SCHEMA}, {counts_ddl}",
            _HOUR_KEY,
            "log_date",
        )
        self.seen = KeyedTable(
            spark,
            f"{folder}/topics_seen",
            _SEEN_TOPICS_SCHEMA,
            [*_HOUR_KEY, "topic_id"],
            "log_date",
        )

    def start(
        self, runs: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        events = runs.dropna(subset=["run_id", "logged_at"]).select(
            "run_id",
            F.to_date("logged_at").alias("log_date"),
            F.hour("logged_at").alias("log_hour"),
            "topic_id",
            (~is_valid_result()).alias("is_invalid"),
        )
        return [start_foreach_batch(events, self.folder, self._apply, interval)]

    def current(self) -> DataFrame:
        """Return the current counts for each run and hour."""
        return self.hours.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            batch_df.groupBy(*self.seen.key).agg(
                F.count("*").alias("n_rows"),
                F.count_if("is_invalid").alias("invalid_rows"),
            )
        )
        affected_hours = batch_counts.select(*_HOUR_KEY).distinct()
        affected_dates = batch_counts.select("log_date").distinct()
        seen_topics = self.seen.read_matching(affected_dates)
        new_topics = materialize(
            batch_counts.select(*self.seen.key)
            .dropna()
            .join(seen_topics, self.seen.key, "left_anti")
        )
        totals = (
            self.hours.read_matching(affected_dates)
            .join(affected_hours, _HOUR_KEY, "left_semi")
            .unionByName(batch_counts, allowMissingColumns=True)
            .unionByName(
                new_topics.withColumn("n_topics", F.lit(1)), allowMissingColumns=True
            )
            .groupBy(*_HOUR_KEY)
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
            .fillna(0)
        )
        # Write the totals first, so a failure between the writes cannot mark uncounted topics as seen.
        self.hours.upsert(totals, batch_id=batch_id)
        self.seen.upsert(new_topics, batch_id=batch_id)
