"""Partial aggregates for updating each system's mean score incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.workspace import create_dataframe

_SUMS_SCHEMA = "bucket int, metric string, run_id string, n_topics bigint, total double"


class ScoreSums:
    """Maintains the sum and count per bucket, metric and run of a persisted scores table."""

    def __init__(self, scores: KeyedTable, folder: str):
        self.scores = scores
        self.sums = KeyedTable(scores.spark, folder, _SUMS_SCHEMA, ["bucket"])

    def refresh(self, topics: DataFrame | None = None) -> None:
        """Recompute the sums for the buckets of ``topics``, or for all buckets. Idempotent."""
        buckets = None if topics is None else self.scores.buckets_of(topics)
        sums = (
            self.scores.read(buckets)
            .groupBy(self.scores.bucket().alias("bucket"), "metric", "run_id")
            .agg(F.count("*").alias("n_topics"), F.sum("value").alias("total"))
        )
        if buckets is None:
            self.sums.replace(sums)
        else:
            self.sums.upsert(
                sums, create_dataframe(self.sums.spark, zip(buckets), "bucket int")
            )

    def means(self) -> DataFrame:
        """Return ``n_topics`` and ``mean_value`` for each metric and run."""
        return (
            self.sums.read()
            .groupBy("metric", "run_id")
            .agg(
                F.sum("n_topics").alias("n_topics"),
                (F.sum("total") / F.sum("n_topics")).alias("mean_value"),
            )
        )
