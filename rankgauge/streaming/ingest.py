"""Ingest run lines as they arrive: store valid results and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rankgauge import schema
from rankgauge.operators.rankings import is_valid_result
from rankgauge.sources.run_files import (
    RUN_FIELD_COUNT,
    SUBMITTED_RUN_PATTERN,
    file_name_matches,
    split_run_lines,
)
from rankgauge.streaming.runner import build_checkpointed_writer

_OUTPUT_SCHEMAS = {
    "runs": f"file_name string, line_no bigint, {schema.RESULTS_SCHEMA}",
    "quarantine": f"{schema.RUN_LINES_SCHEMA}, reason string",
}


class RunLineIngest:
    """Writes two append-only Parquet tables, ``runs`` and ``quarantine``, under one folder.

    Spark's file sink logs the files of each micro-batch, so every line is stored exactly once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str = SUBMITTED_RUN_PATTERN
    ):
        self.spark = spark
        self.folder = folder
        self.pattern = pattern

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one streaming query per table. Blank lines are dropped."""
        n_fields = F.col("n_fields")
        rejection_reason = (
            F.when(n_fields > RUN_FIELD_COUNT, "too_many_fields")
            .when(n_fields < RUN_FIELD_COUNT, "too_few_fields")
            .when(~is_valid_result(), "bad_number")
        )
        classified_lines = (
            split_run_lines(lines.where(file_name_matches(self.pattern)))
            .where(n_fields > 0)
            .withColumn("reason", rejection_reason)
        )
        return [
            self._append(classified_lines.where(F.isnull("reason")), "runs", interval),
            self._append(
                classified_lines.where(F.isnotnull("reason")), "quarantine", interval
            ),
        ]

    def _append(
        self, df: DataFrame, table_name: str, interval: str | None
    ) -> StreamingQuery:
        columns = StructType.fromDDL(_OUTPUT_SCHEMAS[table_name]).names
        writer = build_checkpointed_writer(
            df.select(columns), f"{self.folder}/checkpoint/{table_name}", interval
        )
        return writer.format("parquet").start(f"{self.folder}/{table_name}")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(_OUTPUT_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}"
        )

    def runs(self) -> DataFrame:
        return self._read("runs")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def current(self) -> DataFrame:
        """Return the ingested line count and first and last line number per file and outcome."""
        accepted = self.runs().select(
            "file_name", "line_no", F.lit("accepted").alias("outcome")
        )
        return (
            accepted.union(self.quarantine().select("file_name", "line_no", "reason"))
            .groupBy("file_name", "outcome")
            .agg(
                F.count("*").alias("n_lines"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
            )
        )
