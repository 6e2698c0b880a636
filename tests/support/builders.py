"""Helpers for building small, synthetic test inputs."""

import csv
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from rankgauge import schema
from rankgauge.operators.colocation import REQUIRE_ALL_CLUSTER_KEYS_CONF
from rankgauge.operators.skew import MIN_HOT_KEY_ROWS_CONF
from rankgauge.workspace import create_dataframe
from tests.support.campaigns import Scores

# Spark settings that force small tables through the code paths intended for large ones.
CLUSTER_LIKE_CONF = {
    REQUIRE_ALL_CLUSTER_KEYS_CONF: "false",
    MIN_HOT_KEY_ROWS_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_runs_df(
    spark: SparkSession, rankings: Mapping[tuple[str, str], Iterable[str]]
) -> DataFrame:
    """Build a runs DataFrame from a mapping of (run, topic) to documents in rank order."""
    rows = [
        (topic, doc, float(rank), float(-rank), run)
        for (run, topic), docs in rankings.items()
        for rank, doc in enumerate(docs, start=1)
    ]
    return create_dataframe(spark, rows, schema.RESULTS_SCHEMA)


def make_qrels_df(
    spark: SparkSession, grades: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Build a qrels DataFrame from relevance grades keyed by topic and document."""
    rows = [
        (topic, *judgment)
        for topic, doc_grades in grades.items()
        for judgment in doc_grades.items()
    ]
    return create_dataframe(spark, rows, schema.QRELS_SCHEMA)


def make_scores_df(
    spark: SparkSession, scores_by_metric: Mapping[str, Scores]
) -> DataFrame:
    """Build a per-topic scores DataFrame from values keyed by metric, run and topic."""
    rows = [
        (run, topic, metric, float(value))
        for metric, scores_by_run in scores_by_metric.items()
        for run, scores_by_topic in scores_by_run.items()
        for topic, value in scores_by_topic.items()
    ]
    return create_dataframe(spark, rows, schema.TOPIC_SCORES_SCHEMA)


def by_topic(values: Iterable[float]) -> dict[str, float]:
    return {f"t{index}": value for index, value in enumerate(values)}


def make_run_text(run_id: str, counts_by_topic: Mapping[int, int]) -> str:
    """Build the contents of a run file with the given number of results per topic."""
    return "".join(
        f"{topic} Q0 doc-{rank} {rank} {100 - rank} {run_id}\n"
        for topic, count in counts_by_topic.items()
        for rank in range(1, count + 1)
    )


def write_files(directory: Path, contents_by_name: Mapping[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_csv_rows(directory: Path | str) -> list[list[str]]:
    """Read the header and data rows from a directory of CSV part files without Spark."""
    all_rows = []
    for part_file in sorted(Path(directory).rglob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert all_rows[:1] in ([], [header])
        all_rows += rows if all_rows else [header, *rows]
    return all_rows


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. They are unset on exit, so must start at their defaults."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
