"""Resumable end-to-end campaign job: run repair, scoring, significance testing and reporting.

Each stage is published to its own folder and labeled with a fingerprint of the inputs and settings.
A stage already completed with the same fingerprint is read back instead of being recomputed.
"""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankgauge.metric import ALL_METRICS, MAIN_METRIC, Metric
from rankgauge.operators.scoring import score_topics
from rankgauge.operators.significance import (
    ALPHA,
    compare_systems,
    find_significant_wins,
    with_win_counts,
)
from rankgauge.operators.summaries import (
    build_comparison_table,
    filter_by_metric,
    standings,
)
from rankgauge.plans.cleaning import CleaningRules, repair_runs
from rankgauge.plans.comparison import add_correlations, add_significance
from rankgauge.plans.evaluation import add_score_matrices
from rankgauge.sources.reports import Published, ReportWriter, publish
from rankgauge.sources.run_files import RunFolder
from rankgauge.sources.text_files import get_source_fingerprint
from rankgauge.sources.versions import VersionedOutput
from rankgauge.tuning import in_small_tasks
from rankgauge.workspace import materialize, tidy

logger = logging.getLogger(__name__)

HEADLINE_METRICS = (Metric("P", 10), MAIN_METRIC, Metric("nDCG", 10))
LEADERBOARD_SCHEMA = (
    "run_id string, from_backup boolean, n_topics bigint, p_at_10 double, map_at_1000 double, "
    "ndcg_at_10 double, place bigint, n_beaten bigint"
)


@dataclass(frozen=True)
class _StageRunner:
    spark: SparkSession
    output: str
    fingerprint: str

    def run(
        self, name: str, build_stage: Callable[[ReportWriter], DataFrame]
    ) -> Published:
        """Publish the table and reports from ``build_stage``, or reuse up-to-date stage output."""
        folder = f"{self.output}/{name}"
        current = VersionedOutput(self.spark, folder).current()
        if current and current.label == self.fingerprint:
            logger.info("Stage %s is already complete", name)
            path = current.path
        else:
            with publish(self.spark, folder, self.fingerprint) as report:
                report.parquet(name, build_stage(report))
            path = report.folder
        return Published(path, self.spark.read.parquet(f"{path}/{name}.parquet"))


@tidy
@in_small_tasks
def run_campaign(
    folder: RunFolder,
    qrels: DataFrame,
    replacements: DataFrame,
    output: str,
    rules: CleaningRules = CleaningRules(),
    alpha: float = ALPHA,
) -> Published:
    """Build a leaderboard from raw run files. A validation failure stops the job before scoring."""
    judgments = qrels.select("topic_id", "doc_id", "relevance")
    inputs = [
        folder.files,
        get_source_fingerprint(folder.lines),
        judgments,
        replacements,
    ]
    runner = _StageRunner(qrels.sparkSession, output, _digest(_checksum(inputs), rules))

    def build_clean_runs(report: ReportWriter) -> DataFrame:
        repair = repair_runs(folder, qrels, replacements, rules)
        repair.add_findings(report)
        return repair.clean

    runs = runner.run("clean_runs", build_clean_runs).table
    scores = runner.run("topic_scores", lambda _: score_topics(runs, qrels)).table
    pair_tests = runner.run("pair_tests", lambda _: compare_systems(scores)).table

    def build_final_report(report: ReportWriter) -> DataFrame:
        add_score_matrices(report, scores)
        add_significance(report, pair_tests, scores, ALL_METRICS, MAIN_METRIC, alpha)
        add_correlations(report, scores, ALL_METRICS)
        leaderboard = materialize(_build_leaderboard(runs, scores, pair_tests, alpha))
        report.csv("leaderboard", leaderboard, ["place"])
        return leaderboard

    # Only this stage depends on alpha, so changing alpha does not recompute the earlier stages.
    report_runner = replace(runner, fingerprint=_digest(runner.fingerprint, alpha))
    return report_runner.run("leaderboard", build_final_report)


def _checksum(tables: list[DataFrame]) -> Decimal | None:
    """Compute an order-independent checksum of the tables' rows.

    Run lines are represented by their source file fingerprint, so changes are detected without
    reading the file contents.
    """
    hashes = reduce(
        DataFrame.union, (df.select(F.xxhash64("*").alias("hash")) for df in tables)
    )
    return hashes.agg(F.sum(F.col("hash").cast("decimal(38)"))).first()[0]


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]


def _build_leaderboard(
    runs: DataFrame, scores: DataFrame, pair_tests: DataFrame, alpha: float
) -> DataFrame:
    ranks = standings(filter_by_metric(scores, MAIN_METRIC))
    return (
        with_win_counts(
            ranks,
            find_significant_wins(filter_by_metric(pair_tests, MAIN_METRIC), alpha),
        )
        .join(build_comparison_table(scores, HEADLINE_METRICS), "run_id")
        .join(runs.select("run_id", "from_backup").distinct(), "run_id")
        .select(StructType.fromDDL(LEADERBOARD_SCHEMA).names)
    )
