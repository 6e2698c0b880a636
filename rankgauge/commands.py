"""CLI command implementations.

Each command takes a SparkSession followed by parameters that ``cli`` maps to arguments by name.
It returns either its published output or a DataFrame to display.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge import schema
from rankgauge.metric import Metric, build_metrics
from rankgauge.operators.audit import TopicRange
from rankgauge.operators.completeness import ranking_sizes
from rankgauge.operators.judgments import get_judged_topics
from rankgauge.operators.scoring import score_topics
from rankgauge.operators.validation import (
    raise_on_violations,
    sort_violations,
    find_run_violations,
)
from rankgauge.plans import cleaning, comparison, evaluation, exporting, learning
from rankgauge.plans.campaign import run_campaign
from rankgauge.plans.intake import load_results
from rankgauge.plans.maintenance import CampaignStore
from rankgauge.queries.catalog import all_queries
from rankgauge.sources.qrels_file import read_qrels
from rankgauge.sources.reports import Published, publish_table
from rankgauge.sources.run_files import RunFolder, file_name_matches
from rankgauge.sources.tables import CampaignTables, read_table
from rankgauge.streaming.completeness import CompletenessTracker
from rankgauge.streaming.feed_health import FeedHealthMonitor
from rankgauge.streaming.ingest import RunLineIngest
from rankgauge.streaming.leaderboard import LiveLeaderboard
from rankgauge.streaming.runner import await_streams
from rankgauge.streaming.top_scores import TopScoreTracker
from rankgauge.workspace import create_dataframe, materialize

Backups = Sequence[tuple[str, str]]

STREAMS = ("ingest", "completeness", "top-scores", "leaderboard", "feed-health")
LEARNERS = {
    "calibration": learning.calibrate_runs,
    "fusion": learning.learn_fusion,
    "difficulty": learning.learn_difficulty,
    "judgments": learning.rescore_with_predictions,
}


def _open_matching_runs(spark: SparkSession, runs: str, pattern: str) -> RunFolder:
    return RunFolder.open(spark, runs).matching(pattern)


def _load_repair_inputs(
    spark: SparkSession, runs: str, qrels: str, backup: Backups
) -> tuple[RunFolder, DataFrame, DataFrame]:
    replacements = create_dataframe(
        spark, dict(backup).items(), schema.REPLACEMENTS_SCHEMA
    )
    return RunFolder.open(spark, runs), read_qrels(spark, qrels), replacements


def _compute_topic_scores(
    spark: SparkSession, runs: str, qrels: str, pattern: str, metrics: Sequence[Metric]
) -> DataFrame:
    results = load_results(_open_matching_runs(spark, runs, pattern))
    return score_topics(results, read_qrels(spark, qrels), metrics)


def load(spark: SparkSession, runs: str, output: str, pattern: str) -> Published:
    """Convert run files to a typed Parquet table, accounting for every input line."""
    folder = RunFolder.open(spark, runs, only=file_name_matches(pattern), numbered=True)
    return cleaning.convert_files(folder, output)


def inspect(
    spark: SparkSession,
    runs: str,
    output: str,
    file: Sequence[str],
    min_docs: int,
    first_topic: int,
    last_topic: int | None,
) -> Published:
    """Audit run files for topics with too few results and for malformed topic IDs."""
    file_filter = F.col("file_name").isin(list(file)) if file else None
    folder = RunFolder.open(
        spark, runs, only=file_filter, numbered=True, skip_corrupt=True
    )
    topic_range = TopicRange(first_topic, last_topic)
    return cleaning.inspect_files(folder, output, file, min_docs, topic_range)


def validate(
    spark: SparkSession,
    runs: str,
    qrels: str,
    pattern: str,
    min_docs: int,
    expected_systems: int | None,
    strict: bool,
    save: str | None,
) -> Published | DataFrame:
    """List unknown topics, incomplete runs and a wrong number of systems."""
    sizes = materialize(
        ranking_sizes(_open_matching_runs(spark, runs, pattern).results())
    )
    topics = get_judged_topics(read_qrels(spark, qrels))
    violations = sort_violations(
        find_run_violations(sizes, topics, min_docs, expected_systems)
    )
    result = publish_table(violations, save, "violations") if save else violations
    if strict:
        raise_on_violations(violations)
    return result


def clean(
    spark: SparkSession,
    runs: str,
    qrels: str,
    output: str,
    pattern: str,
    min_docs: int,
    expected_systems: int | None,
    backup: Backups,
) -> Published:
    """Replace incomplete runs with their backups, then validate and export the result."""
    rules = cleaning.CleaningRules(pattern, min_docs, expected_systems)
    return cleaning.clean_and_export(
        *_load_repair_inputs(spark, runs, qrels, backup), output, rules
    )


def rerank(spark: SparkSession, runs: str, output: str, pattern: str) -> Published:
    """Drop invalid rows, recompute ranks from scores and export the runs."""
    return cleaning.rerank_and_export(_open_matching_runs(spark, runs, pattern), output)


def export(
    spark: SparkSession, runs_table: str, qrels_table: str, output: str
) -> Published:
    """Export tables as run and qrels files, quarantining rows that cannot be serialized as text."""
    runs = read_table(spark, runs_table, schema.RESULTS_SCHEMA)
    return exporting.export_campaign(
        runs, read_table(spark, qrels_table, schema.QRELS_SCHEMA), output
    )


def consensus(spark: SparkSession, tables: str, output: str) -> Published:
    """Aggregate assessor votes into consensus judgments and score the assessors."""
    return learning.merge_assessments(
        CampaignTables(spark, tables).read("assessments"), output
    )


def evaluate(
    spark: SparkSession,
    runs: str,
    qrels: str,
    output: str,
    pattern: str,
    depths: Sequence[int],
) -> Published:
    """Write precision, MAP and nDCG matrices and summaries."""
    folder = _open_matching_runs(spark, runs, pattern)
    return evaluation.evaluate_files(folder, read_qrels(spark, qrels), output, depths)


def scoreboard(
    spark: SparkSession, runs: str, qrels: str, output: str, depths: Sequence[int]
) -> Published:
    """Rank the runs in all files by graded precision and by AP over retrieved hits."""
    folder = RunFolder.open(spark, runs)
    return evaluation.precision_scoreboard(
        folder, read_qrels(spark, qrels), output, depths
    )


def correlate(
    spark: SparkSession,
    runs: str,
    qrels: str,
    output: str,
    pattern: str,
    depths: Sequence[int],
) -> Published:
    """Report the correlation between the system rankings produced by different metrics."""
    metrics = build_metrics(depths)
    scores = _compute_topic_scores(spark, runs, qrels, pattern, metrics)
    return comparison.correlation_report(scores, output, metrics)


def significance(
    spark: SparkSession,
    runs: str,
    qrels: str,
    output: str,
    pattern: str,
    depths: Sequence[int],
    alpha: float,
    focus: Metric,
) -> Published:
    """Report which systems differ significantly on each metric."""
    metrics = build_metrics([*depths, focus.depth])
    scores = _compute_topic_scores(spark, runs, qrels, pattern, metrics)
    return comparison.significance_report(scores, output, alpha, metrics, focus)


def significance_from_matrices(
    spark: SparkSession, matrices: str, output: str, alpha: float
) -> Published:
    """Run significance tests on all system pairs using only saved score matrices."""
    return comparison.significance_from_matrices(spark, matrices, output, alpha)


def campaign(
    spark: SparkSession,
    runs: str,
    qrels: str,
    output: str,
    pattern: str,
    min_docs: int,
    expected_systems: int | None,
    backup: Backups,
    alpha: float,
) -> Published:
    """Run repair, scoring, significance testing and reporting as one resumable job."""
    rules = cleaning.CleaningRules(pattern, min_docs, expected_systems)
    return run_campaign(
        *_load_repair_inputs(spark, runs, qrels, backup), output, rules, alpha
    )


def update(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Apply resubmissions and revised judgments to a store and recompute the affected scores."""
    source = CampaignTables(spark, tables)
    target = CampaignStore(spark, store)
    target.load(source.runs, source.qrels)
    changes = target.update(
        source.read("run_resubmissions"), source.read("qrel_revisions")
    )
    return changes.where("touched")


def stream(
    spark: SparkSession,
    job: str,
    tables: str,
    store: str,
    every: str | None,
    batch_bytes: int | None,
) -> DataFrame:
    """Incrementally update stored results as files arrive, resuming from the last checkpoint."""
    source = CampaignTables(spark, tables)
    if job == "ingest":
        streaming_job = RunLineIngest(spark, store)
        table_name = "run_lines"
    elif job == "completeness":
        streaming_job = CompletenessTracker(source.file_qrels, store)
        table_name = "run_lines"
    elif job == "top-scores":
        streaming_job = TopScoreTracker(source.qrels, store)
        table_name = "runs"
    elif job == "leaderboard":
        streaming_job = LiveLeaderboard(source.runs, store)
        table_name = "qrels"
    else:
        streaming_job = FeedHealthMonitor(spark, store)
        table_name = "runs"
    await_streams(streaming_job.start(source.stream(table_name, batch_bytes), every))
    return streaming_job.current()


def learn(spark: SparkSession, what: str, tables: str, output: str) -> Published:
    """Train a model on a campaign's tables and save it."""
    source = CampaignTables(spark, tables)
    return LEARNERS[what](source.runs, source.qrels, output)


def fuse_with_model(
    spark: SparkSession, model: str, runs_table: str, output: str
) -> Published:
    """Rank documents for new topics with a saved fusion model."""
    runs = read_table(spark, runs_table, schema.RESULTS_SCHEMA)
    return publish_table(learning.apply_fusion(runs, model), output, "fused")


def rate_topics(
    spark: SparkSession, model: str, runs_table: str, output: str
) -> Published:
    """Predict system performance on unjudged topics with a saved difficulty model."""
    runs = read_table(spark, runs_table, schema.RESULTS_SCHEMA)
    return publish_table(learning.apply_difficulty(runs, model), output, "difficulty")


def query(
    spark: SparkSession, name: str, tables: str, save: str | None
) -> Published | DataFrame:
    """Run a built-in query on a directory of tables."""
    result = all_queries()[name](spark, tables)
    return publish_table(result, save, name) if save else result


ALL_COMMANDS = (
    load,
    inspect,
    validate,
    clean,
    rerank,
    export,
    consensus,
    evaluate,
    scoreboard,
    correlate,
    significance,
    significance_from_matrices,
    campaign,
    update,
    stream,
    learn,
    fuse_with_model,
    rate_topics,
    query,
)
