"""Queries that apply corrections to stored tables or process the campaign's tables as streams."""

from pyspark.sql import DataFrame, SparkSession

from rankgauge.plans.maintenance import CampaignStore
from rankgauge.sources.tables import CampaignTables
from rankgauge.streaming.completeness import CompletenessTracker
from rankgauge.streaming.feed_health import FeedHealthMonitor
from rankgauge.streaming.ingest import RunLineIngest
from rankgauge.streaming.leaderboard import LiveLeaderboard
from rankgauge.streaming.runner import await_streams
from rankgauge.streaming.top_scores import TopScoreTracker
from rankgauge.workspace import new_scratch_path


def merge_resubmitted_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert resubmitted rankings, replacing each one in full, and return the stored runs."""
    tables = CampaignTables(spark, sf_dir)
    store = CampaignStore(spark, new_scratch_path(spark, "store"))
    store.load_runs(tables.runs)
    store.merge_resubmissions(tables.read("run_resubmissions"))
    return store.results()


def apply_qrel_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply grade updates, new judgments and withdrawals, and return the stored qrels."""
    tables = CampaignTables(spark, sf_dir)
    store = CampaignStore(spark, new_scratch_path(spark, "store"))
    store.load_qrels(tables.qrels)
    store.apply_revisions(tables.read("qrel_revisions"))
    return store.qrels()


def incremental_rescore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ranking's AP before and after all corrections, rescoring only affected ones."""
    tables = CampaignTables(spark, sf_dir)
    store = CampaignStore(spark, new_scratch_path(spark, "store"))
    store.load(tables.runs, tables.qrels)
    changes = store.update(
        tables.read("run_resubmissions"), tables.read("qrel_revisions")
    )
    return changes.withColumnsRenamed({"before": "ap_before", "after": "ap_after"})


def stream_ingest_run_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the run lines into runs and quarantine tables, and count the rows written to each."""
    ingest = RunLineIngest(spark, new_scratch_path(spark, "ingest"))
    await_streams(ingest.start(CampaignTables(spark, sf_dir).stream("run_lines")))
    return ingest.current()


def stream_run_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the run lines and report whether each system is ready for evaluation."""
    tables = CampaignTables(spark, sf_dir)
    tracker = CompletenessTracker(
        tables.file_qrels, new_scratch_path(spark, "completeness")
    )
    await_streams(tracker.start(tables.stream("run_lines")))
    return tracker.current()


def stream_topic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the results, updating each ranking's precision, AP and nDCG at depth 10."""
    tables = CampaignTables(spark, sf_dir)
    tracker = TopScoreTracker(
        tables.qrels, new_scratch_path(spark, "top-scores"), depth=10
    )
    await_streams(tracker.start(tables.stream("runs")))
    return tracker.current()


def stream_judgment_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the judgments, updating the MAP@1000 leaderboard."""
    tables = CampaignTables(spark, sf_dir)
    leaderboard = LiveLeaderboard(
        tables.runs, new_scratch_path(spark, "live-leaderboard")
    )
    await_streams(leaderboard.start(tables.stream("qrels")))
    return leaderboard.current()


def stream_hourly_run_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the results, counting rows, invalid rows and topics per system and hour."""
    monitor = FeedHealthMonitor(spark, new_scratch_path(spark, "feed-health"))
    await_streams(monitor.start(CampaignTables(spark, sf_dir).stream("runs")))
    return monitor.current()
