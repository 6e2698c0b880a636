"""Tests that stored results are consistent across batching, redelivery, failures and restarts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rankgauge import schema
from rankgauge.operators.scoring import score_topics
from rankgauge.operators.summaries import system_means
from rankgauge.plans.campaign import run_campaign
from rankgauge.plans.maintenance import CampaignStore
from rankgauge.sources.filesystem import SharedPath
from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.sources.tables import CampaignTables
from rankgauge.sources.versions import VersionedOutput
from rankgauge.streaming.completeness import CompletenessTracker
from rankgauge.streaming.feed_health import FeedHealthMonitor
from rankgauge.streaming.ingest import RunLineIngest
from rankgauge.streaming.leaderboard import LiveLeaderboard
from rankgauge.streaming.runner import await_streams
from rankgauge.streaming.top_scores import TopScoreTracker
from rankgauge.workspace import create_dataframe
from tests.support.campaigns import (
    SQL_STATEMENTS,
    generate_edge_case_tables,
    write_table,
)
from tests.support.compare import assert_same_rows


@contextmanager
def stopping_before_commit_of(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing ``table``, and expect the block to raise."""
    original_touch = SharedPath.touch

    def touch_or_fail(marker: SharedPath) -> None:
        if f"/{table}/_complete/" in str(marker):
            raise OSError("stopped on purpose")
        original_touch(marker)

    with (
        mock.patch.object(SharedPath, "touch", touch_or_fail),
        pytest.raises((OSError, StreamingQueryException), match="stopped on purpose"),
    ):
        yield


# Stream name -> (source table, job factory, table whose commit is made to fail).
STREAM_CASES = {
    "stream_ingest_run_lines": (
        "run_lines",
        lambda tables, path: RunLineIngest(tables.spark, path),
        None,
    ),
    "stream_run_completeness": (
        "run_lines",
        lambda tables, path: CompletenessTracker(tables.file_qrels, path),
        "ranking_sizes",
    ),
    "stream_topic_scores": (
        "runs",
        lambda tables, path: TopScoreTracker(tables.qrels, path),
        "scores",
    ),
    "stream_judgment_leaderboard": (
        "qrels",
        lambda tables, path: LiveLeaderboard(tables.runs, path),
        "scores",
    ),
    "stream_hourly_run_health": (
        "runs",
        lambda tables, path: FeedHealthMonitor(tables.spark, path),
        "topics_seen",
    ),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_recovers_from_failures_and_replayed_batches(
    spark, odd_campaign, tmp_path, name
):
    source, make_job, failing_table = STREAM_CASES[name]
    rows = generate_edge_case_tables()[source]

    def write_batch(part):
        write_table(
            tmp_path / f"{source}.parquet/part{part}.parquet", source, rows[part::3]
        )

    def run_stream():
        job = make_job(
            CampaignTables(spark, odd_campaign.folder), str(tmp_path / "job")
        )
        await_streams(job.start(CampaignTables(spark, str(tmp_path)).stream(source)))
        return job

    write_batch(2)
    run_stream()
    # Delete the checkpoint's commit log so Spark treats the batch as uncommitted and replays it.
    for commit_file in list(tmp_path.glob("job/checkpoint/**/commits/*")):
        commit_file.unlink()
    run_stream()
    write_batch(0)
    if failing_table:
        with stopping_before_commit_of(failing_table):
            run_stream()
    write_batch(1)
    expected = odd_campaign.sql(SQL_STATEMENTS[name]).fetchall()
    assert_same_rows(run_stream().current(), expected)


def test_quarantined_lines_keep_their_text_and_reason(spark, tmp_path):
    # The second line is synthetic and deliberately malformed.
    lines = [("input.a", 1, "401 Q0 d 1 2 a"), ("input.a", 2, "401 Q0 d 1 two a")]
    write_table(tmp_path / "run_lines.parquet", "run_lines", lines)
    ingest = RunLineIngest(spark, str(tmp_path / "job"))
    await_streams(
        ingest.start(CampaignTables(spark, str(tmp_path)).stream("run_lines"))
    )
    assert_same_rows(ingest.runs(), [("input.a", 1, "401", "d", 1.0, 2.0, "a")])
    assert_same_rows(ingest.quarantine(), [(*lines[1], "bad_number")])


def test_corrections_are_order_independent_and_idempotent(
    spark, odd_campaign, tmp_path
):
    tables = CampaignTables(spark, odd_campaign.folder)
    store = CampaignStore(spark, str(tmp_path))
    resubmissions = tables.read("run_resubmissions")
    revisions = tables.read("qrel_revisions")
    store.load_runs(tables.runs)
    store.load_qrels(tables.qrels)
    for is_later_batch in (True, False, False):
        store.merge_resubmissions(
            resubmissions.where((F.col("submission_id") >= 10) == is_later_batch)
        )
        store.apply_revisions(
            revisions.where((F.hour("revised_at").between(2, 4)) == is_later_batch)
        )

    for stored, statement in [
        (store.results(), SQL_STATEMENTS["merge_resubmitted_rankings"]),
        (store.qrels(), SQL_STATEMENTS["apply_qrel_revisions"]),
    ]:
        assert_same_rows(stored, odd_campaign.sql(statement).fetchall())
    null_key_rows = resubmissions.where("run_id IS NULL OR topic_id IS NULL")
    assert store.set_aside.read().count() == null_key_rows.count() > 0


def test_submission_can_span_multiple_batches(spark, sample_campaign, tmp_path):
    tables = CampaignTables(spark, sample_campaign.folder)
    store = CampaignStore(spark, str(tmp_path))
    resubmissions = tables.read("run_resubmissions")
    revisions = tables.read("qrel_revisions")
    rows = resubmissions.toArrow()
    batch_size = len(rows) // 3 + 1
    store.load(tables.runs, tables.qrels)
    for part in (2, 0, 1):
        batch = spark.createDataFrame(
            rows.slice(part * batch_size, batch_size), resubmissions.schema
        )
        store.update(batch, revisions, delivery=f"part {part}")
    store.merge_resubmissions(batch, delivery="part 1")
    expected = sample_campaign.sql(
        SQL_STATEMENTS["merge_resubmitted_rankings"]
    ).fetchall()
    assert_same_rows(store.results(), expected)
    assert_same_rows(
        store.means.read(), system_means(score_topics(store.results(), store.qrels()))
    )


def test_overlap_between_unnamed_deliveries_is_deduplicated(spark, tmp_path):
    a, b, c = (("401", doc, 1.0, 1.0, "run", 7, None) for doc in "abc")
    a_with_timestamp = (*a[:6], datetime(2024, 3, 9))
    store = CampaignStore(spark, str(tmp_path))
    for rows in ([a, b], [b, b, c], [a_with_timestamp, c]):
        store.merge_resubmissions(
            create_dataframe(spark, rows, schema.RESUBMISSIONS_SCHEMA)
        )
    assert_same_rows(store.results(), [row[:6] for row in (a, a, b, b, c)])


def test_named_deliveries_distinguish_duplicate_rows_from_replays(spark, tmp_path):
    rows = [("401", "d", 1.0, 1.0, "a", 7, None), (None, "d", 1.0, 1.0, "a", 7, None)]
    store = CampaignStore(spark, str(tmp_path))
    for delivery in ("monday", "tuesday", "monday"):
        store.merge_resubmissions(
            create_dataframe(spark, rows, schema.RESUBMISSIONS_SCHEMA), delivery
        )
    assert store.results().count() == store.set_aside.read().count() == 2


# A synthetic single-row batch for each stream that maintains keyed tables.
SINGLE_ROW_BY_STREAM = {
    "stream_run_completeness": ("input.full", 1, "401 Q0 d 1 1 full"),
    "stream_topic_scores": ("402", "d1", 1.0, 9.0, "a", None),
    "stream_judgment_leaderboard": ("402", "d1", 1, None),
    "stream_hourly_run_health": (
        "402",
        "d1",
        1.0,
        9.0,
        "a",
        datetime(2024, 3, 9, 23, 45),
    ),
}


@pytest.mark.parametrize("name", SINGLE_ROW_BY_STREAM)
def test_single_row_batch_reads_one_bucket_per_table(
    spark, odd_campaign, tmp_path, name
):
    source, make_job, _ = STREAM_CASES[name]
    job = make_job(CampaignTables(spark, odd_campaign.folder), str(tmp_path / "job"))
    write_table(
        tmp_path / f"{source}.parquet/first.parquet",
        source,
        generate_edge_case_tables()[source],
    )
    (stream,) = job.start(
        CampaignTables(spark, str(tmp_path)).stream(source), "100 milliseconds"
    )
    stream.processAllAvailable()
    scan_patch = mock.patch.object(
        KeyedTable, "_scan", autospec=True, side_effect=KeyedTable._scan
    )
    with scan_patch as scan_spy:
        write_table(tmp_path / "next.parquet", source, [SINGLE_ROW_BY_STREAM[name]])
        (tmp_path / f"{source}.parquet/next.parquet").hardlink_to(
            tmp_path / "next.parquet"
        )
        while not scan_spy.called:
            stream.processAllAvailable()
        stream.processAllAvailable()
    stream.stop()
    paths = [Path(path) for call in scan_spy.mock_calls for path in call.args[1]]
    scanned_buckets = {(path.parent.parent.name, path.name) for path in paths}
    assert len(scanned_buckets) == len(dict(scanned_buckets)) >= 2


def test_resumed_rescore_matches_full_evaluation(spark, odd_campaign, tmp_path):
    tables = CampaignTables(spark, odd_campaign.folder)
    store = CampaignStore(spark, str(tmp_path))

    def load_and_update():
        store.load(tables.runs, tables.qrels)
        return store.update(
            tables.read("run_resubmissions"), tables.read("qrel_revisions")
        )

    with stopping_before_commit_of("system_means"):
        load_and_update()
    store.load(tables.runs, tables.qrels)
    with stopping_before_commit_of("topic_scores"):
        load_and_update()
    changes = load_and_update()

    assert_same_rows(
        changes, odd_campaign.sql(SQL_STATEMENTS["incremental_rescore"]).fetchall()
    )
    recomputed_scores = score_topics(store.runs.read(), store.qrels())
    assert_same_rows(store.scores.read(), recomputed_scores)
    assert_same_rows(store.means.read(), system_means(recomputed_scores))
    written = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/topic_scores").current().path
    )
    affected_keys = changes.where("touched").select(schema.RANKING_KEY)
    assert (
        written.where("value IS NOT NULL")
        .join(affected_keys, schema.RANKING_KEY, "left_anti")
        .isEmpty()
    )
