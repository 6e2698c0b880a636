"""Tests for published reports, stored tables and scratch tables."""

import math
from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rankgauge.errors import ValidationError
from rankgauge.plans.evaluation import save_matrices
from rankgauge.sources.keyed_table import KeyedTable
from rankgauge.sources.matrices import read_score_matrices, write_score_matrices
from rankgauge.sources.reports import publish_table, read_csv, write_csv
from rankgauge.sources.versions import VersionedOutput, resolve_current_version_path
from rankgauge.workspace import (
    create_dataframe,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    tidy,
)
from tests.support.builders import read_csv_rows, make_scores_df, write_files
from tests.support.compare import assert_same_rows


def test_failed_write_never_becomes_current_version(spark, tmp_path):
    output_dir = str(tmp_path)
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("int").alias("id"))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        publish_table(failing_df, output_dir, "table")
    with pytest.raises(FileNotFoundError):
        resolve_current_version_path(spark, output_dir)

    published = publish_table(spark.range(1), output_dir, "table")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        publish_table(failing_df, output_dir, "table")
    assert resolve_current_version_path(spark, output_dir) == published.folder


def test_concurrent_writer_is_detected(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    raises_conflict = pytest.raises(RuntimeError, match="Another job")
    with raises_conflict, versions.add("slow"), versions.add("fast"):
        pass
    assert [version.label for version in versions.complete()] == ["fast"]


def test_keyed_table_preserves_upserts_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n int", ["key"], changes_per_snapshot=3
    )

    def make_df(*rows):
        return create_dataframe(spark, rows, table.schema)

    assert_same_rows(table.read(), [])
    initial_rows = [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)]
    table.replace(make_df(*initial_rows))
    initial_df = table.read()
    table.upsert(
        make_df(("a", 5), ("d", 6), ("d", 6)),
        clear=make_df(("a", 0), ("b", 0)),
        batch_id=11,
    )
    table.upsert(make_df(("a", 7)), batch_id=1)
    table.upsert(make_df(("a", 99)), batch_id=11)
    expected = [("a", 7), ("c", 3), ("d", 6), ("d", 6), (None, 4)]
    assert_same_rows(table.read(), expected)

    table.upsert(make_df(("b", 8)))
    assert all("snapshot" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), [*expected, ("b", 8)])
    assert table.has_batch(11)
    assert_same_rows(initial_df, initial_rows)


def test_compaction_rewrites_only_modified_bucket(spark, tmp_path):
    schema = "key int, n int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], "key", changes_per_snapshot=2
    )
    table.replace(
        create_dataframe(spark, [(key, 0) for key in range(40)], table.schema)
    )
    files_before = set(table.read().inputFiles())
    for n in (1, 2):
        table.upsert(create_dataframe(spark, [(7, n)], table.schema))
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == len(files_after) == len(files_before & files_after) + 1 > 2
    )
    matched_df = table.read_matching(create_dataframe(spark, [(7,)], "key int"))
    assert set(matched_df.inputFiles()) == files_after - files_before
    assert_same_rows(table.read(), [(key, 2 * (key == 7)) for key in range(40)])


def test_latest_version_is_resolved_from_nested_marker_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rankgauge.sources.versions._MARKERS_PER_FOLDER", 2)
    versions = VersionedOutput(spark, str(tmp_path))
    for number in range(1, 24):
        with versions.add():
            pass
        assert versions.current().number == number
    assert (
        len(versions.complete()) == 23 > len(list((tmp_path / "_complete").iterdir()))
    )


def test_job_cleans_up_unreferenced_scratch_tables(spark):
    @tidy
    def run_job():
        intermediate_df = materialize(spark.range(5))
        total_df = materialize(intermediate_df.agg(F.sum("id").alias("total")))
        return {
            "shares": materialize(intermediate_df).select(
                F.col("id") / total_df.scalar()
            )
        }

    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    assert_same_rows(run_job()["shares"], [(n / 10,) for n in range(5)])
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.parent.exists()
    assert outer_scope_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session) == dirs[1]
    assert Path(dirs[1].removeprefix("file://")).is_dir()


def _generate_csv_edge_case_ids():
    """Generate synthetic IDs from every short sequence of characters special to CSV readers."""
    characters = [
        '"',
        ",",
        "\\",
        "#",
        " ",
        "\0",
        "\x1f",
        "\N{BOM}",
        "\N{LINE SEPARATOR}",
        "a",
    ]
    return [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]


def test_csv_round_trips_edge_case_ids_and_numbers(spark, tmp_path):
    numbers = cycle([math.inf, -math.inf, 5e-324, 0.1 + 0.2, None])
    rows = [
        (text, number, text)
        for text, number in zip(_generate_csv_edge_case_ids(), numbers, strict=False)
    ]
    df = create_dataframe(spark, rows, "first string, number double, last string")
    write_csv(df, str(tmp_path / "export"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "export"), df.schema), rows, tolerance=0
    )


def test_matrix_round_trips_edge_case_ids(spark, tmp_path):
    ids = [*_generate_csv_edge_case_ids(), "\r", "\n", "a\rb", "\r\n", "\t"]
    scores_by_run = {run: {"t": 0.5} for run in ids[:30] + ids[-5:]} | {
        "all": dict.fromkeys(ids, 0.25)
    }
    scores_df = make_scores_df(spark, {"P@1": scores_by_run})
    write_score_matrices(scores_df, str(tmp_path / "m"))
    assert_same_rows(read_score_matrices(spark, str(tmp_path)), scores_df, tolerance=0)


def test_matrix_is_sorted_and_overall_means_ignore_empty_cells(spark, tmp_path):
    scores_by_run = {"b.1": {"9": 0.25, "10": 1.0}, "C": {"9": 0.75}}
    write_score_matrices(
        make_scores_df(spark, {"P@10": scores_by_run}), str(tmp_path / "m")
    )
    assert read_csv_rows(tmp_path / "m/family=P/depth=10") == [
        ["topic_id", "C", "b.1", "Overall"],
        ["10", "", "1.0", "1.0"],
        ["9", "0.75", "0.25", "0.5"],
        ["Overall", "0.75", "0.625", "0.75"],
    ]


def test_paginated_matrix_round_trips_edge_case_ids(spark, odd_campaign, tmp_path):
    scores_df = make_scores_df(spark, {"nDCG@50": odd_campaign.scores["nDCG@50"]})
    write_score_matrices(scores_df, str(tmp_path / "m"), rows_per_page=2)
    assert len(list(tmp_path.rglob("part-*.csv"))) > 10
    assert_same_rows(read_score_matrices(spark, str(tmp_path)), scores_df, tolerance=0)


def test_rerun_replaces_all_matrices(spark, tmp_path):
    save_matrices(make_scores_df(spark, {"P@1": {"old": {"t": 1}}}), str(tmp_path))
    new_scores_df = make_scores_df(spark, {"P@5": {"new": {"t": 0.2}}})
    save_matrices(new_scores_df, str(tmp_path))
    assert_same_rows(read_score_matrices(spark, str(tmp_path)), new_scores_df)


def test_reads_matrices_from_external_tools(spark, tmp_path):
    write_files(tmp_path, {"summary.csv": "run,mean\na,1\n"})
    with pytest.raises(ValidationError, match="no score matrices"):
        read_score_matrices(spark, str(tmp_path))
    matrix_csv = "query,a,b,Overall\r\n401,0.5,n/a,0.5\r\n402,, 1e-1,0.1\r\nOverall,0.5,0.1,0.3\r\n"
    write_files(tmp_path / "scores", {"precision_at_10_matrix.csv": matrix_csv})
    assert_same_rows(
        read_score_matrices(spark, str(tmp_path)),
        [("a", "401", "P@10", 0.5), ("b", "402", "P@10", 0.1)],
    )
