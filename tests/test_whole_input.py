"""Check for data loss with mismatched types, malformed files, long lists and empty columns.

All input files, including the malformed ones, are synthetic.
"""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rankgauge import schema
from rankgauge.operators.ranking_analysis import score_without_depth
from rankgauge.plans.comparison import significance_from_matrices
from rankgauge.plans.exporting import export_campaign
from rankgauge.plans.intake import load_results
from rankgauge.queries.effectiveness import leaderboard
from rankgauge.sources.run_files import RunFolder
from rankgauge.sources.tables import CampaignTables, conform_to_schema
from rankgauge.workspace import create_dataframe
from tests.support.builders import (
    read_csv_rows,
    make_qrels_df,
    make_runs_df,
    write_files,
)
from tests.support.compare import assert_same_rows


def test_conform_to_schema_casts_mismatched_types(spark):
    grades = {
        "2": 2,
        "2.0": 2,
        " 1.5\t": 1,
        "-1.7": -1,
        "x": 0,
        "1d": 0,
        "3e9": 0,
        None: None,
    }
    rows = [(text, 7, 401, True) for text in grades]
    df = create_dataframe(
        spark, rows, "relevance string, doc_id long, topic_id int, extra boolean"
    )
    assert_same_rows(
        conform_to_schema(df, schema.QRELS_SCHEMA),
        [("401", "7", n) for n in grades.values()],
    )

    rows = [(401.0, 7.5, 1.9), (None, 12345678.0, float("nan"))]
    df = create_dataframe(
        spark, rows, "topic_id double, doc_id double, relevance double"
    )
    assert_same_rows(
        conform_to_schema(df, schema.QRELS_SCHEMA),
        [("401", "7.5", 1), (None, "12345678", 0)],
    )


def test_leaderboard_is_unchanged_by_integer_topics_and_string_grades(
    spark, odd_campaign, tmp_path
):
    cast_exprs = {"topic_id": "int(topic_id)", "relevance": "concat(relevance, '.5')"}
    for name in ("runs", "qrels"):
        df = (
            CampaignTables(spark, odd_campaign.folder)
            .read(name)
            .where("topic_id RLIKE '^4[0-9]+$'")
        )
        df.write.parquet(f"{tmp_path}/usual/{name}.parquet")
        cast_columns = {
            column: F.expr(cast_exprs.get(column, column)) for column in df.columns
        }
        df.withColumns(cast_columns).write.parquet(f"{tmp_path}/other/{name}.parquet")
    expected = leaderboard(spark, f"{tmp_path}/usual").collect()
    assert max(row.mean_ap for row in expected) > 0
    assert_same_rows(leaderboard(spark, f"{tmp_path}/other"), expected)


def test_logs_warning_for_each_malformed_or_empty_file(spark, tmp_path, caplog):
    files = {f"input.{n}": "401 Q0 d 1 many a" if n % 2 else "" for n in range(70)}
    load_results(RunFolder.open(spark, write_files(tmp_path, files)))
    assert sum(record.levelname == "WARNING" for record in caplog.records) == 70


def test_pairwise_results_include_system_without_scores(spark, tmp_path):
    matrix_csv = "topic,a,b,c\n401,0.1,0.3,\n402,0.2,0.5,x\n"
    input_dir = write_files(tmp_path / "in", {"MAP_at_10.csv": matrix_csv})
    report = significance_from_matrices(spark, input_dir, str(tmp_path / "out"))
    undefined_stats = (0, None, None, False, None, None, False)
    assert_same_rows(
        report.table.where("run_b = 'c'"),
        [("MAP@10", run, "c", *undefined_stats) for run in "ab"],
    )
    for test in ("t", "wilcoxon"):
        header, *rows = read_csv_rows(
            next(Path(report.folder).glob(f"p_values/*/test={test}"))
        )
        assert header[1:] == [row[0] for row in rows] == ["a", "b", "c"]


def test_depth_free_metrics_do_not_count_duplicate_hits_or_negative_grades(spark):
    runs_df = make_runs_df(
        spark, {("r", "t"): ["junk", "hit", "hit", "miss", "miss", "late"]}
    )
    grades = {"junk": -1, "hit": 1, "late": 2, "unseen": 1, "miss": 0, "other": 0}
    expected_bpref = (1 + (1 - 1 / 2)) / 3
    scores_df = score_without_depth(runs_df, make_qrels_df(spark, {"t": grades}))
    assert_same_rows(scores_df, [("r", "t", 1 / 2, 1 / 3, expected_bpref)])


def test_export_writes_or_quarantines_every_row(spark, tmp_path):
    rankings = {
        ("a/1", "402"): "x",
        ("a/1", "401"): ["y", "", "z"],
        ("A 1", "401"): "y",
    }
    runs_df = make_runs_df(spark, rankings | {("a_1", "401"): "x"})
    exported = export_campaign(
        runs_df, make_qrels_df(spark, {"401": {"y": None, None: 1}}), str(tmp_path)
    )
    file_contents = sorted(
        file.read_text() for file in Path(exported.folder).glob("runs/input.*")
    )
    assert file_contents == [
        "401 Q0 x 1 -1.0 a_1\n",
        "401 Q0 y 1 -1.0 a/1\n401 Q0 z 2 -3.0 a/1\n402 Q0 x 1 -1.0 a/1\n",
    ]
    assert_same_rows(
        spark.read.parquet(f"{exported.folder}/quarantine.parquet").select(
            "table", "reason"
        ),
        [
            ("runs", "empty_doc_id"),
            ("runs", "space_in_run_id"),
            ("qrels", "missing_doc_id"),
        ],
    )
    assert exported.table.count() == 5
