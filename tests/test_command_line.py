"""End-to-end CLI tests, from input text files to published reports."""

import random
import re
from pathlib import Path

import pytest

from rankgauge.cli import main
from rankgauge.commands import ALL_COMMANDS
from rankgauge.queries.catalog import all_queries
from tests.support.builders import read_csv_rows, write_files

TOPICS = range(401, 409)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Create a run directory and a qrels file where the runs rank ``best`` > ``fair`` > ``poor``."""
    campaign_dir = tmp_path_factory.mktemp("campaign")
    rng = random.Random(1)
    run_files = {
        f"input.{run}": "".join(
            f"{topic} Q0 d{n} {n} {rng.random() + relevance_boost * (n < 3)} {run}\n"
            for topic in TOPICS
            for n in range(12)
        )
        for run, relevance_boost in [("best", 1), ("fair", 0.2), ("poor", -1)]
    }
    judgments = "".join(
        f"{topic} 0 d{n} {int(n < 3)}\n" for topic in TOPICS for n in range(6)
    )
    write_files(campaign_dir, {"qrels": judgments})
    return [write_files(campaign_dir / "runs", run_files), str(campaign_dir / "qrels")]


@pytest.fixture
def published(spark, capsys):
    """Provide a function that runs a CLI command and returns the output directory it prints."""

    def run_command(*args):
        assert main(list(map(str, args)), spark) == 0
        return Path(capsys.readouterr().out.splitlines()[0].removeprefix("Published "))

    return run_command


def test_evaluate_then_significance_from_saved_matrices(
    published, inputs, tmp_path, caplog
):
    report_dir = published("evaluate", *inputs, tmp_path / "scores", "--depths", 3)
    assert "24 rankings have fewer than 1000 results" in caplog.text
    for family in ("P", "MAP", "nDCG"):
        header, *_, overall_row = read_csv_rows(
            report_dir / f"matrices/family={family}/depth=3"
        )
        summary = read_csv_rows(report_dir / f"summaries/{family}.csv")[1:]
        assert header[1:-1] == [row[0] for row in summary] == ["best", "fair", "poor"]
        assert [float(row[-1]) for row in summary] == pytest.approx(
            list(map(float, overall_row[1:-1]))
        )
    _, *grades = read_csv_rows(report_dir / "diagnostics/grades.csv")
    assert grades == [["0", "216", "144"], ["1", "72", "0"]]
    exported_rows = read_csv_rows(next(report_dir.glob("clean_runs_*.csv")))[1:]
    assert [int(row[2]) for row in exported_rows] == list(range(1, 13)) * 24

    significance_dir = published(
        "significance-from-matrices", tmp_path / "scores", tmp_path / "tests"
    )
    assert len(read_csv_rows(significance_dir / "pair_tests.csv")) == 1 + 3 * 3
    assert len(list(significance_dir.glob("p_values/metric=*/test=*"))) == 3 * 2


def test_scoreboard(published, inputs, tmp_path):
    report_dir = published("scoreboard", *inputs, tmp_path, "--depths", 1, 3)
    scoreboard = read_csv_rows(report_dir / "scoreboard.csv")
    assert scoreboard[:2] == [
        ["run_id", "p_at_1", "p_at_3", "mean_ap", "place"],
        ["best", "1.0", "1.0", "1.0", "1"],
    ]
    assert len(read_csv_rows(report_dir / "precision_by_topic.csv")) == 1 + 24
    exported_rows = read_csv_rows(next(report_dir.glob("clean_runs_*.csv")))
    assert exported_rows[1][:5] == ["best", "401", "1", "d0", "0.0"]


def test_correlate(published, inputs, tmp_path):
    report_dir = published("correlate", *inputs, tmp_path, "--depths", 3, 12)
    labels = ["P@3", "P@12", "MAP@3", "MAP@12", "nDCG@3", "nDCG@12"]
    header, first_row, *_ = read_csv_rows(
        report_dir / "all_metrics/measure=kendall_tau"
    )
    assert (header, first_row) == (
        ["metric", *labels],
        ["P@3", "1.0", "", *["1.0"] * 4],
    )
    assert read_csv_rows(report_dir / "across_depths/family=MAP/measure=spearman") == [
        ["depth", "3", "12"],
        ["3", "1.0", "1.0"],
        ["12", "1.0", "1.0"],
    ]
    comparisons = [row[0] for row in read_csv_rows(report_dir / "same_depth.csv")[1:4]]
    assert comparisons == ["P@3 vs MAP@3", "P@3 vs nDCG@3", "MAP@3 vs nDCG@3"]


def test_significance(published, inputs, tmp_path):
    report_dir = published(
        "significance", *inputs, tmp_path, "--depths", 12, "--focus", "MAP@12"
    )
    assert read_csv_rows(report_dir / "significance_summary.csv")[1:3] == [
        ["P@12", "3", "0", "0.0", "0", "0.0"],
        ["MAP@12", "3", "3", "100.0", "3", "100.0"],
    ]
    header, best_row, *_ = read_csv_rows(
        report_dir / "p_values/metric=MAP@12/test=wilcoxon"
    )
    assert (header, best_row[1], best_row[3]) == (
        ["run_id", "best", "fair", "poor"],
        "1.0",
        "0.007812",
    )
    assert len(read_csv_rows(report_dir / "significant_pairs.csv")) == 1 + 6
    assert float(read_csv_rows(report_dir / "bonferroni_counts.csv")[1][2]) == 0.05 / 3


def test_load_assigns_line_numbers(spark, published, inputs, tmp_path):
    output_dir = published("load", inputs[0], tmp_path, "--pattern", "*.best")
    runs_df = spark.read.parquet(str(output_dir / "runs.parquet"))
    assert sorted(row.line_no for row in runs_df.collect()) == list(range(1, 97))


def test_query_runs_by_name(spark, published, sample_campaign, tmp_path):
    output_dir = published(
        "query", "null_profile", sample_campaign.folder, "--save", tmp_path
    )
    assert spark.read.parquet(str(output_dir / "null_profile.parquet")).count() == 6


def test_trained_model_predicts_difficulty_of_unjudged_topics(
    spark, published, odd_campaign, tmp_path
):
    published("learn", "difficulty", odd_campaign.folder, tmp_path / "model")
    runs_path = f"{odd_campaign.folder}/runs.parquet"
    output_dir = published(
        "rate-topics", tmp_path / "model", runs_path, tmp_path / "rated"
    )
    predictions = dict(
        spark.read.parquet(str(output_dir / "difficulty.parquet")).collect()
    )
    assert 0 <= predictions["lonely"] <= 1


def test_stream_processes_backlog_and_prints_table(
    spark, odd_campaign, tmp_path, capsys
):
    command = [
        "stream",
        "feed-health",
        odd_campaign.folder,
        str(tmp_path),
        "--batch-bytes",
        "1",
    ]
    assert main(command, spark) == 0
    assert "2024-03-10" in capsys.readouterr().out


def test_failed_check_returns_nonzero_exit_code(spark, inputs, tmp_path, caplog):
    assert main(["validate", *inputs, "--strict", "--min-docs", "12"], spark) == 0
    assert (
        main(["clean", *inputs, str(tmp_path / "out"), "--backup", "best=lost"], spark)
        == 1
    )
    assert "Noisy runs have no backup configured: fair, poor" in caplog.text
    assert main(["rerank", str(tmp_path / "absent"), str(tmp_path / "out")], spark) == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "option", [["--alpha", "5"], ["--depths", "0"], ["--focus", "MAP"]]
)
def test_rejects_invalid_options(option):
    with pytest.raises(SystemExit, match="2"):
        main(["significance", "runs", "qrels", "out", *option])


def test_every_command_and_query_is_documented():
    repo_root = Path(__file__).parents[1]
    readme = (repo_root / "README.md").read_text()
    query_docs = (repo_root / "docs/queries.md").read_text()
    assert all(
        f"`{command.__name__.replace('_', '-')}`" in readme for command in ALL_COMMANDS
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(all_queries())
