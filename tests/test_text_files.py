"""Tests for parsing run and qrels text files. The malformed lines are synthetic."""

import gzip
import math

import pytest
from pyspark.sql import functions as F

from rankgauge.errors import ValidationError
from rankgauge.functions.text import is_topic_number, matches_glob, to_grade, to_number
from rankgauge.plans.intake import load_results
from rankgauge.sources.qrels_file import read_qrels
from rankgauge.sources.run_files import RunFolder
from rankgauge.sources.text_files import read_lines
from rankgauge.workspace import create_dataframe
from tests.support.builders import settings, write_files
from tests.support.campaigns import write_table
from tests.support.compare import assert_same_rows, collect_rows


def _evaluate_expression(spark, column_fn, texts):
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def test_to_number_parses_only_decimal_numbers_and_infinities(spark):
    expected = {".5": 0.5, "7.": 7.0, "1E1": 10.0, "-2e-1": -0.2, "+INF": math.inf}
    expected |= {"-Infinity": -math.inf}
    expected |= dict.fromkeys(
        ["nan", "1d", "1f", "1,5", "0x1p3", "1_0", "e5", "", "1\n", None]
    )
    assert _evaluate_expression(spark, to_number, expected) == expected


def test_to_grade_truncates_toward_zero_and_defaults_to_zero(spark):
    expected = {"3": 3, "1.5": 1, "-1.7": -1, "2e0": 2, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["x", "nan", "inf", "2147483648", None], 0)
    assert _evaluate_expression(spark, to_grade, expected) == expected


def test_is_topic_number_checks_lower_and_upper_bounds(spark):
    expected = dict.fromkeys(["401", "450"], True)
    expected |= dict.fromkeys(
        ["400", "451", "4010", "45", "0402", "402x", "402\n", None], False
    )
    assert (
        _evaluate_expression(
            spark, lambda text: is_topic_number(text, 401, 450), expected
        )
        == expected
    )


def test_matches_glob_treats_only_star_and_question_mark_as_wildcards(spark):
    expected = {
        "a_%1.x": True,
        "a_%1.": True,
        "ab%1.x": False,
        "a_b1.x": False,
        "A_%1.x": False,
    }
    assert (
        _evaluate_expression(spark, lambda text: matches_glob(text, "a_%?.*"), expected)
        == expected
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    texts = {name: "".join(f"{n}\n" for n in range(1, 1500)) for name in "ab"}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        lines_df = read_lines(spark, write_files(tmp_path, texts), numbered=True)
    assert_same_rows(
        lines_df, [(name, n, str(n)) for name in "ab" for n in range(1, 1500)]
    )


@pytest.mark.parametrize(
    ("texts", "check"),
    [
        ({}, "no_files"),
        ({"other": "401"}, "no_files"),
        ({"input.a": " \n"}, "no_results"),
    ],
)
def test_load_results_raises_on_missing_or_empty_input(spark, tmp_path, texts, check):
    with pytest.raises(ValidationError) as exc_info:
        load_results(RunFolder.open(spark, write_files(tmp_path, texts)).matching())
    assert exc_info.value.check == check


def test_read_qrels_reads_file_by_path(spark, tmp_path):
    write_files(
        tmp_path, {"qrels": "0401 0 NA 2\n\n402 0\n403 0 d 1 extra\n", "blank": "\n"}
    )
    qrels_df = read_qrels(spark, str(tmp_path / "qrels"), numbered=True)
    assert_same_rows(qrels_df, [(1, "0401", "NA", 2), (3, "402", None, 0)])
    with pytest.raises(ValidationError, match="no topic"):
        read_qrels(spark, str(tmp_path / "blank"))
    with pytest.raises(FileNotFoundError):
        read_qrels(spark, str(tmp_path / "absent"))
