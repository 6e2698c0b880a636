"""Tests for run file repair and validation, using a completeness threshold of three results."""

import re
from pathlib import Path

import pytest

from rankgauge import schema
from rankgauge.errors import ValidationError
from rankgauge.operators.completeness import find_incomplete_runs
from rankgauge.operators.repair import plan_repair
from rankgauge.operators.validation import raise_on_violations, find_run_violations
from rankgauge.queries.profiles import unknown_topics
from rankgauge.workspace import create_dataframe
from tests.support.builders import make_run_text
from tests.support.compare import assert_same_rows, collect_rows

COMPLETE_TOPIC_COUNTS = {401: 3, 402: 3}
GOOD_AND_NOISY_FILES = {
    "input.good": make_run_text("good", COMPLETE_TOPIC_COUNTS),
    "input.noisy": make_run_text("noisy", {402: 3}),
}


def test_repair_assigns_backups_in_run_id_order(spark):
    backups = [
        ("thin", "x", "incomplete", "incomplete"),
        ("full", "x", "ok", "added"),
        ("thin", "x", "incomplete", "already_present"),
        ("copy", "x", "ok", "already_present"),
        ("stray", "x", "unknown_topics", "unknown_topics"),
        ("part", "kept", "incomplete", "already_present"),
        ("mixed", None, "not_one_run", "not_one_run"),
        ("resent", "run0", "ok", "added"),
    ]
    expected = [(f"run{n}", *backup[:2], backup[3]) for n, backup in enumerate(backups)]
    replacements_df = create_dataframe(
        spark, [row[:2] for row in expected], schema.REPLACEMENTS_SCHEMA
    )
    noisy_runs_df = replacements_df.select("run_id")
    loaded_runs_df = noisy_runs_df.union(
        create_dataframe(spark, [("kept",)], "run_id string")
    )
    backup_checks_df = create_dataframe(
        spark,
        {row[:3] for row in backups},
        "backup_file string, backup_run_id string, verdict string",
    )
    assert_same_rows(
        plan_repair(loaded_runs_df, noisy_runs_df, replacements_df, backup_checks_df),
        expected,
    )


def _make_sizes_df(spark, rows):
    return create_dataframe(
        spark, rows, "run_id string, topic_id string, doc_count long"
    )


def test_strict_validation_raises_on_first_failed_check(spark):
    topics_df = create_dataframe(spark, [("401",), ("402",)], "topic_id string")
    valid_rows = [("a", "401", 3), ("a", "402", 3)]

    def validate(rows, expected_systems):
        raise_on_violations(
            find_run_violations(
                _make_sizes_df(spark, rows), topics_df, 3, expected_systems
            )
        )

    validate(valid_rows, 1)
    with pytest.raises(
        ValidationError, match=r"nobody judged: 1000 \(1 rows\), 999 \(2 rows\)$"
    ):
        validate([*valid_rows, ("b", "999", 2), (None, "1000", 1)], 5)
    with pytest.raises(ValidationError, match=r"incomplete: b \(1 short topics\)$"):
        validate([*valid_rows, ("b", "401", 3)], 5)
    with pytest.raises(ValidationError, match="number of systems"):
        validate(valid_rows, 5)


def test_unknown_topics_raises_in_strict_mode(spark, odd_campaign):
    with pytest.raises(ValidationError) as exc_info:
        unknown_topics(spark, odd_campaign.folder, strict=True)
    assert exc_info.value.offenders == ("NA", "lonely")


def test_completeness_checks_only_submitted_topics_by_default(spark):
    sizes_df = _make_sizes_df(
        spark, [("a", "401", 3), ("b", "401", 1), ("b", "402", 4)]
    )
    assert collect_rows(find_incomplete_runs(sizes_df, min_docs=3)) == [
        ("b", 2.5, 1, 1)
    ]
