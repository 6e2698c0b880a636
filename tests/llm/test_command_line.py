"""Tests for the command-line interface to the corpus jobs."""

import pytest

from rankgauge.llm import queries
from rankgauge.llm.command_line import main
from rankgauge.sources.versions import resolve_current_version_path


def test_job_publishes_full_result(spark, sample, tmp_path):
    main(queries.ALL_QUERIES, ["personal_data_spans", sample, str(tmp_path)], spark)
    result = spark.read.parquet(
        f"{resolve_current_version_path(spark, str(tmp_path))}/result.parquet"
    )
    assert result.count() == queries.read_table(spark, sample, "documents").count()


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(queries.ALL_QUERIES, ["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in queries.ALL_QUERIES)
