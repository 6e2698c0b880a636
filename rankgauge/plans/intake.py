"""Ingestion step for all jobs on run files: parse the files once and report data quality issues."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.errors import ValidationError
from rankgauge.operators.audit import rows_per_file, with_skipped_files
from rankgauge.operators.completeness import FULL_DEPTH
from rankgauge.operators.profiling import profile_files_and_rankings
from rankgauge.operators.skew import find_hot_keys_from_counts
from rankgauge.schema import RANKING_KEY, RESULT_COLUMNS
from rankgauge.sources.reports import ReportWriter, write_csv
from rankgauge.sources.run_files import RunFolder
from rankgauge.workspace import create_dataframe, materialize

logger = logging.getLogger(__name__)


def load_results(folder: RunFolder) -> DataFrame:
    """Parse and materialize run files, logging a warning for each skipped or malformed file.

    Raises ``ValidationError`` if no files match or no rows are loaded.
    """
    results = materialize(folder.results())
    _check_files(rows_per_file(results, folder.files))
    return results


@dataclass(frozen=True)
class Intake:
    """A run folder's materialized ``results``, with statistics on ``files`` and ``rankings``."""

    results: DataFrame
    files: DataFrame
    rankings: DataFrame

    @classmethod
    def load(cls, folder: RunFolder) -> "Intake":
        """Load results like ``load_results``, computing all diagnostics in a single aggregation."""
        results = materialize(folder.results())
        profile = materialize(profile_files_and_rankings(results))
        is_file = F.isnotnull("file_name")
        counts = profile.where(is_file).select(
            "file_name", F.col("doc_count").alias("rows_loaded"), "invalid_numbers"
        )
        files = with_skipped_files(counts, folder.files)
        _check_files(files)
        return cls(
            results, files, profile.where(~is_file).drop("file_name", "invalid_numbers")
        )

    def hot_rankings(self) -> list[int]:
        return find_hot_keys_from_counts(
            self.rankings, F.col("doc_count"), RANKING_KEY
        )[0]

    def add_diagnostics(
        self, report: ReportWriter, full_depth: int = FULL_DEPTH
    ) -> None:
        """Add file and ranking statistics to a report and log the totals.

        Missing values, duplicate documents and short rankings log warnings but never fail the job.
        """
        report.csv("diagnostics/files", self.files, ["file_name"])
        report.add(
            "diagnostics",
            lambda path: _write_ranking_diagnostics(self.rankings, path, full_depth),
        )


def _check_files(files: DataFrame) -> None:
    """Raise if nothing was loaded, and warn about files that were skipped or have invalid numbers.

    Rows are streamed to the driver so that every affected file is logged, however many there are.
    """
    rollup_rows = (
        files.rollup("file_name")
        .agg(
            F.sum("rows_loaded").alias("loaded"),
            F.sum("invalid_numbers").alias("invalid"),
        )
        .where(F.isnull("file_name") | (F.col("loaded") == 0) | (F.col("invalid") > 0))
        .orderBy(F.asc_nulls_first("file_name"))
        .toLocalIterator()
    )
    grand_total = next(rollup_rows, None)
    if grand_total is None:
        raise ValidationError("no_files", "No run file matches")
    if grand_total.loaded == 0:
        raise ValidationError("no_results", "None of the run files holds a result")
    n_bad_files = 0
    for file in rollup_rows:
        n_bad_files += 1
        if file.loaded == 0:
            logger.warning("Skipped %s, which holds no result", file.file_name)
        else:
            logger.warning(
                "%s has %d rows with invalid numbers", file.file_name, file.invalid
            )
    if n_bad_files:
        logger.info(
            "In all, %d files were skipped or have invalid numbers", n_bad_files
        )


def _write_ranking_diagnostics(
    rankings: DataFrame, folder: str, full_depth: int
) -> None:
    rankings = rankings.withColumn(
        "is_short", F.col("n_valid").between(1, full_depth - 1)
    )
    missing_count_cols = [f"missing_{name}" for name in RESULT_COLUMNS]
    totals = (
        rankings.agg(
            F.sum("doc_count").alias("rows"),
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct("topic_id").alias("topics"),
            *[F.sum(name).alias(name) for name in missing_count_cols],
            F.sum("n_repeats").alias("repeated_documents"),
            F.count_if("is_short").alias("short_rankings"),
        )
        .fillna(0)
        .first()
    )
    logger.info(
        "Loaded %d rows of %d runs on %d topics",
        totals.rows,
        totals.runs,
        totals.topics,
    )
    issue_counts = {
        "values are missing": sum(totals[name] for name in missing_count_cols),
        "rows repeat a document within their ranking": totals.repeated_documents,
        f"rankings have fewer than {full_depth} results": totals.short_rankings,
    }
    for issue, count in issue_counts.items():
        if count:
            logger.warning("%d %s; see %s/rankings.csv", count, issue, folder)
    summary = create_dataframe(
        rankings.sparkSession, totals.asDict().items(), "what string, n long"
    )
    write_csv(summary.coalesce(1), f"{folder}/totals.csv", ["what"])
    write_csv(rankings, f"{folder}/rankings.csv", RANKING_KEY)
