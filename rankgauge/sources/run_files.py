"""Read run files: one result per line as ``topic Q0 document rank score run``, with no header."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.functions.text import split_fields, matches_glob, to_number
from rankgauge.operators.skew import filter_by_values
from rankgauge.schema import RESULT_COLUMNS
from rankgauge.sources.text_files import list_files, read_intact_files, read_lines

RUN_FIELD_COUNT = 6
SUBMITTED_RUN_PATTERN = "input.*"


def file_name_matches(pattern: str = SUBMITTED_RUN_PATTERN) -> Column:
    """Return whether ``file_name`` matches a glob pattern. The default matches submitted runs."""
    return matches_glob(F.col("file_name"), pattern)


def split_run_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the five result fields, which are null if missing or unparseable.

    IDs are preserved verbatim: there is no quoting, and ``NA`` and ``null`` are ordinary IDs.
    """
    return lines.withColumn("fields", split_fields(F.col("line_text"))).select(
        *lines.columns,
        F.size("fields").alias("n_fields"),
        F.get("fields", 0).alias("topic_id"),
        F.get("fields", 2).alias("doc_id"),
        to_number(F.get("fields", 3)).alias("submitted_rank"),
        to_number(F.get("fields", 4)).alias("score"),
        F.get("fields", 5).alias("run_id"),
    )


def is_loadable_line() -> Column:
    """Return a predicate that excludes blank lines and lines with too many fields."""
    return F.col("n_fields").between(1, RUN_FIELD_COUNT)


@dataclass(frozen=True)
class RunFolder:
    """The file listing and lines of a folder of run files, backed by text files or tables."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        *,
        only: Column | None = None,
        numbered: bool = False,
        skip_corrupt: bool = False,
    ) -> RunFolder:
        """Open a folder of text files, or a single file. See ``read_lines`` for the options.

        ``skip_corrupt`` is intended for audits; see ``read_intact_files`` for its behaviour.
        """
        files = list_files(spark, path, hidden=skip_corrupt)
        if skip_corrupt:
            lines = read_intact_files(spark, path, only)
        else:
            lines = read_lines(spark, path, only=only, numbered=numbered)
        return cls(files if only is None else files.where(only), lines)

    def matching(self, pattern: str = SUBMITTED_RUN_PATTERN) -> RunFolder:
        """Filter files by a glob pattern on their name. The default matches submitted runs."""
        return self.where(file_name_matches(pattern))

    def where(self, condition: Column) -> RunFolder:
        """Filter files by a condition on ``file_name``."""
        return RunFolder(self.files.where(condition), self.lines.where(condition))

    def listed_in(self, file_names: DataFrame) -> RunFolder:
        """Keep only the files whose ``file_name`` appears in ``file_names``."""
        files = self.files.join(file_names, "file_name", "left_semi")
        return RunFolder(files, filter_by_values(self.lines, file_names))

    def results(self) -> DataFrame:
        """Return one typed row per loadable line. A malformed line never affects other lines."""
        loadable_lines = split_run_lines(self.lines).where(is_loadable_line())
        return loadable_lines.select("file_name", "line_no", *RESULT_COLUMNS)
