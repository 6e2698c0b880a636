"""Validation checks that runs must pass before they are exported or scored.

Checks return a DataFrame of violations (``check_name``, ``subject``, ``found``), so all problems
can be reported at once. ``raise_on_violations`` raises an error if that DataFrame is not empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.errors import ValidationError
from rankgauge.operators.completeness import (
    MIN_DOCS,
    find_incomplete_runs,
    find_unexpected_topics,
)
from rankgauge.workspace import new_scratch_path

# Maps each check to its error message and the unit of its ``found`` count, in reporting order.
_CHECKS = {
    "unknown_topic": ("Runs answer topics that nobody judged", "rows"),
    "backup_unmapped": ("Noisy runs have no backup configured", None),
    "backup_missing": ("Backup files are not in the run folder", None),
    "backup_empty": ("Backup files hold no results", None),
    "backup_not_one_run": ("Backup files do not hold exactly one run", None),
    "backup_unknown_topics": ("Backup files answer topics that nobody judged", None),
    "backup_incomplete": ("Backup files are incomplete themselves", None),
    "incomplete_run": ("Runs are incomplete", "short topics"),
    "system_count": ("The number of systems is not the expected one", "systems"),
}

# Maximum number of violations listed in an error message. The saved table contains all of them.
_MAX_REPORTED_VIOLATIONS = 50


def to_violations(
    df: DataFrame, check: Column, subject: Column, found: Column | None = None
) -> DataFrame:
    """Convert each row of ``df`` to a violation record."""
    count = F.lit(None) if found is None else found
    return df.select(
        check.alias("check_name"),
        subject.alias("subject"),
        count.cast("long").alias("found"),
    )


def find_topic_violations(sizes: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one violation per topic that appears in the runs but not in ``topics``."""
    unexpected = find_unexpected_topics(sizes, topics)
    return to_violations(
        unexpected, F.lit("unknown_topic"), F.col("topic_id"), F.col("n_rows")
    )


def find_system_violations(
    sizes: DataFrame,
    topics: DataFrame,
    min_docs: int = MIN_DOCS,
    expected_systems: int | None = None,
) -> DataFrame:
    """Return one violation per incomplete run.

    Adds another if ``expected_systems`` is set and differs from the actual system count.
    """
    incomplete = to_violations(
        find_incomplete_runs(sizes, topics, min_docs),
        F.lit("incomplete_run"),
        F.col("run_id"),
        F.col("topics_missing_docs"),
    )
    if expected_systems is None:
        return incomplete
    n_systems = F.col("n_systems")
    system_count = sizes.agg(F.count_distinct("run_id").alias("n_systems"))
    count_mismatch = system_count.where(n_systems != expected_systems)
    return incomplete.union(
        to_violations(count_mismatch, F.lit("system_count"), F.lit("all"), n_systems)
    )


def find_run_violations(
    sizes: DataFrame,
    topics: DataFrame,
    min_docs: int = MIN_DOCS,
    expected_systems: int | None = None,
) -> DataFrame:
    """Return all topic-level and system-level violations."""
    system_violations = find_system_violations(
        sizes, topics, min_docs, expected_systems
    )
    return find_topic_violations(sizes, topics).union(system_violations)


def sort_violations(violations: DataFrame) -> DataFrame:
    """Sort violations by the reporting order of their check, then by subject."""
    priority = F.array_position(F.lit(list(_CHECKS)), F.col("check_name"))
    return violations.orderBy(priority, "subject")


def raise_on_violations(violations: DataFrame) -> None:
    """Raise ``ValidationError`` for the first failed check, if any.

    All violations are first sorted and written to a new table in the shared scratch folder. The
    error carries the path of that table.
    """
    if violations.isEmpty():
        return
    spark = violations.sparkSession
    violations_path = new_scratch_path(spark, "violations")
    sort_violations(violations).write.parquet(violations_path)
    stored = spark.read.parquet(violations_path)
    top_violations = sort_violations(stored).take(_MAX_REPORTED_VIOLATIONS)
    check = top_violations[0].check_name
    message, unit = _CHECKS[check]
    reported = [row for row in top_violations if row.check_name == check]
    total = stored.where(F.col("check_name") == check).count()
    details = ", ".join(
        f"{row.subject} ({row.found} {unit})" if unit else row.subject
        for row in reported
    )
    suffix = (
        f" and more; all {total} are in {violations_path}"
        if total > len(reported)
        else ""
    )
    subjects = [row.subject for row in reported]
    raise ValidationError(
        check, f"{message}: {details}{suffix}", subjects, total, violations_path
    )
