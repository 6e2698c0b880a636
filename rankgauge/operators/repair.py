"""Replace noisy runs with their configured backups.

A noisy run is removed entirely. Its backup is added at most once, under the run id in the backup
file, so the number of systems can decrease. All decisions use aggregated counts; the result rows
themselves are only filtered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.operators.completeness import MIN_DOCS
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.operators.validation import to_violations
from rankgauge.schema import RANKING_KEY

_SUCCESS_OUTCOMES = ["added", "already_present"]


def build_file_inventory(results: DataFrame) -> DataFrame:
    """Compute ``doc_count`` per file, run and topic."""
    return results.groupBy("file_name", *RANKING_KEY).agg(
        F.count("*").alias("doc_count")
    )


def get_backup_files(replacements: DataFrame) -> DataFrame:
    """Return the distinct ``file_name`` values of the configured backups."""
    return replacements.select(F.col("backup_file").alias("file_name")).distinct()


def check_backups(
    backups: DataFrame,
    inventory: DataFrame,
    listing: DataFrame,
    topics: DataFrame,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Check that each file in ``backups`` is in the directory ``listing`` and has one valid run.

    ``verdict`` is the first match among ``missing``, ``empty``, ``not_one_run``,
    ``unknown_topics``, ``incomplete`` and ``ok``. For the last three, ``backup_run_id`` is the
    file's run id; otherwise it is null.
    """
    file_stats = inventory.groupBy("file_name").agg(
        F.sum("doc_count").alias("n_rows"),
        F.count_distinct("run_id").alias("n_runs"),
        F.bool_or(F.isnull("run_id")).alias("has_unnamed_rows"),
        F.max("run_id").alias("run_id"),
    )
    coverage = (
        inventory.groupBy("file_name", "topic_id")
        .agg(F.sum("doc_count").alias("doc_count"))
        .join(topics.withColumn("expected", F.lit(True)), "topic_id", "left")
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("expected")).alias("unknown_topics"),
            F.count_if(F.col("expected") & (F.col("doc_count") >= min_docs)).alias(
                "n_complete"
            ),
        )
    )
    file_error = (
        F.when(F.isnull("listed"), "missing")
        .when(F.col("n_rows") == 0, "empty")
        .when((F.col("n_runs") != 1) | F.col("has_unnamed_rows"), "not_one_run")
    )
    coverage_status = (
        F.when(F.col("unknown_topics") > 0, "unknown_topics")
        .when(F.col("short_topics") > 0, "incomplete")
        .otherwise("ok")
    )
    return (
        backups.join(
            listing.select("file_name", F.lit(True).alias("listed")),
            "file_name",
            "left",
        )
        .join(file_stats, "file_name", "left")
        .join(coverage, "file_name", "left")
        .fillna(0)
        .withColumn(
            "short_topics", topics.groupBy().count().scalar() - F.col("n_complete")
        )
        .select(
            F.col("file_name").alias("backup_file"),
            "n_rows",
            "n_runs",
            "unknown_topics",
            "short_topics",
            F.coalesce(file_error, coverage_status).alias("verdict"),
            F.when(file_error.isNull(), F.col("run_id")).alias("backup_run_id"),
        )
    )


def plan_repair(
    ranking_sizes: DataFrame,
    noisy_runs: DataFrame,
    replacements: DataFrame,
    checked_backups: DataFrame,
) -> DataFrame:
    """Determine the repair outcome for each noisy run, in ``run_id`` order.

    ``outcome`` is ``added``; ``already_present`` if the backup's run is already retained or was
    added for an earlier noisy run; ``unmapped``; or the verdict of a backup that failed validation.
    """
    retained_runs = (
        ranking_sizes.select("run_id")
        .distinct()
        .join(noisy_runs, "run_id", "left_anti")
        .select(F.col("run_id").alias("backup_run_id"), F.lit(True).alias("retained"))
    )
    verdict = F.col("verdict")
    first_replaced_run = F.min(F.when(verdict == "ok", F.col("run_id"))).over(
        Window.partitionBy("backup_run_id")
    )
    outcome = (
        F.when(F.isnull("backup_file"), "unmapped")
        .when(~verdict.isin("ok", "incomplete"), verdict)
        .when(
            F.col("retained") | (first_replaced_run < F.col("run_id")),
            "already_present",
        )
        .when(verdict == "ok", "added")
        .otherwise(verdict)
    )
    return (
        noisy_runs.join(replacements, "run_id", "left")
        .join(checked_backups, "backup_file", "left")
        .join(retained_runs, "backup_run_id", "left")
        .select("run_id", "backup_file", "backup_run_id", outcome.alias("outcome"))
    )


def find_repair_violations(plan: DataFrame) -> DataFrame:
    """Return one violation per noisy run that cannot be replaced."""
    return to_violations(
        plan.where(~F.col("outcome").isin(_SUCCESS_OUTCOMES)),
        F.concat(F.lit("backup_"), "outcome"),
        F.concat_ws(" for ", "backup_file", "run_id"),
    )


def apply_repair(
    submitted: DataFrame, backups: DataFrame, plan: DataFrame
) -> DataFrame:
    """Drop the noisy runs and append the added backups, flagged with ``from_backup``.

    Accepts either result rows or their aggregated counts, so the outcome can be validated before
    moving any data. ``backups`` must have ``file_name`` and all the columns of ``submitted``.
    """
    plan = broadcast_if_small(plan)
    added_files = plan.where(F.col("outcome") == "added").select(
        F.col("backup_file").alias("file_name")
    )
    retained_rows = submitted.join(plan, "run_id", "left_anti")
    backup_rows = backups.join(added_files, "file_name", "left_semi")
    return retained_rows.select(
        *submitted.columns, F.lit(False).alias("from_backup")
    ).unionByName(
        backup_rows.select(*submitted.columns, F.lit(True).alias("from_backup"))
    )
