"""Queries that load and validate the run files and the qrels file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.operators.audit import load_report, malformed_rows
from rankgauge.operators.completeness import (
    find_incomplete_runs,
    ranking_sizes,
    find_short_rankings,
    compute_topic_coverage,
)
from rankgauge.operators.judgments import get_judged_topics
from rankgauge.operators.repair import (
    get_backup_files,
    check_backups,
    build_file_inventory,
    plan_repair,
)
from rankgauge.operators.validation import raise_on_violations, find_run_violations
from rankgauge.plans.intake import load_results
from rankgauge.schema import RANKING_KEY
from rankgauge.sources.qrels_file import require_topics
from rankgauge.sources.run_files import SUBMITTED_RUN_PATTERN, file_name_matches
from rankgauge.sources.tables import CampaignTables
from rankgauge.workspace import materialize

# Number of systems in a complete campaign.
EXPECTED_SYSTEMS = 15


def read_run_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all submitted run files into one typed DataFrame.

    Unparseable numbers become null, and their rows are kept.
    """
    return load_results(CampaignTables(spark, sf_dir).run_folder.matching())


def read_qrels_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the qrels file into a typed DataFrame. Unparseable grades default to 0."""
    return require_topics(CampaignTables(spark, sf_dir).file_qrels)


def run_file_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the loaded, blank, rejected and partially invalid lines in each submitted file."""
    return load_report(CampaignTables(spark, sf_dir).run_folder.matching())


def malformed_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines in any file of the run folder whose topic id is not a plain integer >= 401."""
    return malformed_rows(CampaignTables(spark, sf_dir).run_folder.results())


def short_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find submitted rankings with fewer than 1000 valid results."""
    return find_short_rankings(
        CampaignTables(spark, sf_dir).run_folder.matching().results()
    )


def coverage_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the results per submitted run and judged topic, with 0 for skipped topics."""
    tables = CampaignTables(spark, sf_dir)
    sizes = materialize(ranking_sizes(tables.run_folder.matching().results()))
    return compute_topic_coverage(sizes, get_judged_topics(tables.file_qrels))


def incomplete_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incomplete (noisy) runs, which have fewer than 950 results on some judged topic."""
    tables = CampaignTables(spark, sf_dir)
    sizes = ranking_sizes(tables.run_folder.matching().results())
    return find_incomplete_runs(sizes, get_judged_topics(tables.file_qrels))


def validate_backups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check in advance whether each configured backup file is a valid replacement for a run."""
    tables = CampaignTables(spark, sf_dir)
    folder = tables.run_folder
    backups = get_backup_files(tables.read("run_replacements"))
    inventory = materialize(build_file_inventory(folder.listed_in(backups).results()))
    backup_checks = check_backups(
        backups, inventory, folder.files, get_judged_topics(tables.file_qrels)
    )
    return backup_checks.drop("backup_run_id")


def noisy_run_replacements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the repair, returning each incomplete run's backup and whether it would be used."""
    tables = CampaignTables(spark, sf_dir)
    folder = tables.run_folder
    replacements = tables.read("run_replacements")
    topics = materialize(get_judged_topics(tables.file_qrels))
    inventory = materialize(build_file_inventory(folder.results()))
    submitted = inventory.where(file_name_matches(SUBMITTED_RUN_PATTERN))
    sizes = submitted.groupBy(*RANKING_KEY).agg(F.sum("doc_count").alias("doc_count"))
    backup_checks = check_backups(
        get_backup_files(replacements), inventory, folder.files, topics
    )
    return plan_repair(
        sizes, find_incomplete_runs(sizes, topics), replacements, backup_checks
    )


def validate_final_runs(
    spark: SparkSession, sf_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the violations that block exporting the whole run folder as 15 complete systems.

    An empty result means validation passed. With ``strict``, raise on the first failed check.
    """
    tables = CampaignTables(spark, sf_dir)
    sizes = materialize(ranking_sizes(tables.run_folder.results()))
    topics = get_judged_topics(tables.file_qrels)
    violations = find_run_violations(sizes, topics, expected_systems=EXPECTED_SYSTEMS)
    if strict:
        raise_on_violations(violations)
    return violations
