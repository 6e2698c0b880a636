"""Resolve which resubmitted rankings and revised judgments take effect.

Resolution compares version columns in the data, so the result does not depend on arrival order,
batch boundaries or duplicate deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.skew import filter_by_keys
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY
from rankgauge.workspace import materialize


def get_unattributed_resubmissions(resubmissions: DataFrame) -> DataFrame:
    """Return resubmitted rows that belong to no ranking because their run or topic is null."""
    return resubmissions.where(F.isnull("run_id") | F.isnull("topic_id"))


def get_latest_submission_ids(resubmissions: DataFrame) -> DataFrame:
    """Return the highest ``submission_id`` for each resubmitted ranking."""
    return (
        resubmissions.dropna(subset=[*RANKING_KEY, "submission_id"])
        .groupBy(*RANKING_KEY)
        .agg(F.max("submission_id").alias("submission_id"))
    )


def multiset_union(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the inputs, keeping each distinct row at the higher of its two occurrence counts."""
    return stored.union(incoming.select(stored.columns).exceptAll(stored))


def get_latest_rankings(resubmissions: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Return all rows of each ranking's latest incoming submission, unless a newer one is stored.

    A submission may span several batches, so its previously stored rows are merged in.
    """
    stored_resubmissions = stored_runs.where(F.isnotnull("submission_id"))
    latest_ids = materialize(
        get_latest_submission_ids(resubmissions)
        .join(
            get_latest_submission_ids(stored_resubmissions).toDF(
                *RANKING_KEY, "stored_id"
            ),
            RANKING_KEY,
            "left",
        )
        .where(F.isnull("stored_id") | (F.col("submission_id") >= F.col("stored_id")))
        .drop("stored_id")
    )
    parts = (
        filter_by_keys(df, latest_ids, "left_semi")
        for df in (stored_resubmissions, resubmissions)
    )
    return multiset_union(*parts)


def get_revised_topics(revisions: DataFrame) -> DataFrame:
    """Return the distinct topics with at least one revised judgment."""
    return revisions.dropna(subset=JUDGMENT_KEY).select("topic_id").distinct()


def get_latest_revisions(
    revisions: DataFrame, stored_judgments: DataFrame
) -> DataFrame:
    """Return each judgment's latest revision, by time and then id, if newer than any stored one."""
    version = F.struct("revised_at", "revision_id")
    outcome = F.struct(
        F.coalesce("relevance", F.lit(0)).alias("relevance"), "withdrawn"
    )
    stored_versions = stored_judgments.where(F.isnotnull("revision_id")).select(
        *JUDGMENT_KEY, version.alias("stored_stamp")
    )
    return (
        revisions.dropna(subset=JUDGMENT_KEY)
        .groupBy(*JUDGMENT_KEY)
        .agg(F.max(version).alias("stamp"), F.max_by(outcome, version).alias("outcome"))
        .join(stored_versions, JUDGMENT_KEY, "left")
        .where(F.isnull("stored_stamp") | (F.col("stamp") > F.col("stored_stamp")))
        .select(*JUDGMENT_KEY, "outcome.*", "stamp.*")
    )
